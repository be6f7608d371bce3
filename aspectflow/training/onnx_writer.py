"""Minimal ONNX writer for trained networks. Field numbers passed to ``_encode_field`` come from onnx.proto."""

from collections.abc import Sequence

import numpy as np

_IR_VERSION, _OPSET = 8, 15
FLOAT, INT64 = 1, 7
_INT_ATTRIBUTE, _INT_LIST_ATTRIBUTE = 2, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode a protobuf field, repeated once per value."""
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(
    name: str, element_type: int, shape: Sequence[int | str]
) -> bytes:
    dimensions = (
        _encode_field(1 if isinstance(size, int) else 2, size) for size in shape
    )
    return _encode_field(1, name) + _encode_field(
        2,
        _encode_field(
            1,
            _encode_field(1, element_type)
            + _encode_field(2, _encode_field(1, *dimensions)),
        ),
    )


class OnnxGraphBuilder:
    """Builder for an ONNX graph. ``input``, ``constant`` and ``apply`` return the name of the tensor they add."""

    def __init__(self) -> None:
        self._fields = [_encode_field(2, "aspect_classifier")]

    def input(self, name: str, element_type: int, shape: Sequence[int | str]) -> str:
        self._fields.append(
            _encode_field(11, _encode_value_info(name, element_type, shape))
        )
        return name

    def output(self, source_name: str, name: str, shape: Sequence[int | str]) -> None:
        self.apply("Identity", source_name, name=name)
        self._fields.append(_encode_field(12, _encode_value_info(name, FLOAT, shape)))

    def constant(self, values: np.ndarray) -> str:
        name = f"constant_{len(self._fields)}"
        element_type, dtype = (
            (FLOAT, "<f4") if values.dtype.kind == "f" else (INT64, "<i8")
        )
        header = (
            _encode_field(1, *values.shape)
            + _encode_field(2, element_type)
            + _encode_field(8, name)
        )
        self._fields.append(
            _encode_field(5, header + _encode_field(9, values.astype(dtype).tobytes()))
        )
        return name

    def apply(
        self,
        op_type: str,
        *inputs: str | np.ndarray,
        name: str = "",
        **attributes: int | list[int],
    ) -> str:
        """Add an operator node. Each input is the name of an existing tensor or an array to add as a constant."""
        input_names = [
            source if isinstance(source, str) else self.constant(source)
            for source in inputs
        ]
        name = name or f"{op_type.lower()}_{len(self._fields)}"
        node = (
            _encode_field(1, *input_names)
            + _encode_field(2, name)
            + _encode_field(4, op_type)
        )
        for key, value in attributes.items():
            if isinstance(value, int):
                node += _encode_field(
                    5,
                    _encode_field(1, key)
                    + _encode_field(3, value)
                    + _encode_field(20, _INT_ATTRIBUTE),
                )
            else:
                node += _encode_field(
                    5,
                    _encode_field(1, key)
                    + _encode_field(8, *value)
                    + _encode_field(20, _INT_LIST_ATTRIBUTE),
                )
        self._fields.append(_encode_field(1, node))
        return name

    def to_bytes(self) -> bytes:
        return (
            _encode_field(1, _IR_VERSION)
            + _encode_field(7, b"".join(self._fields))
            + _encode_field(8, _encode_field(2, _OPSET))
        )
