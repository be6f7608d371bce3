"""The wire format of the review topic: a UTF-8 JSON object with one field, ``review``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_BITS = 48
MAX_TOPIC_PARTITIONS = 2 ** (63 - OFFSET_BITS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text before the next unquoted number, then the number, which must be followed by a JSON delimiter.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)
_NUMBER_SENTINEL = "#number-5f0c1e7ab39d4c82#"


def encode_message(review: Column | str) -> Column:
    """Serialize a review as a JSON payload. A null review is encoded as an empty string."""
    return F.to_json(F.struct(F.coalesce(review, F.lit("")).alias("review"))).cast(
        "binary"
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """A struct of ``fields``, such as ``"review: string"``, if the text is exactly one JSON object; otherwise null.

    ``from_json`` ignores whatever follows the first value. The text is therefore parsed as a field of an outer
    object, and counts only if the next field, which holds its checksum, is reached right after it.
    """
    checksum = F.xxhash64(text)
    wrapper_json = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    wrapper = F.from_json(
        wrapper_json,
        f"values array<struct<{fields}>>, checksum bigint",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (parsed["checksum"] == checksum) & (
            F.array_size(parsed["values"]) == 1
        )
        return F.when(is_valid, parsed["values"][0])

    # Bind the parsed value to a lambda variable so that it is evaluated once rather than three times.
    return F.transform(F.array(wrapper), extract_single_value)[0]


def parse_message(payload: Column) -> Column:
    """Parse a payload into ``struct<review>``, or return null if it is not a UTF-8 JSON object.

    Numbers are parsed as sentinel-prefixed strings, as the parser would round or reformat them and reject very long ones.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")),
        _NEXT_NUMBER_PATTERN,
        f'$1"{_NUMBER_SENTINEL}$2"',
    )

    def restore_numbers(message: Column) -> Column:
        return message.withField(
            "review",
            F.regexp_replace(message["review"], f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1"),
        )

    parsed = F.transform(
        F.array(text), lambda json_text: parse_json_object(json_text, "review: string")
    )
    return F.transform(parsed, restore_numbers)[0]


def message_id(partition: Column, offset: Column) -> Column:
    """Derive a deterministic result id from the partition and offset, so that a replayed message keeps its id.

    The two values are bit-packed into a bigint. If either is out of range, the id falls back to a negative hash.
    """
    in_range = partition.between(0, MAX_TOPIC_PARTITIONS - 1) & offset.between(
        0, 2**OFFSET_BITS - 1
    )
    packed_id = F.shiftleft(partition.cast("bigint"), OFFSET_BITS) + offset
    return F.when(in_range, packed_id).otherwise(
        F.xxhash64(partition, offset).bitwiseOR(-(2**63))
    )
