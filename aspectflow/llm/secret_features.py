"""Vectorized tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and non-ASCII characters, or any other single non-whitespace character.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aspectflow.llm.hashing import hash_spans, join_texts

_LOWER, _UPPER, _DIGIT, _WIDE, _NOT_HEX, _SIGN = (1 << bit for bit in range(6))
_ASCII_WORD = _LOWER | _UPPER | _DIGIT

# Punctuation that can appear inside keys. Tokens joined by these characters form a *compound token*.
_JOINERS = b"+/_.-"

_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
_BUCKETS_PER_TEMPLATE = 2**16
N_FEATURES = (len(_SHAPE_OFFSETS) + len(_WORD_OFFSETS) + 3) * _BUCKETS_PER_TEMPLATE

# Separate texts with enough one-byte tokens that no context window reaches another text. UTF-8 never uses this byte.
_BOUNDARY_BYTE = 0xFF
_TEXT_SEPARATOR = bytes([_BOUNDARY_BYTE] * 4)

_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 7, 11, 15, 19, 31], np.arange(33))
_N_SHAPES = 32 * 10 * 4


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.where(np.arange(256) < 0x80, _SIGN, _WIDE).astype(np.uint8)
    for characters, class_mask in (
        (string.whitespace, 0),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
    ):
        byte_classes[list(characters.encode())] = class_mask
    byte_classes[_BOUNDARY_BYTE] = _SIGN
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch, including separator tokens. ``bounds`` holds the offset of each text in ``data``."""

    data: bytes
    bounds: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def first_bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[self.starts]

    @property
    def is_gap(self) -> np.ndarray:
        return self.first_bytes == _BOUNDARY_BYTE


def tokenize(texts: pa.Array) -> Tokens:
    data, text_offsets = join_texts(texts, _TEXT_SEPARATOR)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    in_word = byte_classes & (_ASCII_WORD | _WIDE) > 0
    is_continuation = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero((byte_classes > 0) & ~is_continuation)
    ends = np.flatnonzero((byte_classes > 0) & ~np.roll(is_continuation, -1)) + 1
    return Tokens(data, text_offsets, byte_classes, starts, ends)


def features(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield an array of per-token feature indices for each feature template."""
    return (
        template_index * _BUCKETS_PER_TEMPLATE + values
        for template_index, values in enumerate(_iter_template_features(tokens))
    )


def _iter_template_features(tokens: Tokens) -> Iterator[np.ndarray]:
    byte_classes = tokens.kinds
    starts = tokens.starts
    first_bytes = tokens.first_bytes
    alnum_class = byte_classes & _ASCII_WORD
    prev_class = np.roll(alnum_class, 1)
    class_mask = np.bitwise_or.reduceat(byte_classes, starts)
    length = tokens.ends - starts
    n_transitions = np.add.reduceat(
        (alnum_class != prev_class) & (alnum_class > 0) & (prev_class > 0),
        starts,
        dtype=np.int32,
    )
    is_adjacent = starts == np.roll(tokens.ends, 1)
    is_symbol = class_mask == _SIGN

    shape = (
        2
        * np.where(
            is_symbol,
            _N_SHAPES + first_bytes.astype(int),
            _encode_token_shape(class_mask, length, n_transitions),
        )
        + is_adjacent
    )
    yield from (np.roll(shape, -offset) for offset in _SHAPE_OFFSETS)
    word_buckets = (
        hash_spans(tokens.data.lower(), starts, tokens.ends) % _BUCKETS_PER_TEMPLATE
    ).astype(int)
    yield from (np.roll(word_buckets, -offset) for offset in _WORD_OFFSETS)

    in_compound = ~is_symbol | np.isin(first_bytes, list(_JOINERS), kind="table")
    is_compound_start = ~(is_adjacent & in_compound & np.roll(in_compound, 1))
    compound_starts = np.flatnonzero(is_compound_start)
    compound_totals = (
        np.add.reduceat(values, compound_starts) for values in (length, n_transitions)
    )
    compound_ids = np.cumsum(is_compound_start) - 1
    yield 2 * _encode_token_shape(
        np.bitwise_or.reduceat(class_mask, compound_starts), *compound_totals
    )[compound_ids] + is_compound_start
    yield 2 * np.roll(shape, 1)[compound_starts][compound_ids] + is_compound_start

    # File type: frequent assignments indicate code or config, and uppercase or digits are normal in some files.
    doc_starts = np.concatenate([[0], np.searchsorted(starts, tokens.bounds[1:-1])])
    doc_sizes = np.diff(doc_starts, append=len(starts))
    n_tokens = np.add.reduceat(first_bytes != _BOUNDARY_BYTE, doc_starts, dtype=int)
    is_assignment = (first_bytes == ord("=")) | (first_bytes == ord(":"))
    indicators = (
        (is_assignment, 0.04),
        (class_mask & _ASCII_WORD == _UPPER, 0.2),
        (class_mask & _DIGIT > 0, 0.2),
    )
    file_type = sum(
        (np.add.reduceat(indicator, doc_starts, dtype=int) > threshold * n_tokens)
        << bit
        for bit, (indicator, threshold) in enumerate(indicators)
    )
    yield 64 * np.repeat(file_type, doc_sizes) + class_mask


def _encode_token_shape(
    class_mask: np.ndarray, length: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    """Encode character classes, length and class transition frequency, which is high in random strings."""
    transition_bucket = (
        (n_transitions > 1).astype(int)
        + (n_transitions > 3)
        + (4 * n_transitions > length)
    )
    return (
        (class_mask % _SIGN).astype(int) * 40
        + _LENGTH_CLASS[np.minimum(length, 32)] * 4
        + transition_bucket
    )
