"""Words and n-grams of many texts at once, as 64-bit hashes. These functions run inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SLICE_BYTES = 2**17


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into so little ``text`` that the arrays made from it stay in the processor's cache."""
    for batch in batches:
        passed = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(passed, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def join_texts(
    texts: pa.Array | pa.ChunkedArray, gap: bytes
) -> tuple[bytes, np.ndarray]:
    """All texts in UTF-8 with ``gap`` around each; and where each starts, followed by the length of the whole."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    bounds = np.cumsum([len(gap), *(len(part) + len(gap) for part in parts)])
    return gap.join([b"", *parts, b""]), bounds


def find_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the stretches of true ``flags``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def find_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the stretches without ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    return find_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


_SEEDS_BY_LENGTH = splitmix64_mix(np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash stretches of ``data``: the short ones all together, eight bytes at a time, and the long ones singly."""
    eight_bytes_at = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    block = eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = splitmix64_mix(_SEEDS_BY_LENGTH.take(lengths, mode="clip") ^ block)
    more = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[more] - done
        block = eight_bytes_at[starts[more] + done] & _LOW_BYTE_MASKS.take(
            left, mode="clip"
        )
        hashes[more] = splitmix64_mix(hashes[more] ^ block)
        more = more[left > 8]
    for index in more:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, with A-Z lower-cased; and each text's first word, followed by the number of all."""
    data, bounds = join_texts(texts, b" ")
    starts, ends = find_words(data)
    return hash_spans(data.lower(), starts, ends), np.searchsorted(starts, bounds)


def hash_ngrams(
    words: np.ndarray, bounds: np.ndarray, longest: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, the n-gram that ends at each word; near the start of a text, as much as there is."""
    firsts = bounds[bounds < len(words)]
    grams = np.zeros_like(words)
    for _ in range(longest):
        before = np.roll(grams, 1)
        before[firsts] = 0
        grams = splitmix64_mix(before ^ words)
        yield grams
