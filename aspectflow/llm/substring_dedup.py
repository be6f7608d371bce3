"""Deduplicate passages across a corpus using content-defined chunking.

A rolling gear hash over the text's bytes is sampled at the end of every word. In each sliding window of
``max_chunk_words`` words, a boundary is placed before the word with the minimum hash. Boundaries depend only on local
content, so an insertion shifts only nearby ones. Unlike mask-based chunking, this also bounds the chunk size.

Each digest covers a chunk and enough following chunks to reach ``min_words``. A duplicate digest therefore implies a
duplicate passage of at least that length, and short common phrases are preserved at any corpus size. With the defaults,
every repeated passage of 50 words is guaranteed to be detected. Partial chunks at either end are not removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.llm.frames import (
    delete_stored_tables,
    let,
    store,
    select_texts,
    join_decisions,
)
from aspectflow.llm.hashing import find_words, join_texts, splitmix64_mix, slice_batches

_GEAR_BYTES = 16
_GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_SCHEMA = "doc_id long, start int, length int, is_first_here boolean, digest_high long, digest_low long"


def chunk_digests(
    docs: DataFrame, min_words: int = 24, max_chunk_words: int = 10
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, digest, hashed byte range and a per-document first-occurrence flag."""
    if min_words < 1 or max_chunk_words < 1:
        raise ValueError("min_words and max_chunk_words must be at least 1")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch, min_words, max_chunk_words)
            for batch in slice_batches(batches)
        )

    return select_texts(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def repeated_spans(
    docs: DataFrame, min_words: int = 24, max_chunk_words: int = 10
) -> DataFrame:
    """Return ``doc_id`` and two arrays of UTF-8 byte spans (``start``, ``end``) per document with a repeated passage.

    ``repeated`` holds every occurrence. ``removed`` excludes each passage's first occurrence, by id and then offset.
    Texts are compared byte for byte. Null or short texts produce no chunks. Rows with a null id are dropped, and rows
    with the same id count as one document, so they are not reported as duplicates of each other.
    """
    chunks = store(chunk_digests(docs, min_words, max_chunk_words), "chunks")
    digest_counts = chunks.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("occurrences")
    )
    duplicate_digests = store(
        digest_counts.filter("occurrences > 1").drop("occurrences"), "chunk-owners"
    )
    is_later_occurrence = (F.col("doc_id") != F.col("owner")) | ~F.col("is_first_here")
    span_kind = F.explode(
        F.when(is_later_occurrence, F.lit(["repeated", "removed"])).otherwise(
            F.lit(["repeated"])
        )
    )
    spans = chunks.join(duplicate_digests.hint("shuffle_hash"), _DIGEST_COLUMNS)
    spans = spans.select(
        "doc_id",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        span_kind.alias("kind"),
    )

    def collect_spans(kind: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("start", "end")))
        ).alias(kind)

    merged_spans = _merge_overlaps(spans.repartition("doc_id"))
    spans_by_doc = store(
        merged_spans.groupBy("doc_id").agg(
            collect_spans("repeated"), collect_spans("removed")
        ),
        "repeated-spans",
    )
    delete_stored_tables(chunks, duplicate_digests)
    return spans_by_doc


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from ``text``. Return the text unchanged if ``spans`` is null."""

    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 24, max_chunk_words: int = 10
) -> DataFrame:
    """Return the documents without the spans that ``repeated_spans`` marks as ``removed``."""
    joined = join_decisions(docs, repeated_spans(docs, min_words, max_chunk_words))
    text = remove_spans(F.col("row.text"), F.col("removed"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte. Each vectorized pass doubles the window size."""
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    window_size = 1
    while window_size < _GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_chunk_boundaries(
    hashes: np.ndarray, doc_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the indices of words with the minimum hash in a sliding window within one document; leftmost on ties."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    sort_keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    window_minima = np.minimum.reduce(
        [sort_keys[offset : offset + n_windows] for offset in range(window_size)]
    )
    is_boundary = np.zeros(len(hashes), bool)
    is_boundary[
        window_minima[doc_indices[:n_windows] == doc_indices[window_size - 1 :]]
        & 0xFFFFFFFF
    ] = True
    return np.flatnonzero(is_boundary)


def _chunk_batch(
    batch: pa.RecordBatch, min_words: int, max_chunk_words: int
) -> pa.RecordBatch:
    data, text_offsets = join_texts(batch["text"], b" " * _GEAR_BYTES)
    word_starts, word_ends = find_words(data)
    doc_word_offsets = np.searchsorted(word_starts, text_offsets)
    word_to_doc = np.repeat(np.arange(len(batch)), np.diff(doc_word_offsets))
    inner_boundaries = _find_chunk_boundaries(
        _gear_hashes(data)[word_ends - 1], word_to_doc, max_chunk_words
    )
    boundaries = np.unique_counts(
        np.concatenate([inner_boundaries, doc_word_offsets])
    ).values

    start_indices = boundaries[:-1]
    start_indices = start_indices[
        start_indices + min_words <= doc_word_offsets[word_to_doc[start_indices] + 1]
    ]
    end_indices = boundaries[np.searchsorted(boundaries, start_indices + min_words)]
    doc_indices = word_to_doc[start_indices]
    byte_starts = word_starts[start_indices]
    byte_ends = word_ends[end_indices - 1]
    digest_bytes = b"".join(
        [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
    )
    digest_high, digest_low = np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T
    is_first_in_doc = np.zeros(len(start_indices), bool)
    is_first_in_doc[np.unique(digest_high + doc_indices, return_index=True)[1]] = True
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (byte_starts - text_offsets[doc_indices]).astype(np.int32),
            "length": (byte_ends - byte_starts).astype(np.int32),
            "is_first_here": is_first_in_doc,
            "digest_high": digest_high.copy(),
            "digest_low": digest_low.copy(),
        }
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "kind").orderBy("start")
    # A chunk that starts later never ends earlier, so comparing with the previous end is sufficient.
    is_passage_start = F.coalesce(
        F.col("start") > F.lag("end").over(window), F.lit(True)
    )
    numbered_spans = spans.withColumn("opens", is_passage_start).withColumn(
        "passage", F.count_if("opens").over(window)
    )
    return numbered_spans.groupBy("doc_id", "kind", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
