"""Count hashed n-grams over a corpus, and join the counts back to the documents.

One Spark row per n-gram would shuffle ten times the size of the corpus. Instead, documents are partitioned into
*batches* by id and n-grams into *shards* by hash, and one row holds all distinct n-grams of a (batch, shard) pair::

    batches (batch, doc_id, text) -> exploded (shard, batch, keys, counts) -> count table (shard, keys, counts)

There are as many shards as batches, so both have a bounded size. Counts are pre-aggregated, so even a frequent n-gram
is sent to its shard only once per batch. Within a shard, an n-gram is identified by 40 or more bits of its hash, which
gives a collision rate of about one in a million. Collisions can overcount but never undercount.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aspectflow.llm.hashing import slice_batches

# A task needs about 20 times its batch size in memory.
MIN_BATCH_BYTES = 4 * 2**20
MAX_BATCH_BYTES = 128 * 2**20

_TEXT_BYTES_PER_ROW = 200
_BYTES_PER_DOCUMENT = 64
_SPARE_KEY_BITS = 17
_EXPLODED_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "batch": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


class HashedBatch(NamedTuple):
    """The ``hashes`` of a batch of documents, with a ``layout`` that maps each hash back to its source."""

    hashes: np.ndarray
    layout: np.ndarray


class ShardLayout(NamedTuple):
    """The shard count and key width. A *key* is a shard id followed by ``key_bits`` bits of a hash."""

    number: int
    key_bits: int

    @classmethod
    def for_corpus(cls, total_bytes: int, batch_bytes: int | None = None) -> Self:
        """Use one shard per batch. Above about 80 GB, batch size grows as sqrt(corpus size) to avoid tiny rows."""
        default_bytes = min(
            max(math.isqrt(total_bytes * _TEXT_BYTES_PER_ROW), MIN_BATCH_BYTES),
            MAX_BATCH_BYTES,
        )
        n_shards = max(math.ceil(total_bytes / (batch_bytes or default_bytes)), 1)
        target_bits = (
            max(batch_bytes or 0, default_bytes).bit_length() + _SPARE_KEY_BITS
        )
        return cls(n_shards, min(target_bits, 64 - n_shards.bit_length()))

    @property
    def last_key(self) -> np.uint64:
        return np.uint64(2**self.key_bits - 1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys by scaling the high bits of each hash down to a shard id."""
        shard_ids = (hashes >> self.key_bits) * np.uint64(self.number) >> (
            64 - self.key_bits
        )
        return (shard_ids << self.key_bits) | (hashes & self.last_key)


HashFn = Callable[[pa.RecordBatch], HashedBatch]
FinalizeFn = Callable[[pa.RecordBatch, HashedBatch, np.ndarray], pa.RecordBatch]


def assign_batches(
    texts: DataFrame, batch_bytes: int | None
) -> tuple[DataFrame, ShardLayout]:
    """Assign each text a ``batch`` by hashing its id, and choose a layout with one shard per batch."""
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_DOCUMENT)).first()[0] or 0
    )
    shards = ShardLayout.for_corpus(total_bytes, batch_bytes)
    return (
        texts.select(
            F.pmod(F.xxhash64("doc_id"), shards.number).alias("batch"), "doc_id", "text"
        ),
        shards,
    )


def explode_keys(batches: DataFrame, hash_fn: HashFn, shards: ShardLayout) -> DataFrame:
    """Return one row per (batch, shard) pair, holding its distinct keys and their counts within the batch."""

    def explode_batch(batch: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                shards.keys(hash_fn(rows).hashes)
                for rows in slice_batches(batch.to_batches())
            ]
        )
        keys.sort()
        columns = {"shard": [], "keys": [], "counts": []}
        start = 0
        compressor = _create_compressor()
        while start < len(keys):
            end = keys.searchsorted(keys[start] | shards.last_key, side="right")
            unique_keys, counts = _unique_with_counts(keys[start:end])
            columns["shard"].append(int(keys[start]) >> shards.key_bits)
            columns["keys"].append(_pack(_delta_encode(unique_keys), compressor))
            columns["counts"].append(_pack(counts, compressor))
            start = end
        return pa.table(
            {**columns, "batch": pa.repeat(batch["batch"][0], len(columns["shard"]))},
            _EXPLODED_SCHEMA,
        )

    return batches.groupBy("batch").applyInArrow(
        explode_batch, from_arrow_schema(_EXPLODED_SCHEMA)
    )


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum the per-batch counts into one row per shard, keeping keys that occur at least ``min_count`` times."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys_by_batch = list(map(np.cumsum, _unpack(shard["keys"])))
        keys = np.concatenate(keys_by_batch)
        keys.sort()
        keys, totals = _unique_with_counts(keys)
        # Each key has been counted once per batch, which is exact for most keys. Add the repeats within each batch.
        for batch_keys, counts in zip(keys_by_batch, _unpack(shard["counts"])):
            repeated = np.flatnonzero(counts > 1)
            totals[keys.searchsorted(batch_keys[repeated])] += (
                counts[repeated].view(np.int64) - 1
            )
        keep = np.flatnonzero(totals >= min_count)
        compressor = _create_compressor()
        packed = {
            "keys": [_pack(_delta_encode(keys[keep]), compressor)],
            "counts": [_pack(totals[keep], compressor)],
        }
        return pa.table({"shard": shard["shard"][:1], **packed})

    return exploded.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, keys binary, counts binary"
    )


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join the exploded keys to a count table by shard. Return the counts in key order, without the keys."""

    def lookup_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        lookup_counts = _build_count_lookup(
            np.cumsum(_unpack_all(shard["keys"])), _unpack_all(shard["counts"])
        )
        compressor = _create_compressor()
        packed = [
            _pack(lookup_counts(np.cumsum(deltas)), compressor)
            for deltas in _unpack(queries["keys"])
        ]
        return pa.table(
            {
                "batch": queries["batch"],
                "shard": queries["shard"],
                "counts": pa.array(packed, pa.binary()),
            }
        )

    by_shard = exploded.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return by_shard.applyInArrow(lookup_shard, "batch long, shard long, counts binary")


def map_with_counts(
    batches: DataFrame,
    hash_fn: HashFn,
    joined: DataFrame,
    shards: ShardLayout,
    finalize: FinalizeFn,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``finalize(rows, hashed, counts)`` to each slice of documents, passing the joined count of each hash.

    Rehashing the texts is cheaper than carrying every n-gram's position through both shuffles.
    """

    def map_batch(batch: pa.Table, batch_counts: pa.Table) -> pa.Table:
        slices = [(rows, hash_fn(rows)) for rows in slice_batches(batch.to_batches())]
        keys = np.empty(sum(len(hashed.hashes) for _, hashed in slices), np.uint64)
        offsets = np.cumsum([0, *(len(hashed.hashes) for _, hashed in slices)])
        for (_, hashed), (start, end) in zip(slices, pairwise(offsets)):
            keys[start:end] = shards.keys(hashed.hashes)
        keys.sort()
        counts = _unpack_all(batch_counts.sort_by("shard")["counts"])
        has_count = _run_start_mask(keys)
        has_count[has_count.copy()] = counts > 0
        lookup_counts = _build_count_lookup(keys[has_count], counts[counts > 0])

        def get_counts(hashes: np.ndarray) -> np.ndarray:
            query_keys = shards.keys(hashes)
            hash_counts = np.empty(len(hashes), np.int64)
            order = query_keys.argsort()
            hash_counts[order] = lookup_counts(query_keys[order])
            return hash_counts

        return pa.Table.from_batches(
            [
                finalize(rows, hashed, get_counts(hashed.hashes))
                for rows, hashed in slices
            ]
        )

    return (
        batches.groupBy("batch")
        .cogroup(joined.groupBy("batch"))
        .applyInArrow(map_batch, from_arrow_schema(schema))
    )


def argsort_with_run_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, and the length of each run of equal values in sorted order."""
    order = values.argsort()
    return order, _unique_with_counts(values[order])[1]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _unique_with_counts(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(_run_start_mask(sorted_values))
    return (
        sorted_values[run_starts],
        _delta_encode(np.concatenate([run_starts, [len(sorted_values)]]))[1:],
    )


def _build_count_lookup(
    keys: np.ndarray, counts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps sorted keys to their counts, with 0 for missing keys."""

    def lookup_counts(query_keys: np.ndarray) -> np.ndarray:
        indices = keys[:-1].searchsorted(query_keys)
        return counts[indices] * (keys[indices] == query_keys)

    return lookup_counts if len(keys) else np.zeros_like


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    deltas = sorted_values.copy()
    deltas[1:] -= sorted_values[:-1]
    return deltas


def _create_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress 64-bit integers, split into byte planes so that leading zeros take almost no space."""
    return compressor.compress(values.view(np.uint8).reshape(-1, 8).T.copy())


def _unpack(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for byte_planes in map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()):
        yield np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1)).view(
            np.uint64
        ).ravel()


def _unpack_all(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *_unpack(packed)])
