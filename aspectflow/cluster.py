"""Helpers for partitioning, size-limited broadcasts and checkpoints that survive executor loss."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from aspectflow.sources import files

BROADCAST_LIMIT_CONF_KEY = "spark.aspectflow.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20
_MAX_FILES_MEASURED = 256

# Vectors are summed in blocks of this length. Above the partition limit, they are summed on the executors.
_BLOCK_LENGTH = 4_096
_MAX_PARTITIONS_FETCHED = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aspectflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for a single run's output."""
    return f"{get_shared_dir(spark).rstrip('/')}/aspectflow/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that plans can reuse them without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics observed during an action, or an empty dict if Spark pruned their stage as empty."""
    return observation.get if observation._jo.getRow().size() else {}


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique ``key`` if its files are too few or too skewed in size to use every core.

    Large inputs are returned unchanged, so this never shuffles more than about one row group per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.get_input_file_sizes(rows, _MAX_FILES_MEASURED)
    bytes_per_core = sum(file_sizes) / num_cores
    needs_repartition = (
        0 < bytes_per_core < _ROW_GROUP_BYTES and max(file_sizes) >= 2 * bytes_per_core
    )
    return rows.repartition(num_cores, key) if needs_repartition else rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of scalars and flat numeric arrays."""
    row_bytes = F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * F.zeroifnull(F.array_size(field.name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, one_of: int = 1) -> bool:
    """Return whether ``df`` fits the broadcast limit when the limit is split evenly across ``one_of`` tables."""
    return estimate_table_bytes(df) <= get_broadcast_limit(df.sparkSession) // one_of


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if it fits; a larger one is shuffled, with adaptive skew splitting."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_skewed_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], head_keys: int = 100_000
) -> DataFrame:
    """Inner-join ``rows`` to a materialised lookup table on skewed join keys, such as words.

    The whole lookup table is broadcast if it fits. Otherwise only the ``head_keys`` most frequent keys in ``rows`` are
    broadcast, size permitting, to avoid shuffling hot keys. The remaining keys use a regular shuffle join.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys)
    key_counts_df = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("uses"))
        .orderBy(F.desc("uses"), *keys)
    )
    hot_keys_df = broadcast_if_small(
        materialize(key_counts_df.limit(head_keys).select(*keys))
    )
    hot_lookup_df = broadcast_if_small(
        materialize(lookup_df.join(hot_keys_df, keys, "semi"))
    )
    return rows.join(hot_lookup_df, keys).unionByName(
        rows.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys)
    )


class _PickleWrapper:
    """Serializes a broadcast value with cloudpickle so that its class definition is included."""

    def __init__(self, value: Any):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share(sc: SparkContext, value: Any) -> Broadcast:
    """Broadcast a model to the Python workers, each of which deserializes it once. The caller must limit its size."""
    return sc.broadcast(_PickleWrapper(value))


def sum_partitions(
    rows: DataFrame,
    partitions: int,
    compute: Callable[[Any, Iterator[pa.RecordBatch]], np.ndarray],
    state: Any,
) -> np.ndarray:
    """Run ``compute(state, batches)`` on each partition and sum the vectors, as one pass of an iterative fit.

    ``state`` and the vectors are model-sized, and the caller must limit that size. With more than a few ``partitions``,
    the vectors are shuffled by block so that neither the driver nor a single task receives them all.
    """
    broadcast_state = share(rows.sparkSession.sparkContext, state)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute(broadcast_state.value, batches).astype(np.float64).ravel()
        block_starts = range(0, len(vector), _BLOCK_LENGTH)
        yield _to_record_batch(
            {start: vector[start : start + _BLOCK_LENGTH] for start in block_starts}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_sum_by_block(batches))

    block_schema = "start bigint, numbers binary"
    blocks_df = rows.mapInArrow(compute_blocks, block_schema)
    if partitions > _MAX_PARTITIONS_FETCHED:
        blocks_df = blocks_df.repartition("start").mapInArrow(sum_blocks, block_schema)
    try:
        sums = _sum_by_block(blocks_df.toArrow().to_batches())
    finally:
        broadcast_state.destroy()
    # Spark does not call Python for empty partitions, so an empty DataFrame yields no blocks.
    return np.concatenate(
        [sums[start] for start in sorted(sums)] or [compute(state, iter(())).ravel()]
    )


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized_blocks = pa.array(
        [block.tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(blocks), pa.int64()), "numbers": serialized_blocks}
    )


def _sum_by_block(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block in batch.to_pylist():
            sums[block["start"]] = sums.get(block["start"], 0) + np.frombuffer(
                block["numbers"]
            )
    return sums
