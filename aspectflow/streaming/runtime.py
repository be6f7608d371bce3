"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aspectflow.sources.snapshots import SnapshotTable, upsert_by

BatchSink = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query. Restarting with the same ``checkpoint`` resumes it.

    A micro-batch is triggered every ``interval``. With ``drain``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str = "10 seconds"
    drain: bool = False

    def start(
        self,
        stream_df: DataFrame,
        sink: BatchSink,
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query. Set ``large_state`` to store state off-heap in RocksDB when it grows with data volume."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        with _session_defaults(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF if large_state else {}
        ):
            return writer.start(checkpointLocation=self.checkpoint)


def upsert_sink(
    table: SnapshotTable, keys: list[str], partition_expr: Column
) -> BatchSink:
    """Return a sink that upserts update-mode aggregates. Replays are idempotent, as they rewrite the same totals."""
    return lambda batch_df, _: table.merge(batch_df, upsert_by(*keys), partition_expr)


def is_batch_merged(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether this micro-batch is already merged. The table must record ``batch_id`` on every merge."""
    last_batch_id = table.current().properties.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream; it was written under another checkpoint"
        )
    return last_batch_id == batch_id
