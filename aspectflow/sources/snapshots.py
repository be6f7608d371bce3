"""Parquet tables with atomic commits, used for the registry, saved models and streaming reports.

Parquet does not support updates, and overwriting a directory exposes partial data to readers. Instead, changed rows
are written to a new directory and committed by a small numbered JSON manifest that lists the table's directories.
A failure before the commit leaves the table unchanged. The latest snapshots stay readable: 100 by default,
configurable through ``SNAPSHOT_RETENTION_CONF_KEY``. A long-running job deletes the directories it owns once no
retained snapshot references them.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aspectflow.cluster import cached, create_local_dataframe
from aspectflow.sources import files

SNAPSHOT_RETENTION_CONF_KEY = "spark.aspectflow.snapshotsKept"
UNDATED_PARTITION = "undated"
_FULL_TABLE_PARTITION = "all"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: a directory per partition, plus the properties committed with the data."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class SnapshotTable:
    """A table updated by full overwrite or by merging into time partitions. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    _last_named_by: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def current(self) -> Snapshot:
        """Return the latest snapshot without listing older ones, or snapshot 0 if nothing has been written."""
        number, step = 0, 1
        while step:
            if files.exists(self.spark, self._snapshot_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return Snapshot()
        return Snapshot(
            **json.loads(files.read_bytes(self.spark, self._snapshot_file(number)))
        )

    def read(
        self, snapshot: Snapshot | None = None, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally restricted to ``partitions``."""
        snapshot = snapshot or self.current()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected_partitions = (
            snapshot.folders.keys()
            if partitions is None
            else snapshot.folders.keys() & set(partitions)
        )
        paths = [
            f"{self.path}/{snapshot.folders[partition]}"
            for partition in sorted(selected_partitions)
        ]
        return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            *paths
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest snapshot, or return no rows if there is none, e.g. before a stream's first micro-batch."""
        snapshot = self.current()
        return (
            self.read(snapshot)
            if snapshot.number
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace(
        self, df: DataFrame, base_snapshot: Snapshot | None = None, **properties: Any
    ) -> None:
        """Overwrite the table with ``df``. Raises if it has changed since ``base_snapshot``, the source of ``df``."""
        base_snapshot = base_snapshot or self.current()
        data_dir = self._new_folder()
        df.write.parquet(f"{self.path}/{data_dir}")
        self.publish(
            Snapshot(
                base_snapshot.number + 1,
                df.schema.jsonValue(),
                {_FULL_TABLE_PARTITION: data_dir},
                properties,
            )
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column | None = None,
        **properties: Any,
    ) -> None:
        """Rewrite only the partitions affected by ``updates_df``, using ``merge_fn(existing_df, updates_df)``.

        ``partition_expr`` maps a row to a day, month or similar coarse range; without it the table is unpartitioned.
        The rows are aggregates, so each partition is small and is written as one file.
        """
        base_snapshot = self.current()
        empty_df = updates_df.limit(0)
        if partition_expr is None:
            self.replace(
                merge_fn(
                    self.read(base_snapshot) if base_snapshot.number else empty_df,
                    updates_df,
                ),
                base_snapshot,
                **properties,
            )
        elif not base_snapshot.folders:
            self.replace_periods(
                merge_fn(empty_df, updates_df).repartition(partition_expr),
                partition_expr,
                base_snapshot,
                **properties,
            )
        else:
            with cached(updates_df):
                affected_partitions = {
                    row[0]
                    for row in updates_df.select(_partition_name(partition_expr))
                    .distinct()
                    .collect()
                }
                existing_df = (
                    self.read(base_snapshot, affected_partitions)
                    if base_snapshot.folders.keys() & affected_partitions
                    else empty_df
                )
                self.replace_periods(
                    merge_fn(existing_df, updates_df).repartition(partition_expr),
                    partition_expr,
                    base_snapshot,
                    **properties,
                )

    def replace_periods(
        self,
        df: DataFrame,
        partition_expr: Column,
        base_snapshot: Snapshot | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched."""
        base_snapshot = base_snapshot or self.current()
        data_dir = self._new_folder()
        output_df = df.withColumn("period", _partition_name(partition_expr)).hint(
            "rebalance", "period"
        )
        output_df.write.partitionBy("period").parquet(f"{self.path}/{data_dir}")
        partition_dirs = {
            name.removeprefix("period="): f"{data_dir}/{name}"
            for name in files.list_directory(self.spark, f"{self.path}/{data_dir}")
            if name.startswith("period=")
        }
        self.publish(
            Snapshot(
                base_snapshot.number + 1,
                df.schema.jsonValue(),
                {**base_snapshot.folders, **partition_dirs},
                properties,
            )
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a snapshot as the latest. Raises if another writer has already committed the same number."""
        files.create_file_atomically(
            self.spark,
            self._snapshot_file(snapshot.number),
            json.dumps(asdict(snapshot)).encode(),
        )
        for partition_dir in snapshot.folders.values():
            self._last_named_by[partition_dir.partition("/period=")[0]] = (
                snapshot.number
            )
        retention_cutoff = snapshot.number - max(
            int(self.spark.conf.get(SNAPSHOT_RETENTION_CONF_KEY, "100")), 1
        )
        for data_dir in [
            data_dir
            for data_dir, number in self._last_named_by.items()
            if number <= retention_cutoff
        ]:
            files.remove_if_owned(self.spark, f"{self.path}/{data_dir}")
            del self._last_named_by[data_dir]

    def _snapshot_file(self, number: int) -> str:
        return f"{self.path}/snapshots/{number:010d}.json"

    @staticmethod
    def _new_folder() -> str:
        return f"data/{files.OWN_MARK}-{uuid.uuid4().hex}"


def _partition_name(partition_expr: Column) -> Column:
    return F.coalesce(partition_expr.cast("string"), F.lit(UNDATED_PARTITION))


def upsert_by(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts rows by ``keys``."""
    return lambda existing_df, updates_df: updates_df.unionByName(
        existing_df.join(updates_df, list(keys), "left_anti")
    )


def sum_by(
    *keys: str, max_columns: Iterable[str] = ()
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys``, takes the maximum of ``max_columns`` and sums the rest."""

    def merge_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        measures = [name for name in updates_df.columns if name not in keys]
        agg_exprs = [
            (F.max if name in max_columns else F.sum)(name).alias(name)
            for name in measures
        ]
        return updates_df.unionByName(existing_df).groupBy(*keys).agg(*agg_exprs)

    return merge_aggregates
