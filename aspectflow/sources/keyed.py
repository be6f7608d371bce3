"""Append-only Parquet tables with idempotent writes, deduplicated by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from aspectflow import schema
from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.clock import day_of
from aspectflow.sources import files
from aspectflow.sources.snapshots import Snapshot, SnapshotTable

COMPACTED_DATA_DIR = "_compacted/data"

_OFFSET_BLOCK_BITS = 18
_MAX_BUCKET_LOOKUPS = 1_000


@dataclass(frozen=True, eq=False)
class IdempotentTable:
    """A Parquet table that skips existing keys on append, making replays and retries idempotent.

    ``bucket`` is a coarse partition expression derived from the keys. An append reads only the partitions that can
    contain its keys, regardless of table size. Key ranges are computed per bucket, so a single late row does not
    widen the scan of other buckets. ``by_day`` also partitions by ``processed_date``, for partition pruning in
    reports and for ``compaction``. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    bucket: Column | None = None
    by_day: bool = False

    @property
    def compactions(self) -> SnapshotTable:
        """The compaction log. Each snapshot lists ``live`` compacted files and timestamped ``replaced`` files."""
        return SnapshotTable(self.spark, f"{self.path}/_compacted")

    def read(self) -> DataFrame:
        """Read all rows, including ``processed_date`` if partitioned by day. Raises if nothing was ever appended."""
        return self._scan([self.path])

    def appended_files(self, directories: Sequence[str]) -> list[str]:
        """List the appended files in ``directories``, as paths relative to the table root."""
        return self._file_names(self._read(self.path, directories))

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given appended or compacted files."""
        appended_df = self._read(
            self.path,
            [
                f"{self.path}/{name}"
                for name in file_names
                if not name.startswith(COMPACTED_DATA_DIR)
            ],
        )
        compacted_paths = [
            f"{self.path}/{name}"
            for name in file_names
            if name.startswith(COMPACTED_DATA_DIR)
        ]
        return appended_df.unionByName(
            self._read(f"{self.path}/{COMPACTED_DATA_DIR}", compacted_paths)
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows with new keys. Keys must be unique within ``df``."""
        self.insert(self.unseen(df))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        if not files.exists(self.spark, self.path):
            return df
        range_keys = [
            self.schema[key]
            for key in self.keys
            if self.schema[key].dataType != StringType()
        ]
        bounds = [
            F.array(F.min(key.name), F.max(key.name))
            .cast("array<string>")
            .alias(key.name)
            for key in range_keys
        ]
        bucket = F.lit("") if self.bucket is None else self.bucket.cast("string")
        key_ranges = (
            df.groupBy(bucket.alias("bucket"))
            .agg(*bounds)
            .orderBy("bucket")
            .take(_MAX_BUCKET_LOOKUPS + 1)
        )
        if not key_ranges:
            return df
        if len(key_ranges) > _MAX_BUCKET_LOOKUPS:
            directories, key_ranges = [self.path], df.agg(*bounds).collect()
        elif self.bucket is None:
            directories = [self.path]
        else:
            bucket_dirs = (f"{self.path}/bucket={row.bucket}" for row in key_ranges)
            directories = [
                directory
                for directory in bucket_dirs
                if files.exists(self.spark, directory)
            ]
        range_filter = " OR ".join(
            " AND ".join(_range_predicate(key, row) for key in range_keys) or "true"
            for row in key_ranges
        )
        return df.join(
            self._scan(directories).filter(range_filter).select(*self.keys),
            list(self.keys),
            "left_anti",
        )

    def insert(self, df: DataFrame) -> None:
        """Write rows returned by ``unseen``. Rebalancing splits skewed partitions and coalesces small ones."""
        partition_spec = self._layout()
        output_df = df.select(
            *self.schema.names,
            *(expr.alias(field.name) for field, expr in partition_spec),
        )
        partition_columns = [field.name for field, _ in partition_spec]
        files.append_parquet(
            output_df.hint("rebalance", *partition_columns),
            self.path,
            partition_columns,
        )

    def _layout(self) -> list[tuple[StructField, Column]]:
        partition_spec = (
            []
            if self.bucket is None
            else [(StructField("bucket", StringType()), self.bucket)]
        )
        if self.by_day:
            partition_spec.append(
                (StructField("processed_date", DateType()), day_of("processed_at"))
            )
        return partition_spec

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        # List the files before reading the compaction log, so a compaction that commits in between is not missed.
        appended_df = self._read(self.path, directories)
        compaction = self.compactions.current()
        if not compaction.number:
            return appended_df
        return self.read_files(
            list_active_files(self._file_names(appended_df), compaction)
        )

    def _file_names(self, appended_df: DataFrame) -> list[str]:
        depth = len(self._layout()) + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in files.get_input_paths(appended_df)
        ]

    def _read(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        read_schema = StructType(
            [*self.schema, *(field for field, _ in self._layout())]
        )
        if not paths:
            return create_local_dataframe(self.spark, [], read_schema).drop("bucket")
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("bucket")
        )


def list_active_files(appended_files: Sequence[str], compaction: Snapshot) -> list[str]:
    """List the files visible to readers: appended files not yet replaced, plus live compacted files."""
    replaced_files = compaction.properties.get("replaced", {})
    return [
        *(name for name in appended_files if name not in replaced_files),
        *compaction.properties.get("live", []),
    ]


def _range_predicate(key: StructField, bounds: Row) -> str:
    low, high = (
        f"CAST('{bound}' AS {key.dataType.simpleString()})"
        for bound in bounds[key.name]
    )
    return f"{key.name} >= {low} AND {key.name} <= {high}"


def result_folder(spark: SparkSession, path: str) -> IdempotentTable:
    """Open the result table, keyed by ``id`` and partitioned by processing date."""
    return IdempotentTable(spark, path, schema.RESULTS_SCHEMA, ["id"], by_day=True)


def open_message_table(
    spark: SparkSession, path: str, *fields: StructField, by_day: bool = False
) -> IdempotentTable:
    """Open a table keyed by topic partition and offset, with ``fields`` as additional columns."""
    table_schema = StructType(
        [
            *(schema.MESSAGES_SCHEMA[name] for name in schema.TOPIC_POSITION_COLUMNS),
            *fields,
        ]
    )
    offset_bucket = F.concat_ws(
        "_", "topic_partition", F.shiftright("topic_offset", _OFFSET_BLOCK_BITS)
    )
    return IdempotentTable(
        spark,
        path,
        table_schema,
        ["topic_offset", "topic_partition"],
        offset_bucket,
        by_day,
    )
