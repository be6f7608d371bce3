"""Small-file compaction for result stores with frequent appends.

Compacted files are written to a hidden subdirectory and validated. Publishing a snapshot file then atomically switches
readers to them, so an interrupted run leaves the table's data unchanged and concurrent appends are unaffected.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.functions.clock import utc_now
from aspectflow.sources import files
from aspectflow.sources.keyed import (
    COMPACTED_DATA_DIR,
    IdempotentTable,
    list_active_files,
)
from aspectflow.sources.snapshots import UNDATED_PARTITION, Snapshot

ROWS_PER_FILE = 1_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the source files."""


def count_files_by_day(store: IdempotentTable) -> Counter[str]:
    """Count the active files in each daily partition."""
    return Counter(
        map(
            _parse_partition_day,
            list_active_files(
                store.appended_files([store.path]), store.compactions.current()
            ),
        )
    )


def compact(store: IdempotentTable, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Rewrite daily partitions that have more files than their row count requires, and return those days."""
    snapshot = store.compactions.current()
    appended_files = store.appended_files([store.path])
    active_files = list_active_files(appended_files, snapshot)
    n_files = Counter(map(_parse_partition_day, active_files))
    fragmented_df = store.read_files(
        [name for name in active_files if n_files[_parse_partition_day(name)] > 1]
    )
    row_counts_df = (
        fragmented_df.groupBy("processed_date")
        .count()
        .select(_partition_day(), "count")
    )
    target_file_counts = {
        day: 1 + rows // rows_per_file for day, rows in row_counts_df.collect()
    }
    compaction_plan = {
        day: count for day, count in target_file_counts.items() if n_files[day] > count
    }
    if not compaction_plan:
        return []

    source_files = [
        name for name in active_files if _parse_partition_day(name) in compaction_plan
    ]
    previously_compacted = _list_compacted_files(store)
    source_observation = Observation()
    _write(
        store,
        fragmented_df.filter(_partition_day().isin(*compaction_plan)).observe(
            source_observation, *_control_totals(store)
        ),
        compaction_plan,
    )
    new_files = sorted(_list_compacted_files(store) - previously_compacted)
    written_totals = _compute_checksums(store, new_files)
    # Task retries can double-count observed metrics, so confirm any mismatch against the source files.
    if (
        written_totals != source_observation.get
        and written_totals != _compute_checksums(store, source_files)
    ):
        raise CompactionError(
            f"the compacted files of {store.path} differ from the stored rows; nothing was replaced"
        )

    existing_files = previously_compacted.union(appended_files)
    replaced = {
        name: replaced_at
        for name, replaced_at in snapshot.properties.get("replaced", {}).items()
        if name in existing_files
    }
    replaced |= dict.fromkeys(source_files, utc_now().isoformat())
    retained_files = [
        name for name in snapshot.properties.get("live", []) if name not in replaced
    ]
    store.compactions.publish(
        Snapshot(
            snapshot.number + 1,
            properties={"live": retained_files + new_files, "replaced": replaced},
        )
    )
    return sorted(compaction_plan)


def remove_replaced_files(store: IdempotentTable, grace_period: timedelta) -> list[str]:
    """Delete files written by this process that were replaced at least ``grace_period`` ago.

    Files from earlier runs are never deleted. Returns the paths of the expired ones so their owner can clean them up.
    """
    replaced = store.compactions.current().properties.get("replaced", {})
    cutoff = utc_now() - grace_period
    expired = [
        f"{store.path}/{name}"
        for name, replaced_at in replaced.items()
        if datetime.fromisoformat(replaced_at) <= cutoff
    ]
    return [
        path
        for path in expired
        if files.exists(store.spark, path)
        and not files.remove_if_owned(store.spark, path)
    ]


def _partition_day() -> Column:
    return F.coalesce(
        F.col("processed_date").cast("string"), F.lit(UNDATED_PARTITION)
    ).alias("day")


def _parse_partition_day(name: str) -> str:
    return (
        name.split("/")[-2]
        .removeprefix("processed_date=")
        .replace("__HIVE_DEFAULT_PARTITION__", UNDATED_PARTITION)
    )


def _list_compacted_files(store: IdempotentTable) -> set[str]:
    """List all files in the hidden compaction directory, including those left by interrupted runs."""
    compacted_dir = f"{store.path}/{COMPACTED_DATA_DIR}"
    if not files.exists(store.spark, compacted_dir):
        return set()
    paths = files.get_input_paths(
        store.spark.read.schema(store.schema).parquet(compacted_dir)
    )
    return {
        COMPACTED_DATA_DIR + path.rpartition(COMPACTED_DATA_DIR)[2] for path in paths
    }


def _write(store: IdempotentTable, rows: DataFrame, n_files: dict[str, int]) -> None:
    # The plan has one row per day, so it is small enough to broadcast.
    plan_df = F.broadcast(
        create_local_dataframe(
            store.spark, list(n_files.items()), "day string, n_files long"
        )
    )
    bucket = F.pmod(F.xxhash64(*store.keys), F.col("n_files"))
    repartitioned_df = (
        rows.select("*", _partition_day())
        .join(plan_df, "day")
        .repartition("day", bucket)
        .select(*rows.columns)
    )
    sorted_df = repartitioned_df.sortWithinPartitions("processed_date", *store.keys)
    files.append_parquet(
        sorted_df, f"{store.path}/{COMPACTED_DATA_DIR}", ["processed_date"]
    )


def _control_totals(store: IdempotentTable) -> list[Column]:
    """Return aggregates for the row count and a checksum over all columns, including the partition date."""
    columns = [*store.schema.names, "processed_date"]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias("checksum"),
    ]


def _compute_checksums(
    store: IdempotentTable, file_names: Sequence[str]
) -> dict[str, Any]:
    return store.read_files(file_names).agg(*_control_totals(store)).first().asDict()
