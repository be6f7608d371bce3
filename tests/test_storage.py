"""Tests for the storage backends: idempotent replays and consistency after failed writes."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.schema import RESULTS_SCHEMA
from aspectflow.sources.database import Database, ResultDatabase
from aspectflow.sources.keyed import result_folder
from aspectflow.sources.snapshots import SnapshotTable, upsert_by
from aspectflow.sources.tables import read_table
from tests.support import assert_same_rows, rows, session_settings, table


@pytest.fixture
def results(spark, odd_dir):
    return read_table(spark, odd_dir, "scored_reviews")


@pytest.fixture
def in_folder(spark, tmp_path):
    return result_folder(spark, f"{tmp_path}/results")


@pytest.fixture
def in_database(spark, tmp_path):
    return ResultDatabase(Database.embedded(spark, f"{tmp_path}/database"))


@pytest.fixture(params=["in_folder", "in_database"])
def result_store(request):
    return request.getfixturevalue(request.param)


def inject_write_failure(results):
    return results.withColumn(
        "review",
        F.when(F.col("id") < 2**40, F.col("review")).otherwise(F.raise_error("stop")),
    )


def test_append_deduplicates_overlapping_batches(result_store, results):
    for batch_df in (results.limit(0), results.filter("id % 3 = 0"), results, results):
        result_store.append(batch_df)
    assert_same_rows(result_store.read().select(*RESULTS_SCHEMA.names), results)


def test_failed_append_raises_and_succeeds_on_retry(result_store, results):
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="stop"):
        result_store.append(inject_write_failure(results))
    result_store.append(results)
    assert_same_rows(result_store.read().select(*RESULTS_SCHEMA.names), results)


def test_append_does_not_commit_orphaned_staging_files(in_folder, results):
    staging_path = f"{in_folder.path}/_temporary/0/task_202401010000_0000_m_000000/processed_date=2024-01-30"
    results.write.parquet(staging_path)
    in_folder.append(results)
    assert in_folder.read().count() == results.count()


def test_database_append_is_idempotent_when_committed_task_is_retried(
    in_database, results, monkeypatch
):
    def insert_with_duplicates(database, pending_df, table_name):
        monkeypatch.undo()
        database.insert(pending_df.filter("id < 500"), table_name)
        database.insert(pending_df, table_name)

    monkeypatch.setattr(Database, "insert", insert_with_duplicates)
    in_database.append(results)
    assert_same_rows(in_database.read(), results)


def test_database_raises_on_missing_table_or_null_review(spark, in_database):
    with pytest.raises(Py4JJavaError, match="does not exist"):
        in_database.read()
    with pytest.raises(Py4JJavaError, match="NULL value"):
        in_database.append(table(spark, "scored_reviews", [{"id": 1}]))


def test_jdbc_options_are_read_from_session_config(spark):
    with pytest.raises(RuntimeError, match="spark.aspectflow.jdbc.url"):
        Database.from_session(spark)
    # The URL and password are dummy values for the test.
    options = {
        "url": "jdbc:postgresql://db.invalid/reviews",
        "password": "not-a-secret",
        "maxConnections": "3",
    }
    with session_settings(
        spark,
        {f"spark.aspectflow.jdbc.{name}": value for name, value in options.items()},
    ):
        database = Database.from_session(spark)
    assert database == Database(
        spark, options["url"], {"password": options["password"]}, 3
    )
    assert options["password"] not in repr(database)


def test_snapshot_reads_are_isolated_from_failed_and_later_writes(
    spark, tmp_path, results
):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    snapshot_table.replace(results)
    initial_snapshot_df = snapshot_table.read()
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="stop"):
        snapshot_table.replace(inject_write_failure(results))
    assert_same_rows(snapshot_table.read(), results)
    snapshot_table.replace(results.limit(1))
    assert (snapshot_table.read().count(), initial_snapshot_df.count()) == (
        1,
        results.count(),
    )


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    base_snapshot = snapshot_table.current()
    snapshot_table.replace(spark.range(1), base_snapshot)
    with pytest.raises(FileExistsError):
        snapshot_table.replace(spark.range(2), base_snapshot)
    assert snapshot_table.read().count() == 1


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))

    def upsert(*updates):
        snapshot_table.merge(
            create_local_dataframe(spark, updates, "day int, key int, value int"),
            upsert_by("key"),
            F.col("day"),
        )
        return snapshot_table.current().folders

    dirs_before = upsert((1, 10, 0), (2, 20, 0), (2, 21, 0))
    dirs_after = upsert((2, 21, 5), (None, 30, 5))
    assert dirs_before["1"] == dirs_after["1"] and dirs_before["2"] != dirs_after["2"]
    assert upsert() == dirs_after
    assert_same_rows(
        snapshot_table.read(), [(1, 10, 0), (2, 20, 0), (2, 21, 5), (None, 30, 5)]
    )
