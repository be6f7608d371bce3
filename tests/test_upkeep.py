"""Tests for result store maintenance: partition pruning, snapshot retention, lost message detection and compaction."""

import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from aspectflow.cluster import create_local_dataframe
from aspectflow.jobs import compaction
from aspectflow.operators import monitoring
from aspectflow.plans.defaults import REPORT_TIME
from aspectflow.schema import RESULTS_SCHEMA
from aspectflow.sources import files
from aspectflow.sources.keyed import IdempotentTable, open_message_table, result_folder
from aspectflow.sources.snapshots import (
    SNAPSHOT_RETENTION_CONF_KEY,
    SnapshotTable,
    upsert_by,
)
from aspectflow.streaming.scoring import (
    MessageScorer,
    static_model_source,
    open_dead_letter_table,
    scored_message_folder,
)
from aspectflow.streaming.topic import open_send_log
from tests.support import (
    assert_same_rows,
    physical_plan,
    result_row,
    rows,
    count_input_rows,
    session_settings,
    table,
)

DAY = timedelta(days=1)


def messages(spark, *entries):
    """Build a message DataFrame from (partition, offset, review) tuples. Higher offsets get earlier send times."""
    message_rows = [
        {
            "topic_partition": partition,
            "topic_offset": offset,
            "sent_at": REPORT_TIME - timedelta(seconds=offset),
            "payload": json.dumps({"review": review}).encode(),
        }
        for partition, offset, review in entries
    ]
    return table(spark, "review_messages", message_rows)


def make_results(spark, timestamps, first_id=0):
    return table(
        spark,
        "scored_reviews",
        [result_row(row_id, ts, 1) for row_id, ts in enumerate(timestamps, first_id)],
    )


@pytest.fixture
def folder(spark, tmp_path):
    return result_folder(spark, f"{tmp_path}/the results")


def test_epoch_timestamp_does_not_widen_scan_range_for_recent_rows(spark, tmp_path):
    def make_sends(*timestamps):
        return create_local_dataframe(
            spark, [(ts, "a", 0, 0) for ts in timestamps], send_log.schema
        )

    send_log = open_send_log(spark, f"{tmp_path}/sends")
    epoch = datetime(1970, 1, 1)
    minute = timedelta(minutes=1)
    send_log.append(
        make_sends(
            epoch, *(REPORT_TIME + minutes * minute for minutes in range(0, 300, 10))
        )
    )
    unseen_df = send_log.unseen(
        make_sends(epoch, REPORT_TIME + 250 * minute, REPORT_TIME + 251 * minute)
    )
    assert (
        rows(unseen_df.select("sent_at")) == [(REPORT_TIME + 251 * minute,)]
        and len(unseen_df.inputFiles()) == 2
    )
    assert "GreaterThanOrEqual(sent_at,2024-01-31T04:10)" in physical_plan(unseen_df)


def test_lookup_scans_only_partitions_and_offset_blocks_in_batch(spark, tmp_path):
    message_table = open_message_table(spark, f"{tmp_path}/messages")
    message_table.append(
        messages(
            spark,
            *(
                (partition, block << 20, "")
                for partition in range(3)
                for block in range(4)
            ),
        )
    )
    unseen_df = message_table.unseen(
        messages(spark, (1, 3 << 20, ""), (1, (3 << 20) + 1, ""))
    )
    assert (unseen_df.count(), len(unseen_df.inputFiles())) == (1, 1)


def test_running_job_removes_only_its_own_expired_snapshots(
    spark, tmp_path, monkeypatch
):
    def upsert(day, value):
        snapshot_table.merge(
            create_local_dataframe(spark, [(day, value)], "day int, value int"),
            upsert_by("day"),
            F.col("day"),
        )
        return snapshot_table.current()

    snapshot_table = SnapshotTable(spark, str(tmp_path))
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr(files, "OWN_MARK", "earlier")
        earlier_run_snapshot = upsert(1, 0)
    with session_settings(spark, {SNAPSHOT_RETENTION_CONF_KEY: "2"}):
        *_, previous_snapshot, _ = [
            upsert(2, 0),
            *(upsert(1, value) for value in range(1, 5)),
        ]
    assert len(list((tmp_path / "data").iterdir())) == 4
    assert rows(snapshot_table.read(earlier_run_snapshot)) == [(1, 0)]
    assert sorted(rows(snapshot_table.read(previous_snapshot))) == [
        (1, 3),
        (2, 0),
    ] and sorted(rows(snapshot_table.read())) == [(1, 4), (2, 0)]


def test_find_lost_messages_ranks_only_texts_with_missing_results(spark, monkeypatch):
    def spy_running_total(df, *columns):
        ranked_texts.extend(text for (text,) in rows(df.select("review")))
        return original_running_total(df, *columns)

    original_running_total = monitoring.running_total
    ranked_texts = []
    monkeypatch.setattr(monitoring, "running_total", spy_running_total)
    sent_texts = ["whole", "whole", "spare", "short", "short", "short", "", None]
    messages_df = messages(
        spark, *[(0, offset, text) for offset, text in enumerate(sent_texts)] * 2
    )
    stored_rows = [
        (1, "whole"),
        (1, "whole"),
        (2, "spare"),
        (3, "spare"),
        (None, "short"),
        (4, None),
    ]
    results_df = table(
        spark,
        "scored_reviews",
        [result_row(row_id, None, review=text) for row_id, text in stored_rows],
    )
    assert_same_rows(
        monitoring.find_lost_messages(messages_df, results_df),
        [(0, 3, "short"), (0, 4, "short"), (0, 6, "")],
    )
    assert sorted(ranked_texts) == ["", "short", "short", "short"]


def test_compaction_preserves_rows_across_failures_concurrent_appends_and_replays(
    spark, folder, monkeypatch
):
    def make_batch(batch_id):
        return make_results(
            spark,
            [REPORT_TIME, None, REPORT_TIME - (batch_id + 1) * DAY],
            first_id=10 * batch_id,
        )

    def assert_batches_stored(num_batches):
        expected = [
            row for batch_id in range(num_batches) for row in rows(make_batch(batch_id))
        ]
        assert_same_rows(folder.read().select(*RESULTS_SCHEMA.names), expected)

    original_write = compaction._write
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr(files, "OWN_MARK", "earlier")
        folder.append(make_batch(0))
    folder.append(make_batch(1))
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(
            compaction,
            "_write",
            lambda target, df, plan: original_write(target, df.filter("id > 0"), plan),
        )
        compaction.compact(folder)
    assert_batches_stored(2)

    pre_compaction_df = folder.read()
    with monkeypatch.context() as patch:
        patch.setattr(
            compaction,
            "_write",
            lambda *args: (folder.append(make_batch(2)), original_write(*args)),
        )
        assert compaction.compact(folder) == ["2024-01-31", "undated"]
    assert (
        compaction.remove_replaced_files(folder, DAY) == []
        and pre_compaction_df.count() == 6
    )
    assert_batches_stored(3)

    assert len(compaction.compact(folder)) == 2 and compaction.compact(folder) == []
    retained_paths = compaction.remove_replaced_files(folder, timedelta(0))
    assert len(retained_paths) == 2 and all(
        "part-earlier" in path and Path(path).exists() for path in retained_paths
    )
    assert len(list(Path(folder.path).glob("processed_date=2024-01-31/*.parquet"))) == 1
    folder.append(make_batch(1))
    assert set(compaction.count_files_by_day(folder).values()) == {1}
    assert_batches_stored(3)


@pytest.fixture
def scattered(spark, folder):
    """Append two batches containing a duplicate row and null ids, texts, codes and timestamps. Return their rows."""
    first_batch = [
        result_row(1, REPORT_TIME, 1) | {"pred_price": None},
        result_row(None, None, None, None),
    ]
    second_batch = [
        *[result_row(2, REPORT_TIME, 0, "")] * 2,
        result_row(3, None, 2, None),
    ]
    for batch in (first_batch, [], second_batch):
        folder.append(table(spark, "scored_reviews", batch))
    return rows(table(spark, "scored_reviews", first_batch + second_batch))


def test_compaction_validates_source_rows_without_extra_scan(spark, folder, scattered):
    # Expect three scans: counting the rows, copying them and reading back the output.
    assert count_input_rows(spark, lambda: compaction.compact(folder)) == 3 * len(
        scattered
    )
    assert compaction.count_files_by_day(folder) == {"2024-01-31": 1, "undated": 1}
    assert_same_rows(folder.read().select(*RESULTS_SCHEMA.names), scattered)


def test_compaction_skips_partition_already_at_target_file_count(folder, scattered):
    assert compaction.compact(folder, rows_per_file=3) == ["undated"]
    assert compaction.count_files_by_day(folder) == {"2024-01-31": 2, "undated": 1}
    assert_same_rows(folder.read().select(*RESULTS_SCHEMA.names), scattered)


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "damage",
    [
        {"pred_price": "pred_shipping", "pred_shipping": "pred_price"},
        {"review": "coalesce(review, '')"},
        {"processed_date": "date_add(processed_date, 1)"},
    ],
)
def test_compaction_rejects_corrupted_output(folder, scattered, monkeypatch, damage):
    original_append = files.append_parquet
    corrupted_columns = {name: F.expr(value) for name, value in damage.items()}
    monkeypatch.setattr(
        files,
        "append_parquet",
        lambda df, *args: original_append(df.withColumns(corrupted_columns), *args),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(folder)
    assert_same_rows(folder.read().select(*RESULTS_SCHEMA.names), scattered)


def test_compaction_accepts_valid_output_when_observed_metrics_are_double_counted(
    folder, scattered, monkeypatch
):
    original_get = Observation.get.fget
    doubled_get = property(
        lambda observation: {
            name: 2 * total for name, total in original_get(observation).items()
        }
    )
    monkeypatch.setattr(Observation, "get", doubled_get)
    assert compaction.compact(folder) == ["2024-01-31", "undated"]


def test_reading_compacted_store_lists_directory_once(folder, scattered, monkeypatch):
    compaction.compact(folder)
    original_read = IdempotentTable._read
    listed_paths = []
    monkeypatch.setattr(
        IdempotentTable,
        "_read",
        lambda *args: listed_paths.extend(args[-1]) or original_read(*args),
    )
    assert (
        folder.read().count() == len(scattered) and listed_paths.count(folder.path) == 1
    )
