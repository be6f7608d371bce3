"""Test that streaming results are consistent across micro-batch boundaries, restarts and batch replays."""

import random
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aspectflow.jobs.ingest import publish_and_score
from aspectflow.models.scoring import score_reviews
from aspectflow.plans import ingest, streams, streams_sql
from aspectflow.plans.defaults import NETWORK, REPORT_TIME, STALE_NETWORK
from aspectflow.schema import ASPECTS, TOPIC_POSITION_COLUMNS
from aspectflow.sources.database import Database, ResultDatabase
from aspectflow.sources.keyed import IdempotentTable
from aspectflow.sources.registry import FolderRegistry
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import read_table, stream_table
from aspectflow.sources.topic import FolderTopic
from aspectflow.streaming.reports import maintain_dashboard_counts
from aspectflow.streaming.runtime import StreamRun
from aspectflow.streaming.scoring import (
    ProductionModelSource,
    MessageScorer,
    static_model_source,
    open_dead_letter_table,
    scored_message_folder,
)
from tests import brute_force
from tests.odd_tables import (
    NEWEST_VERSION,
    PRODUCTION_VERSION,
    TABLES,
    WEIGHTLESS_MODEL,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    get_predicted_codes,
    records,
    result_row,
    rows,
    session_settings,
    read_records,
)

MESSAGES = TABLES["review_messages"]
REVIEWS = brute_force.topic_reviews(MESSAGES)


def position(row):
    return tuple(row[name] for name in TOPIC_POSITION_COLUMNS)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max((file.name for file in commits_dir.glob("[0-9]*")), key=int)
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_interrupted(spark, tmp_path):
    """Run a query on a third of its input, delete its last commit, then resume with the rest in two more batches."""

    def run(query, *streamed_tables):
        input_dir = tmp_path / "data"
        output_dir = tmp_path / "output"
        for name in ("model_artifacts", "model_weights"):
            add_file(input_dir, name, TABLES[name])
        for batch_index in range(3):
            for name in streamed_tables:
                add_file(
                    input_dir,
                    name,
                    random.Random(name).sample(TABLES[name], len(TABLES[name]))[
                        batch_index::3
                    ],
                )
            if batch_index == 0:
                query(spark, str(input_dir), str(output_dir))
                delete_last_commits(output_dir)
        return query(spark, str(input_dir), str(output_dir), max_files=1)

    return run


@pytest.fixture
def scorer(spark, store, tmp_path):
    results = scored_message_folder(spark, f"{tmp_path}/results")
    rejects = open_dead_letter_table(spark, f"{tmp_path}/rejects")
    return MessageScorer(static_model_source(store, NETWORK), results, rejects)


@pytest.fixture
def drain(spark, odd_dir, tmp_path):
    run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
    return lambda scorer: scorer.start(
        stream_table(spark, odd_dir, "review_messages", 2), run
    ).awaitTermination()


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_dashboard_counts", ["scored_reviews"]),
        ("stream_sentiment_trend", ["scored_reviews"]),
        ("stream_latest_complaints", ["scored_reviews"]),
        ("stream_event_time_sentiment", ["review_messages"]),
        ("stream_topic_health", ["review_messages"]),
        ("stream_topic_to_dashboard", ["review_messages"]),
        ("stream_live_accuracy", ["model_outputs", "test_reviews"]),
    ],
)
def test_interrupted_stream_matches_batch_result(
    run_interrupted, odd_dir, name, streamed
):
    assert_matches_sql(
        run_interrupted(getattr(streams, name), *streamed),
        odd_dir,
        getattr(streams_sql, name.upper()),
    )


def test_live_accuracy_handles_duplicates_across_arrow_batches(spark, odd_dir):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_matches_sql(
            streams.stream_live_accuracy(spark, odd_dir),
            odd_dir,
            streams_sql.STREAM_LIVE_ACCURACY,
        )


def test_streaming_report_has_one_file_per_day(spark, odd_dir):
    counts_df = streams.stream_dashboard_counts(spark, odd_dir)
    assert (
        len(counts_df.inputFiles())
        == counts_df.selectExpr("date(minute_start)").distinct().count()
    )


def test_every_message_is_scored_or_rejected_exactly_once(
    spark, run_interrupted, odd_dir, tmp_path
):
    scored_rows = records(
        run_interrupted(streams.score_review_stream, "review_messages")
    )
    network = brute_force.Network(odd_dir, NETWORK)
    assert_same_rows(
        [
            (position(row), row["review"], get_predicted_codes(row))
            for row in scored_rows
        ],
        [
            (topic_position, message["review"], network.codes(message["review"]))
            for topic_position, message in REVIEWS.items()
        ],
    )
    assert len({row["id"] for row in scored_rows}) == len(scored_rows)
    assert len({row["processed_at"] for row in scored_rows}) == 3

    rejected_df = (
        open_dead_letter_table(spark, f"{tmp_path}/output/results-rejected")
        .read()
        .select(*TOPIC_POSITION_COLUMNS, "payload")
    )
    assert_same_rows(
        rejected_df,
        {
            (*position(row), row["payload"])
            for row in MESSAGES
            if position(row) not in REVIEWS
        },
    )


def test_resends_are_deduplicated_and_keep_an_original_topic_position(run_interrupted):
    deduplicated_rows = records(
        run_interrupted(streams.stream_drop_resends, "review_messages")
    )
    expected = {(message["sent_at"], message["review"]) for message in REVIEWS.values()}
    assert sorted(
        (row["sent_at"], row["review"]) for row in deduplicated_rows
    ) == sorted(expected)
    assert len(expected) < len(REVIEWS)
    assert all(
        row.items() <= REVIEWS[position(row)].items() for row in deduplicated_rows
    )


def test_alerts_once_per_minute_and_aspect_that_reaches_threshold(run_interrupted):
    complaint_counts = Counter(
        (row["processed_at"].replace(second=0, microsecond=0), aspect)
        for row in TABLES["scored_reviews"]
        for aspect in ASPECTS
        if row["processed_at"] and row[f"pred_{aspect}"] == 0
    )
    alerts = rows(run_interrupted(streams.stream_complaint_alerts, "scored_reviews"))
    assert sorted(alert[:2] for alert in alerts) == sorted(
        key for key, count in complaint_counts.items() if count >= 5
    )
    assert alerts and all(
        5 <= count <= complaint_counts[minute, aspect]
        for minute, aspect, count in alerts
    )


def test_alert_is_emitted_by_batch_that_reaches_threshold(spark, tmp_path):
    minute = datetime(2024, 1, 30, 10, 5)
    for second in range(3):
        add_file(
            tmp_path,
            "scored_reviews",
            [result_row(second, minute.replace(second=second), code=0)],
        )
    alerts_df = streams.stream_complaint_alerts(
        spark, str(tmp_path), max_files=1, threshold=2
    )
    assert_same_rows(alerts_df, [(minute, aspect, 2) for aspect in ASPECTS])


def test_failed_write_stops_stream_without_data_loss(scorer, drain, monkeypatch):
    original_insert = IdempotentTable.insert

    def fail_on_rejects(sink, df):
        if sink is scorer.rejects:
            raise OSError("disk full")
        original_insert(sink, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(IdempotentTable, "insert", fail_on_rejects)
        drain(scorer)
    drain(scorer)
    assert sorted(
        rows(scorer.results.read().select(*TOPIC_POSITION_COLUMNS))
    ) == sorted(REVIEWS)
    assert scorer.rejects.read().count() == len(
        {position(row) for row in MESSAGES}
    ) - len(REVIEWS)


def test_stream_supports_fallback_scoring_with_database_sink(
    spark, scorer, store, drain, tmp_path
):
    results = ResultDatabase(Database.embedded(spark, f"{tmp_path}/database"))
    drain(
        replace(
            scorer,
            models=static_model_source(store, STALE_NETWORK),
            results=results,
            on_error="fallback",
        )
    )
    assert_same_rows(
        results.read().select("review"),
        [(message["review"],) for message in REVIEWS.values()],
    )
    failed_df = score_reviews(
        results.read().select("id", "review"), store.load(STALE_NETWORK), "fallback"
    ).dropna()
    assert_same_rows(
        results.failures().select("id", "model_version"),
        failed_df.select("id", F.lit(STALE_NETWORK)),
    )
    assert 0 < results.failures().dropna().count() < len(REVIEWS)


def test_running_streams_process_late_file_modified_30_days_ago(
    spark, scorer, tmp_path
):
    def add_input_files(index, days_old):
        for name, row in (
            ("review_messages", messages[index]),
            ("scored_reviews", result_row(index, REPORT_TIME)),
        ):
            add_file(tmp_path, name, [row], modified=time.time() - days_old * 86_400)

    def start_query(job, name, *args):
        run = StreamRun(f"{tmp_path}/checkpoint-{name}", interval="100 milliseconds")
        return job(stream_table(spark, str(tmp_path), name), *args, run)

    messages = list(REVIEWS.values())
    counts_table = SnapshotTable(spark, f"{tmp_path}/counts")
    add_input_files(0, days_old=0)
    queries = [
        start_query(scorer.start, "review_messages"),
        start_query(maintain_dashboard_counts, "scored_reviews", counts_table),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        add_input_files(1, days_old=30)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert scorer.results.read().count() == 2
    assert set(rows(counts_table.read().select("reviews"))) == {(2,)}


def test_streaming_dashboard_counts_only_last_24_hours(spark, tmp_path):
    for name in ("model_artifacts", "model_weights"):
        add_file(tmp_path, name, TABLES[name])
    for message, minutes_before in zip(REVIEWS.values(), (24 * 60 + 1, 24 * 60, 0)):
        add_file(tmp_path, "review_messages", [message])
        as_of = REPORT_TIME - timedelta(minutes=minutes_before)
        counts_df = streams.stream_topic_to_dashboard(
            spark, str(tmp_path), f"{tmp_path}/output", as_of=as_of
        )
    assert dict(rows(counts_df.groupBy("aspect").sum("reviews"))) == dict.fromkeys(
        ASPECTS, 2
    )


def test_consumer_stopped_during_publish_resumes_without_duplicates(
    spark, odd_dir, scorer, tmp_path, monkeypatch
):
    def start_pipeline(review_files_df, drain):
        run = StreamRun(
            f"{tmp_path}/checkpoint", interval="100 milliseconds", drain=drain
        )
        return publish_and_score(
            review_files_df, topic, f"{tmp_path}/refused", scorer, run
        )

    def publish_and_stop_consumer_midway(_, payloads_df):
        monkeypatch.undo()
        topic.publish(payloads_df.filter("crc32(payload) % 2 = 0"))
        (consumer,) = spark.streams.active
        consumer.processAllAvailable()
        consumer.stop()
        topic.publish(payloads_df.filter("crc32(payload) % 2 = 1"))

    topic = FolderTopic(spark, f"{tmp_path}/topic")
    review_files_df = read_table(spark, odd_dir, "review_files")
    monkeypatch.setattr(FolderTopic, "publish", publish_and_stop_consumer_midway)
    start_pipeline(review_files_df.filter("dataset = 'test'"), drain=False)
    assert 0 < scorer.results.read().count() < topic.read().count()
    for _ in range(2):
        start_pipeline(review_files_df, drain=True).awaitTermination()
        assert scorer.results.read().count() == len(
            brute_force.csv_records(TABLES["review_files"])
        )


def test_running_stream_loads_promoted_models_and_fails_on_invalid_model(
    spark, odd_dir, store, scorer, tmp_path
):
    registry = FolderRegistry(spark, f"{tmp_path}/registry").create(
        read_table(spark, odd_dir, "model_versions")
    )
    scorer = replace(scorer, models=ProductionModelSource(registry, store))
    run = StreamRun(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    first, second, third = list(REVIEWS.values())[:3]

    add_file(tmp_path, "review_messages", [first])
    messages_df = stream_table(spark, str(tmp_path), "review_messages")
    query = scorer.start(messages_df, run)
    try:
        query.processAllAvailable()
        registry.promote_version(NEWEST_VERSION)
        add_file(tmp_path, "review_messages", [first, second])
        query.processAllAvailable()
        registry.promote_path(WEIGHTLESS_MODEL)
        add_file(tmp_path, "review_messages", [third])
        with pytest.raises(StreamingQueryException, match="ModelLoadError"):
            query.processAllAvailable()
    finally:
        query.stop()

    registry.promote_version(PRODUCTION_VERSION)
    scorer.start(messages_df, replace(run, drain=True)).awaitTermination()
    message_versions = zip(
        (first, second, third), (PRODUCTION_VERSION, NEWEST_VERSION, PRODUCTION_VERSION)
    )
    expected = [(*position(message), version) for message, version in message_versions]
    assert_same_rows(
        scorer.results.read().select(*TOPIC_POSITION_COLUMNS, "model_version"), expected
    )


def test_published_test_files_are_scored(spark, data_dir):
    labelled_rows = brute_force.csv_records(read_records(data_dir, "review_files"))
    text_counts = Counter(
        record["review"] or ""
        for record in labelled_rows
        if record["dataset"] == "test"
    )
    network = brute_force.Network(data_dir, NETWORK)
    expected = [
        (text, *network.codes(text), count) for text, count in text_counts.items()
    ]
    assert_same_rows(ingest.publish_and_score_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        streams.score_review_stream,
        streams.stream_drop_resends,
        streams.stream_complaint_alerts,
        ingest.publish_and_score_files,
    ],
)
def test_empty_stream_returns_empty_table(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
