"""Streaming jobs that stop after processing all available input.

Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aspectflow.cluster import new_work_dir
from aspectflow.functions.clock import utc_now
from aspectflow.models.store import ModelStore
from aspectflow.operators.dashboard import distribution_from_minute_counts
from aspectflow.plans.defaults import NETWORK, REPORT_TIME, SERVED_MODEL
from aspectflow.schema import TOPIC_POSITION_COLUMNS, RESULTS_SCHEMA
from aspectflow.sources.keyed import IdempotentTable
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import stream_parquet, stream_table
from aspectflow.streaming import accuracy, reports, scoring, topic
from aspectflow.streaming.runtime import StreamRun


def _prepare_stream_run(
    spark: SparkSession, output: str | None, name: str
) -> tuple[str, StreamRun]:
    """Return a job's output table path and a ``StreamRun`` that checkpoints to a sibling directory."""
    output_dir = output or new_work_dir(spark, name)
    return f"{output_dir}/{name}", StreamRun(f"{output_dir}/checkpoint", drain=True)


def _score_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    max_files: int | None,
    model_path: str,
    clock: Callable[[], datetime] = utc_now,
) -> IdempotentTable:
    path, run = _prepare_stream_run(spark, output, "results")
    results = scoring.scored_message_folder(spark, path)
    dead_letters = scoring.open_dead_letter_table(spark, f"{path}-rejected")
    model_source = scoring.static_model_source(
        ModelStore.from_tables(spark, data_dir), model_path
    )
    messages = stream_table(spark, data_dir, "review_messages", max_files)
    scoring.MessageScorer(model_source, results, dead_letters, clock=clock).start(
        messages, run
    ).awaitTermination()
    return results


def score_review_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score every review on the topic with the served network, routing invalid messages to a dead-letter table."""
    return (
        _score_topic(spark, data_dir, output, max_files, NETWORK)
        .read()
        .select(*TOPIC_POSITION_COLUMNS, *RESULTS_SCHEMA.names)
    )


def stream_topic_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the streaming pipeline end to end: score the topic, count results by minute and sum the last 24 hours."""
    output = output or new_work_dir(spark, "live-path")
    results = _score_topic(
        spark, data_dir, f"{output}/scoring", max_files, SERVED_MODEL, lambda: as_of
    )
    path, run = _prepare_stream_run(spark, f"{output}/counting", "minute-counts")
    counts = SnapshotTable(spark, path)
    reports.maintain_dashboard_counts(
        stream_parquet(spark, results.path, RESULTS_SCHEMA), counts, run
    ).awaitTermination()
    return distribution_from_minute_counts(
        counts.read_or_empty(reports.MINUTE_COUNTS_SCHEMA), as_of=as_of
    )


def stream_event_time_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score the topic and count sentiment in hourly event-time windows, based on when reviews were sent."""
    path, run = _prepare_stream_run(spark, output, "hourly-sentiment")
    table = SnapshotTable(spark, path)
    model = ModelStore.from_tables(spark, data_dir).load(SERVED_MODEL)
    messages = stream_table(spark, data_dir, "review_messages", max_files)
    topic.maintain_event_time_sentiment(messages, model, table, run).awaitTermination()
    return table.read()


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Deduplicate topic messages resent by producer retries."""
    path, run = _prepare_stream_run(spark, output, "sends")
    send_log = topic.open_send_log(spark, path)
    topic.drop_resends(
        stream_table(spark, data_dir, "review_messages", max_files), send_log, run
    ).awaitTermination()
    return send_log.read()


def stream_topic_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Monitor message volume, redeliveries, malformed messages and missing offsets per partition."""
    path, run = _prepare_stream_run(spark, output, "topic-health")
    table = SnapshotTable(spark, path)
    messages = stream_table(spark, data_dir, "review_messages", max_files)
    topic.maintain_topic_health(messages, table, run).awaitTermination()
    return table.read()


def stream_dashboard_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update the dashboard's counts by minute, aspect and sentiment."""
    path, run = _prepare_stream_run(spark, output, "minute-counts")
    table = SnapshotTable(spark, path)
    results = stream_table(spark, data_dir, "scored_reviews", max_files)
    reports.maintain_dashboard_counts(results, table, run).awaitTermination()
    return table.read()


def stream_sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the sentiment trend over 15-minute windows that slide by 5 minutes."""
    path, run = _prepare_stream_run(spark, output, "sliding-trend")
    table = SnapshotTable(spark, path)
    results = stream_table(spark, data_dir, "scored_reviews", max_files)
    reports.maintain_sentiment_trend(results, table, run).awaitTermination()
    return table.read()


def stream_latest_complaints(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a table of the 20 most recent negative reviews per aspect."""
    path, run = _prepare_stream_run(spark, output, "latest-complaints")
    table = SnapshotTable(spark, path)
    results = stream_table(spark, data_dir, "scored_reviews", max_files)
    reports.maintain_latest_complaints(results, table, run).awaitTermination()
    return table.read()


def stream_complaint_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
    threshold: int = 5,
) -> DataFrame:
    """Emit one alert per aspect and one-minute tumbling window when the complaint count reaches ``threshold``."""
    path, run = _prepare_stream_run(spark, output, "alerts")
    alert_log = reports.open_alert_log(spark, path)
    results = stream_table(spark, data_dir, "scored_reviews", max_files)
    reports.emit_complaint_alerts(results, alert_log, run, threshold).awaitTermination()
    return alert_log.read()


def stream_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update each model's accuracy as its outputs and the labels arrive on separate streams."""
    path, run = _prepare_stream_run(spark, output, "live-accuracy")
    table = SnapshotTable(spark, path)
    outputs, test_reviews = (
        stream_table(spark, data_dir, name, max_files)
        for name in ("model_outputs", "test_reviews")
    )
    accuracy.maintain_live_accuracy(
        outputs, test_reviews, table, run
    ).awaitTermination()
    return table.read()
