"""Reports that are updated incrementally as results arrive.

No watermarks are set, because results are sometimes committed days late and must still be counted. State holds one
row per minute or window, so it grows with elapsed time rather than data volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from aspectflow.cluster import cached
from aspectflow.functions.clock import day_of, floor_minute, floor_month
from aspectflow.functions.codes import explode_aspects, sentiment_label
from aspectflow.operators.dashboard import newest_first, trend_measures
from aspectflow.operators.tallies import CODE_COUNTERS, count_by_aspect, top_n_per_group
from aspectflow.operators.trends import filter_timestamped
from aspectflow.schema import NEGATIVE, PRED_COLUMNS, table_schema
from aspectflow.sources.keyed import IdempotentTable
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.streaming.runtime import StreamRun, upsert_sink

MINUTE_COUNTS_SCHEMA = table_schema(
    minute_start=TimestampNTZType(),
    aspect=StringType(),
    sentiment_label=StringType(),
    reviews=LongType(),
)


def maintain_dashboard_counts(
    results: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Maintain review counts per minute, aspect and label. Null and unknown codes count as ``'Invalid'``."""
    counters = list(CODE_COUNTERS.values())
    minute_counts_df = count_by_aspect(
        filter_timestamped(results),
        [floor_minute("processed_at").alias("minute_start")],
        counters,
    )
    stack_args = ", ".join(
        f"{code}, {counter}" for code, counter in CODE_COUNTERS.items()
    )
    stack_args += f", NULL, reviews - {' - '.join(counters)}"
    unpivoted_df = minute_counts_df.selectExpr(
        "minute_start",
        "aspect",
        f"stack({len(counters) + 1}, {stack_args}) AS (code, reviews)",
    )
    label = F.coalesce(sentiment_label(F.col("code")), F.lit("Invalid")).alias(
        "sentiment_label"
    )
    counts_df = unpivoted_df.filter("reviews > 0").select(
        "minute_start", "aspect", label, "reviews"
    )
    return run.start(
        counts_df,
        upsert_sink(table, ["minute_start"], day_of("minute_start")),
        "update",
    )


def maintain_sentiment_trend(
    results: DataFrame,
    table: SnapshotTable,
    run: StreamRun,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> StreamingQuery:
    """Maintain the dashboard's trend measures over sliding windows."""
    windowed_df = results.groupBy(
        F.window("processed_at", window_duration, slide_duration)
    ).agg(*trend_measures())
    trend_df = windowed_df.select(
        F.col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )
    return run.start(
        trend_df, upsert_sink(table, ["window_start"], day_of("window_start")), "update"
    )


def maintain_latest_complaints(
    results: DataFrame, table: SnapshotTable, run: StreamRun, limit: int = 20
) -> StreamingQuery:
    """Maintain the latest negative reviews for each aspect. The output table is the only state."""

    def get_latest_complaints(df: DataFrame) -> DataFrame:
        ranked_df = top_n_per_group(df, ["aspect"], newest_first(), limit)
        return ranked_df.select("aspect", "position", "id", "review", "processed_at")

    def merge_complaints(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_complaints(
            updates_df.unionByName(existing_df).drop("position").distinct()
        )

    opinions_df = results.select(
        "id", "review", "processed_at", explode_aspects(code=PRED_COLUMNS)
    )
    complaints_df = opinions_df.filter(F.col("code") == NEGATIVE)
    return run.start(
        complaints_df,
        lambda batch_df, _: table.merge(
            get_latest_complaints(batch_df), merge_complaints
        ),
    )


def open_alert_log(spark: SparkSession, path: str) -> IdempotentTable:
    """Open the alert log, keyed by minute and aspect."""
    alert_schema = table_schema(
        minute_start=TimestampNTZType(), aspect=StringType(), complaints_seen=LongType()
    )
    return IdempotentTable(
        spark,
        path,
        alert_schema,
        ["minute_start", "aspect"],
        bucket=floor_month("minute_start"),
    )


def emit_complaint_alerts(
    results: DataFrame, alert_log: IdempotentTable, run: StreamRun, threshold: int = 5
) -> StreamingQuery:
    """Append an alert when an aspect's complaint count in a one-minute tumbling window first reaches ``threshold``.

    The log is keyed by minute and aspect, so later complaints and replays do not produce duplicate alerts.
    """
    if threshold < 1:
        raise ValueError("the alert threshold must be at least 1")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            # Repartition to avoid small files: stateful queries run without AQE, so partitions are not coalesced.
            alert_log.insert(alert_log.unseen(batch_df).repartition(alert_log.bucket))

    minute_counts_df = count_by_aspect(
        filter_timestamped(results),
        [floor_minute("processed_at").alias("minute_start")],
        ["negative"],
    )
    alerts_df = minute_counts_df.filter(F.col("negative") >= threshold)
    return run.start(
        alerts_df.selectExpr("minute_start", "aspect", "negative AS complaints_seen"),
        write_batch,
        "update",
    )
