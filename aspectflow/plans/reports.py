"""Dashboard queries and long-term sentiment reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aspectflow.cluster import new_work_dir
from aspectflow.jobs import results as result_jobs
from aspectflow.operators import dashboard, trends
from aspectflow.plans.defaults import REPORT_TIME
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import read_table


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute and store every dashboard panel for the last 24 hours."""
    panels = SnapshotTable(spark, output or new_work_dir(spark, "dashboard"))
    result_jobs.refresh_dashboard(
        read_table(spark, data_dir, "scored_reviews"), panels, "24 hours", as_of
    )
    return panels.read()


def sentiment_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count reviews by aspect and sentiment code for every lookback preset."""
    results = read_table(spark, data_dir, "scored_reviews")
    return dashboard.sentiment_distribution(
        results, lookbacks=list(dashboard.LOOKBACK_PRESETS.values()), as_of=as_of
    )


def sentiment_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the per-minute trend of price, quality and general sentiment over 30 days."""
    results = read_table(spark, data_dir, "scored_reviews")
    return dashboard.sentiment_trend(results, dashboard.preset_hours("30 days"), as_of)


def overall_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return review totals for every lookback preset, plus an unknown preset that falls back to 24 hours."""
    results = read_table(spark, data_dir, "scored_reviews")
    return dashboard.overall_stats(
        results, [*dashboard.LOOKBACK_PRESETS, "all time"], as_of
    )


def aspect_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count positive, negative and neutral reviews per aspect over the last 24 hours."""
    return dashboard.aspect_comparison(
        read_table(spark, data_dir, "scored_reviews"), as_of=as_of
    )


def sentiment_share(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the share of each sentiment per aspect over the last 24 hours."""
    return dashboard.sentiment_share(
        read_table(spark, data_dir, "scored_reviews"), as_of=as_of
    )


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most recently scored reviews."""
    return dashboard.recent_reviews(
        read_table(spark, data_dir, "scored_reviews"), limit=20
    )


def labelled_recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent reviews with sentiment labels and the dashboard's column headings."""
    return dashboard.label_reviews(recent_reviews(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment counts by hour, by day and overall for drill-down reporting."""
    return trends.sentiment_rollup(read_table(spark, data_dir, "scored_reviews"))


def week_over_week_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aspects by their weekly share of negative mentions and compute the week-over-week change."""
    return trends.week_over_week_complaints(
        read_table(spark, data_dir, "scored_reviews")
    )


def rolling_net_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return 30 days of hourly net sentiment per aspect, using a trailing 24-hour window."""
    return trends.rolling_net_sentiment(
        read_table(spark, data_dir, "scored_reviews"), as_of=as_of
    )
