"""Commands that compute and display batch and streaming reports."""

import inspect
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectflow import schema
from aspectflow.cli import options
from aspectflow.cli.inputs import CommandContext, UsageError
from aspectflow.cli.options import command, option
from aspectflow.jobs import results as result_jobs
from aspectflow.operators import dashboard
from aspectflow.plans.catalog import discover_queries
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import stream_parquet
from aspectflow.streaming import accuracy, reports, topic

_LIVE_REPORT = (options.RESULT_FILES, options.OUTPUT, *options.STREAM)
_LOOKBACK = option(
    "--lookback",
    f"one of {list(dashboard.LOOKBACK_PRESETS)}; others mean 24 hours",
    default="24 hours",
)


@command(
    options.RESULTS,
    options.OUTPUT,
    options.AS_OF,
    _LOOKBACK,
    option(
        "--with-texts",
        "add the texts and labels of the recent reviews",
        action="store_true",
    ),
)
def refresh_dashboard(given: CommandContext) -> None:
    """Recompute all dashboard panels, replacing the previous snapshot."""
    results = given.result_database() or given.results()
    args = given.args
    result_jobs.refresh_dashboard(
        results, given.output_table(), args.lookback, given.run_time(), args.with_texts
    )


@command(
    option(
        "--results", "jdbc:<table>, a table of the session's database", required=True
    ),
    options.OUTPUT,
    _LOOKBACK,
    option("--seconds", "time between refreshes", type=float, default=10),
    option("--refreshes", "end after so many refreshes", type=int),
)
def live_dashboard(given: CommandContext) -> None:
    """Periodically refresh the full dashboard from a result table in a database."""
    result_db = given.result_database()
    args = given.args
    if result_db is None:
        raise UsageError(
            "--results must name a database table; for a folder, see live-counts"
        )
    result_jobs.keep_refreshing(
        result_db, given.output_table(), args.lookback, args.seconds, args.refreshes
    )


@command(
    options.RESULTS,
    options.AS_OF,
    option(
        "--aspect",
        "aspects to count",
        nargs="+",
        choices=schema.ASPECTS,
        default=schema.ASPECTS,
        metavar="NAME",
    ),
    option("--hours", "lookbacks in hours", nargs="+", type=int, default=[1]),
)
def distribution(given: CommandContext) -> DataFrame:
    """Count reviews per sentiment."""
    counts_df = dashboard.sentiment_distribution(
        given.results(), given.args.aspect, given.args.hours, given.run_time()
    )
    return counts_df.orderBy("hours", "aspect", F.asc_nulls_last("sentiment"))


@command(options.RESULTS, options.OUTPUT)
def export(given: CommandContext) -> None:
    """Export the results with sentiment labels instead of codes, using the dashboard's column names."""
    dashboard.label_reviews(given.results()).write.parquet(given.args.output)


@command(
    options.RESULTS,
    options.OUTPUT,
    option(
        "--serial-ids",
        "ids rise as rows are stored, so earlier days need no check",
        action="store_true",
    ),
)
def merge_daily_summary(given: CommandContext) -> None:
    """Merge the results stored since the last run into the daily summary."""
    result_jobs.merge_daily_summary(
        given.results(), given.output_table(), given.args.serial_ids
    )


@command(*_LIVE_REPORT)
def live_counts(given: CommandContext) -> None:
    """Continuously update the counts by minute, aspect and sentiment."""
    stream = reports.maintain_dashboard_counts(
        given.result_stream(), given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(*_LIVE_REPORT)
def live_trend(given: CommandContext) -> None:
    """Continuously update the sliding-window sentiment trend."""
    stream = reports.maintain_sentiment_trend(
        given.result_stream(), given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(*_LIVE_REPORT)
def live_complaints(given: CommandContext) -> None:
    """Continuously update the latest complaints for each aspect."""
    stream = reports.maintain_latest_complaints(
        given.result_stream(), given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(
    *_LIVE_REPORT, option("--threshold", "complaints in a minute", type=int, default=5)
)
def live_alerts(given: CommandContext) -> None:
    """Append an alert when an aspect's complaint count within a minute reaches the threshold."""
    alert_log = reports.open_alert_log(given.spark, given.args.output)
    stream = reports.emit_complaint_alerts(
        given.result_stream(), alert_log, given.stream_run(), given.args.threshold
    )
    stream.awaitTermination()


@command(*options.TOPIC, options.MODELS, options.MODEL, options.OUTPUT, *options.STREAM)
def live_hourly_sentiment(given: CommandContext) -> None:
    """Score the topic's reviews and maintain hourly sentiment counts by event time."""
    model = given.store().load(given.args.model)
    stream = topic.maintain_event_time_sentiment(
        given.deliveries(), model, given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(*options.TOPIC, options.OUTPUT, *options.STREAM)
def live_topic_health(given: CommandContext) -> None:
    """Continuously track volume, redeliveries, rejected messages and missing offsets per topic partition."""
    stream = topic.maintain_topic_health(
        given.deliveries(), given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(
    option("--outputs", "Parquet log of model outputs", required=True),
    option("--reviews", "Parquet table of labelled reviews", required=True),
    options.OUTPUT,
    *options.STREAM,
)
def live_accuracy(given: CommandContext) -> None:
    """Continuously update each model's accuracy as outputs and labels arrive."""
    outputs_df = stream_parquet(
        given.spark,
        given.args.outputs,
        schema.MODEL_OUTPUTS_SCHEMA,
        given.args.max_per_batch,
    )
    labelled_df = stream_parquet(
        given.spark,
        given.args.reviews,
        schema.LABELLED_REVIEWS_SCHEMA,
        given.args.max_per_batch,
    )
    stream = accuracy.maintain_live_accuracy(
        outputs_df, labelled_df, given.output_table(), given.stream_run()
    )
    stream.awaitTermination()


@command(
    option("table", "folder of a registry or of a report that a command maintains")
)
def show(given: CommandContext) -> DataFrame:
    """Print the first rows of a snapshot table."""
    return SnapshotTable(given.spark, given.args.table).read()


@command(
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    option("--data", "folder of Parquet tables", required=True),
    option(
        "--as-of",
        "report time, for the queries that have one",
        type=datetime.fromisoformat,
    ),
    option(
        "--output",
        "new Parquet table for the whole result; without it, the first rows are printed",
    ),
)
def query(given: CommandContext) -> DataFrame | None:
    """Run a predefined query against a data directory."""
    query_fn = discover_queries()[given.args.name]
    query_kwargs = {"as_of": given.args.as_of} if given.args.as_of else {}
    if not query_kwargs.keys() <= inspect.signature(query_fn).parameters.keys():
        raise UsageError(f"{given.args.name} has no report time")
    result_df = query_fn(given.spark, given.args.data, **query_kwargs)
    return (
        result_df.write.parquet(given.args.output) if given.args.output else result_df
    )
