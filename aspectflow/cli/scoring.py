"""Commands that ingest reviews, score them and store the results."""

from datetime import timedelta

from pyspark.sql import functions as F

from aspectflow import schema
from aspectflow.cli import options
from aspectflow.cli.inputs import CommandContext, UsageError
from aspectflow.cli.options import command, option
from aspectflow.cluster import create_local_dataframe
from aspectflow.jobs import compaction, ingest
from aspectflow.jobs import results as result_jobs
from aspectflow.models.scoring import score_reviews
from aspectflow.sources.files import append_parquet
from aspectflow.sources.keyed import result_folder
from aspectflow.sources.snapshots import SnapshotTable
from aspectflow.sources.tables import read_validated_parquet
from aspectflow.streaming import topic

_SCORER = (
    *options.SERVED_MODEL,
    options.ON_ERROR,
    options.RESULTS,
    options.REJECTS,
    *options.STREAM,
)


@command(*options.FILES, options.OUTPUT)
def load_csv(given: CommandContext) -> None:
    """Load labelled CSV files into a typed table and record the rejected files alongside it."""
    ingest.load_labelled_files(given.review_files(), given.args.output)


@command(*options.FILES, *options.TOPIC, options.REFUSED)
def publish(given: CommandContext) -> None:
    """Publish all reviews in the CSV files to the topic."""
    ingest.publish_files(given.review_files(), given.topic(), given.args.refused)


@command(*options.TOPIC, *_SCORER)
def score_stream(given: CommandContext) -> None:
    """Score reviews from the topic and append them to the result table."""
    given.scorer().start(given.deliveries(), given.stream_run()).awaitTermination()


@command(*options.FILES, *options.TOPIC, options.REFUSED, *_SCORER)
def publish_and_score(given: CommandContext) -> None:
    """Publish the test files to the topic and score its reviews."""
    test_files_df = given.review_files().filter(F.col("dataset") == "test")
    ingest.publish_and_score(
        test_files_df,
        given.topic(),
        given.args.refused,
        given.scorer(),
        given.stream_run(),
        given.args.max_per_batch,
    ).awaitTermination()


@command(*options.TOPIC, options.OUTPUT, *options.STREAM)
def drop_resends(given: CommandContext) -> None:
    """Copy the topic's reviews to a table, deduplicating producer retries."""
    send_log = topic.open_send_log(given.spark, given.args.output)
    topic.drop_resends(
        given.deliveries(), send_log, given.stream_run()
    ).awaitTermination()


@command(
    option("--reviews", "Parquet table with a review column", required=True),
    *options.SERVED_MODEL,
    options.ON_ERROR,
    options.OUTPUT,
)
def score_table(given: CommandContext) -> None:
    """Score a table of reviews and write a copy with the eight predicted codes and the model version."""
    reviews_df = schema.require_columns(
        given.spark.read.parquet(given.args.reviews), ["review"]
    )
    version, model = given.model_source()()
    scored_df = score_reviews(
        reviews_df.drop(*schema.PRED_COLUMNS, "error_message"),
        model,
        given.args.on_error,
    )
    scored_df.withColumn("model_version", F.lit(version)).write.parquet(
        given.args.output
    )


@command(
    option("--delivery", "Parquet table of scored rows", required=True), options.RESULTS
)
def store_results(given: CommandContext) -> None:
    """Append scored rows to the result table, skipping ids that already exist."""
    result_table = given.result_database() or result_folder(
        given.spark, given.args.results
    )
    result_table.append(
        read_validated_parquet(given.spark, given.args.delivery, schema.RESULTS_SCHEMA)
    )


@command(
    options.RESULTS,
    *options.SERVED_MODEL,
    options.OUTPUT,
    options.AS_OF,
    option("--days", "how many days to go back", type=int, default=7),
)
def rescore(given: CommandContext) -> None:
    """Rescore the most recent days in a copy of the result table that is updated on every run."""
    _, model = given.model_source()()
    since = given.run_time() - timedelta(days=given.args.days)
    result_jobs.copy_for_rescoring(given.results(), given.output_table())
    result_jobs.rescore_since(given.output_table(), model, since)


@command(
    *options.TOPIC,
    options.RESULTS,
    *options.SERVED_MODEL,
    option(
        "--journal",
        "folder in which every run lists the messages that it appended",
        required=True,
    ),
    option("--summary", "daily summary to bring up to date afterwards"),
    option(
        "--least-id",
        "lowest new id, beyond those that other writers will use",
        type=int,
        default=2**62,
    ),
)
def backfill(given: CommandContext) -> None:
    """Score the reviews that were published but never stored, and append them with new serial ids."""
    result_table = given.result_database() or given.result_folder()
    if "topic_offset" in result_table.read().columns:
        raise UsageError(
            "this table knows its messages; replay the topic with score-stream and a new checkpoint"
        )
    _, model = given.model_source()()
    journal = SnapshotTable(given.spark, given.args.journal)
    result_jobs.backfill_lost_results(
        given.topic().read(), result_table, model, journal, given.args.least_id
    )
    if given.args.summary:
        result_jobs.merge_daily_summary(
            result_table.read(), SnapshotTable(given.spark, given.args.summary)
        )


@command(
    options.RESULT_FILES,
    option(
        "--rows-per-file",
        "rows that justify one more file",
        type=int,
        default=compaction.ROWS_PER_FILE,
    ),
    option(
        "--grace-hours",
        "how long readers may still need a replaced file",
        type=float,
        default=24,
    ),
    option(
        "--expired",
        "folder in which to list the replaced files that nobody needs any more",
        required=True,
    ),
)
def compact_results(given: CommandContext) -> None:
    """Compact each day's small files and record the replaced files whose grace period has expired."""
    result_table = given.result_folder()
    compaction.compact(result_table, given.args.rows_per_file)
    expired_paths = compaction.remove_replaced_files(
        result_table, timedelta(hours=given.args.grace_hours)
    )
    append_parquet(
        create_local_dataframe(
            given.spark, [(path,) for path in expired_paths], "path string"
        ),
        given.args.expired,
    )
