"""Ingest annotated CSV files into a typed table or publish them to the review topic."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from aspectflow.operators.messages import encode_messages
from aspectflow.schema import table_schema
from aspectflow.sources.annotations import parse_labelled_records, find_rejected_files
from aspectflow.sources.files import append_parquet, ensure_directory
from aspectflow.sources.keyed import IdempotentTable
from aspectflow.sources.tables import write_table
from aspectflow.sources.topic import FolderTopic, Topic
from aspectflow.streaming.runtime import StreamRun
from aspectflow.streaming.scoring import MessageScorer

logger = logging.getLogger(__name__)

_PUBLISHED_FILE_SCHEMA = table_schema(file_id=LongType(), checksum=LongType())


def report_rejected_files(review_files: DataFrame, path: str) -> int:
    """Append rejected files and their rejection reasons to the table at ``path``, and return the file count."""
    observation = Observation()
    append_parquet(
        find_rejected_files(review_files).observe(
            observation, F.count("*").alias("files")
        ),
        path,
    )
    if rejected_count := observation.get["files"]:
        logger.warning(
            "%d files were refused; they are listed in %s", rejected_count, path
        )
    return rejected_count


def load_labelled_files(review_files: DataFrame, output: str) -> DataFrame:
    """Write typed records to ``<output>/reviews``, partitioned by dataset; list rejected files in ``<output>/refused``."""
    report_rejected_files(review_files, f"{output}/refused")
    return write_table(
        parse_labelled_records(review_files),
        f"{output}/reviews",
        partition_by=["dataset"],
    )


def publish_files(review_files: DataFrame, topic: Topic, rejected_path: str) -> None:
    """Publish every review from the valid files, regardless of its labels, and report the rejected files."""
    report_rejected_files(review_files, rejected_path)
    topic.publish(encode_messages(parse_labelled_records(review_files)))


def publish_and_score(
    review_files: DataFrame,
    topic: Topic,
    rejected_path: str,
    scorer: MessageScorer,
    run: StreamRun,
    max_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the scoring query and publish the files while it runs. In drain mode, the files are published first.

    Published files are logged under the run's checkpoint directory, so a rerun sends only new or changed files.
    Delivery is at-least-once: a failure between publishing and logging causes those files to be sent again.
    """
    spark = review_files.sparkSession
    publish_log = IdempotentTable(
        spark,
        f"{run.checkpoint}/published-files",
        _PUBLISHED_FILE_SCHEMA,
        _PUBLISHED_FILE_SCHEMA.names,
    )

    def publish() -> None:
        unpublished_df = publish_log.unseen(
            review_files.withColumn("checksum", F.xxhash64("content"))
        )
        publish_files(unpublished_df.drop("checksum"), topic, rejected_path)
        publish_log.insert(unpublished_df)

    if run.drain:
        publish()
        return scorer.start(topic.stream(max_per_batch), run)
    if isinstance(topic, FolderTopic):
        ensure_directory(spark, topic.path)
    query = scorer.start(topic.stream(max_per_batch), run)
    try:
        publish()
    except BaseException:
        query.stop()
        raise
    return query
