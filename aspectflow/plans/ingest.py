"""Ingest reviews from annotation CSV files and dumps of the review topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import new_work_dir
from aspectflow.jobs import ingest
from aspectflow.models.store import ModelStore
from aspectflow.operators import evaluation
from aspectflow.operators.messages import decode_messages, deduplicate_messages
from aspectflow.plans.defaults import NETWORK
from aspectflow.schema import TOPIC_POSITION_COLUMNS, PRED_COLUMNS
from aspectflow.sources import annotations
from aspectflow.sources.tables import read_table, read_repartitioned_table
from aspectflow.sources.topic import FolderTopic
from aspectflow.streaming.runtime import StreamRun
from aspectflow.streaming.scoring import (
    MessageScorer,
    static_model_source,
    open_dead_letter_table,
    scored_message_folder,
)


def validate_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which annotation files will be rejected and which columns each is missing."""
    return annotations.check_headers(
        read_table(spark, data_dir, "review_files").drop("dataset")
    )


def check_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records in the training and test datasets, and report whether each is ready."""
    return annotations.summarize_datasets(read_table(spark, data_dir, "review_files"))


def load_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with varying schemas into one typed table, flagging records with invalid labels."""
    output = output or new_work_dir(spark, "labelled")
    return ingest.load_labelled_files(
        read_repartitioned_table(spark, data_dir, "review_files"), output
    )


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance and missing or invalid labels per aspect in the training and test sets."""

    def audit_dataset(dataset: str) -> DataFrame:
        counts = evaluation.audit_labels(
            read_table(spark, data_dir, f"{dataset}_reviews")
        )
        return counts.select(F.lit(dataset).alias("dataset"), "*")

    return audit_dataset("train").union(audit_dataset("test"))


def publish_review_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every review in the valid CSV files, and count the topic's messages per review text."""
    output = output or new_work_dir(spark, "publish")
    topic = FolderTopic(spark, f"{output}/topic")
    ingest.publish_files(
        read_repartitioned_table(spark, data_dir, "review_files"),
        topic,
        f"{output}/refused",
    )
    return (
        decode_messages(topic.read())
        .groupBy("review")
        .agg(F.count("*").alias("messages"))
    )


def publish_and_score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the test files, score them with the served network, and count the stored results per review text."""
    output = output or new_work_dir(spark, "publish-and-score")
    results = scored_message_folder(spark, f"{output}/results")
    model_source = static_model_source(ModelStore.from_tables(spark, data_dir), NETWORK)
    ingest.publish_and_score(
        read_repartitioned_table(spark, data_dir, "review_files").filter(
            F.col("dataset") == "test"
        ),
        FolderTopic(spark, f"{output}/topic"),
        f"{output}/refused",
        MessageScorer(
            model_source, results, open_dead_letter_table(spark, f"{output}/rejects")
        ),
        StreamRun(f"{output}/checkpoint", drain=True),
    ).awaitTermination()
    return (
        results.read()
        .groupBy("review", *PRED_COLUMNS)
        .agg(F.count("*").alias("stored_rows"))
    )


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate a topic dump, with a rejection reason for every message that cannot be scored."""
    raw_messages = read_table(spark, data_dir, "review_messages").select(
        *TOPIC_POSITION_COLUMNS, "payload"
    )
    return deduplicate_messages(raw_messages).drop("payload")
