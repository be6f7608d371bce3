"""Monitoring queries for scoring pipeline health and data drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import new_work_dir
from aspectflow.models.store import ModelStore
from aspectflow.operators import corpus, estimates, monitoring, trends
from aspectflow.operators.registry import load_production_model, production_version
from aspectflow.plans.defaults import SERVED_MODEL
from aspectflow.sources.tables import read_table, read_repartitioned_table, write_table


def reconcile_topic_and_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published reviews that are missing from the results table."""
    messages = read_table(spark, data_dir, "review_messages")
    return monitoring.find_missing_results(
        messages, read_table(spark, data_dir, "scored_reviews")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each topic partition."""
    return monitoring.find_offset_gaps(read_table(spark, data_dir, "review_messages"))


def scoring_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which no results were written."""
    return monitoring.scoring_outages(read_table(spark, data_dir, "scored_reviews"))


def find_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored micro-batches whose inference probably failed, and check them against the production model."""
    _, model = load_production_model(
        read_table(spark, data_dir, "model_versions"),
        ModelStore.from_tables(spark, data_dir),
    )
    return monitoring.detect_failed_batches(
        read_table(spark, data_dir, "scored_reviews"), model
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between the predicted sentiment distribution and the training label distribution."""
    results = read_table(spark, data_dir, "scored_reviews")
    return trends.prediction_drift(
        results, read_table(spark, data_dir, "train_reviews")
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily out-of-vocabulary and truncation statistics for the production model."""
    production_row = production_version(
        read_table(spark, data_dir, "model_versions")
    ).first()
    encoder = ModelStore.from_tables(spark, data_dir).encoder(
        production_row and production_row.model_path
    )
    results = read_repartitioned_table(spark, data_dir, "scored_reviews").filter(
        F.lit(encoder.exists)
    )
    return corpus.vocabulary_coverage(results, encoder.text, encoder.vocabulary)


def approx_frequent_unknown_tokens(
    spark: SparkSession, data_dir: str, model_path: str = SERVED_MODEL
) -> DataFrame:
    """Find the served model's most frequent out-of-vocabulary tokens in production traffic."""
    encoder = ModelStore.from_tables(spark, data_dir).encoder(model_path)
    results = read_repartitioned_table(spark, data_dir, "scored_reviews").filter(
        F.lit(encoder.exists)
    )
    return corpus.find_frequent_unknown_tokens(
        results, encoder.text, encoder.vocabulary
    )


def approx_distinct_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate distinct review texts per day and overall."""
    sketches = estimates.build_daily_text_sketches(
        read_table(spark, data_dir, "scored_reviews")
    )
    return estimates.distinct_texts(
        write_table(sketches, output or new_work_dir(spark, "text-sketches"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles for training data and production traffic, to help choose a sequence length."""
    tables = {"train": "train_reviews", "traffic": "scored_reviews"}
    return estimates.compute_length_quantiles(
        {
            source: read_repartitioned_table(spark, data_dir, name)
            for source, name in tables.items()
        }
    )
