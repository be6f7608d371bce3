"""Batch scoring of review tables with saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import new_work_dir
from aspectflow.models.scoring import predict_aspect_probabilities, score_reviews
from aspectflow.models.store import ModelStore
from aspectflow.operators import dashboard, estimates, evaluation
from aspectflow.operators.messages import extract_topic_reviews
from aspectflow.operators.registry import (
    get_latest_candidate,
    load_production_model,
    production_version,
)
from aspectflow.plans.defaults import NETWORK, REPORT_TIME, STALE_NETWORK
from aspectflow.schema import PRED_COLUMNS, PROBABILITY_COLUMNS
from aspectflow.sources.tables import read_table, read_repartitioned_table, write_table


def score_review_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every stored review with the production model and write the scored table."""
    store = ModelStore.from_tables(spark, data_dir)
    version, model = load_production_model(
        read_table(spark, data_dir, "model_versions"), store
    )
    scored = score_reviews(
        read_repartitioned_table(spark, data_dir, "scored_reviews").select(
            "id", "review"
        ),
        model,
    )
    predictions = scored.select(
        "id", F.lit(version).cast("string").alias("model_version"), *PRED_COLUMNS
    )
    return write_table(predictions, output or new_work_dir(spark, "scored"))


def preview_aspect_comparison(
    spark: SparkSession,
    data_dir: str,
    model_path: str = NETWORK,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Preview the dashboard's 30-day aspect comparison by rescoring the raw reviews with the served network."""
    reviews = read_repartitioned_table(spark, data_dir, "scored_reviews").select(
        "review", "processed_at"
    )
    scored = score_reviews(
        reviews, ModelStore.from_tables(spark, data_dir).find(model_path)
    )
    return dashboard.aspect_comparison(scored, dashboard.preset_hours("30 days"), as_of)


def network_probabilities(
    spark: SparkSession, data_dir: str, model_path: str = NETWORK
) -> DataFrame:
    """Return the served network's four class probabilities for every test review and aspect."""
    model = ModelStore.from_tables(spark, data_dir).find(model_path)
    predictions = predict_aspect_probabilities(
        read_repartitioned_table(spark, data_dir, "test_reviews"), model
    )
    probability_cols = [
        F.col("probabilities")[index].alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return predictions.select("review_id", "aspect", *probability_cols, "pred")


def score_with_fallback(
    spark: SparkSession, data_dir: str, model_path: str = STALE_NETWORK
) -> DataFrame:
    """Score the test reviews, flagging rows where inference fails and assigning them the fallback codes."""
    model = ModelStore.from_tables(spark, data_dir).load(model_path)
    scored = score_reviews(
        read_repartitioned_table(spark, data_dir, "test_reviews"),
        model,
        on_error="fallback",
    )
    return scored.select(
        "review_id",
        *PRED_COLUMNS,
        F.isnotnull("error_message").alias("failed"),
        "error_message"
    )


def sampled_network_preview(
    spark: SparkSession, data_dir: str, model_path: str = NETWORK
) -> DataFrame:
    """Estimate the network's sentiment distribution over all stored reviews from a 10% random sample."""
    model = ModelStore.from_tables(spark, data_dir).find(model_path)
    return estimates.estimate_sentiment_distribution(
        read_repartitioned_table(spark, data_dir, "scored_reviews"), model
    )


def shadow_score_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the production model and the latest candidate, and count each pair of predicted codes."""
    versions = read_table(spark, data_dir, "model_versions")
    version_rows = (
        production_version(versions).first(),
        get_latest_candidate(versions).first(),
    )
    models = ModelStore.from_tables(spark, data_dir).find_all(
        row.model_path for row in version_rows if row
    )
    production_model, candidate_model = (
        row and models.get(row.model_path) for row in version_rows
    )
    reviews = extract_topic_reviews(
        read_table(spark, data_dir, "review_messages").drop("sent_at")
    )
    return evaluation.compare_shadow_predictions(
        reviews, production_model, candidate_model
    )
