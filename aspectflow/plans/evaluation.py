"""Evaluate saved models and logged model outputs against the labelled test reviews."""

from pyspark.sql import DataFrame, SparkSession

from aspectflow.models.store import ModelStore
from aspectflow.operators import evaluation, logged, metrics
from aspectflow.operators.registry import load_production_model
from aspectflow.plans.defaults import BASELINE, CHALLENGER, NETWORK
from aspectflow.sources.tables import read_table, read_repartitioned_table
from aspectflow.training.temperature import fit_temperatures


def _read_outputs_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_outputs"), read_table(
        spark, data_dir, "test_reviews"
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, model_path: str = NETWORK
) -> DataFrame:
    """Compute a saved model's accuracy and weighted F1 per aspect, and their averages."""
    model = ModelStore.from_tables(spark, data_dir).find(model_path)
    return evaluation.evaluate_model(
        read_repartitioned_table(spark, data_dir, "test_reviews"), model
    )


def accuracy_by_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's accuracy by review length."""
    _, model = load_production_model(
        read_table(spark, data_dir, "model_versions"),
        ModelStore.from_tables(spark, data_dir),
    )
    return evaluation.compute_accuracy_by_length(
        read_repartitioned_table(spark, data_dir, "test_reviews"), model
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved linear models and rank them per aspect."""
    store = ModelStore.from_tables(spark, data_dir)
    models = store.find_all(
        row.model_path
        for row in store.imported.inventory().filter("NOT is_network").collect()
    )
    return evaluation.model_leaderboard(
        read_repartitioned_table(spark, data_dir, "test_reviews"), models
    )


def decode_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged probabilities into the result table's eight sentiment code columns."""
    return logged.decode_outputs(read_table(spark, data_dir, "model_outputs"))


def align_labels_and_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its ground-truth label by review and aspect."""
    pairs = logged.join_outputs_with_labels(*_read_outputs_and_labels(spark, data_dir))
    return pairs.drop("review", "probabilities").withColumn(
        "is_correct", pairs.pred == pairs.label
    )


def aspect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy and weighted F1 per aspect, and their averages."""
    return metrics.compute_metrics_with_average(
        logged.join_codes_with_labels(*_read_outputs_and_labels(spark, data_dir)),
        ["model_name"],
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's confusion matrix per aspect."""
    return metrics.confusion_matrix(
        logged.join_codes_with_labels(*_read_outputs_and_labels(spark, data_dir)),
        ["model_name"],
    )


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's cross-entropy per aspect, and its sum."""
    return metrics.validation_loss(
        logged.join_outputs_with_labels(*_read_outputs_and_labels(spark, data_dir)),
        ["model_name"],
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model's confidence with its observed accuracy across ten confidence bins."""
    return metrics.confidence_calibration(
        logged.join_outputs_with_labels(*_read_outputs_and_labels(spark, data_dir)),
        ["model_name"],
    )


def fit_confidence_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling to calibrate each logged model's confidence per aspect."""
    return fit_temperatures(
        logged.join_outputs_with_labels(*_read_outputs_and_labels(spark, data_dir))
    )


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged model's ten most confident misclassifications per aspect, with the review text."""
    return logged.most_confident_errors(*_read_outputs_and_labels(spark, data_dir))


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger and baseline on the same reviews, using McNemar's test for statistical significance."""
    return logged.compare_logged_models(
        *_read_outputs_and_labels(spark, data_dir), BASELINE, CHALLENGER
    )


def bootstrap_accuracy_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the challenger's accuracy gain over the baseline."""
    return logged.bootstrap_accuracy_gain(
        *_read_outputs_and_labels(spark, data_dir), BASELINE, CHALLENGER
    )
