"""Plans that train each type of classifier on the labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectflow.cluster import new_work_dir
from aspectflow.jobs.training import (
    RECIPES,
    Recipe,
    fit_and_save,
    train_logistic,
    train_model,
    train_with_history,
)
from aspectflow.models.folders import load_model, read_saved_model, save_model
from aspectflow.models.scoring import predict_aspect_probabilities
from aspectflow.sources.tables import read_table, read_repartitioned_table
from aspectflow.training import cross_validation, naive_bayes
from aspectflow.training.examples import filter_training_split


def _save_naive_bayes(spark: SparkSession, data_dir: str, output: str | None) -> str:
    model_path = output or new_work_dir(spark, "naive-bayes")
    train_df = filter_training_split(
        read_repartitioned_table(spark, data_dir, "train_reviews")
    )
    save_model(spark, naive_bayes.fit_naive_bayes(train_df), model_path)
    return model_path


def fit_naive_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one naive Bayes classifier per aspect, and return the saved weights."""
    return naive_bayes.list_weights(
        read_saved_model(spark, _save_naive_bayes(spark, data_dir, output))
    )


def score_naive_bayes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a naive Bayes model, then predict a code and confidence per test review and aspect."""
    model = load_model(spark, _save_naive_bayes(spark, data_dir, output))
    return naive_bayes.classify(
        read_repartitioned_table(spark, data_dir, "test_reviews"), model
    )


def cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the naive Bayes smoothing parameter for each aspect using five-fold cross-validation."""
    return cross_validation.cross_validate_smoothing(
        read_repartitioned_table(spark, data_dir, "train_reviews")
    )


def fit_logistic_heads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit eight regularised logistic regression classifiers to convergence and save them as one model."""
    return train_logistic(
        read_repartitioned_table(spark, data_dir, "train_reviews"),
        output or new_work_dir(spark, "logistic"),
    )


def predict_with_word_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with added bigram features to capture negation, then score the test reviews with the saved model."""
    model_path = output or new_work_dir(spark, "word-pairs")
    fit_and_save(
        read_table(spark, data_dir, "train_reviews"), model_path, RECIPES["word_pairs"]
    )
    return predict_aspect_probabilities(
        read_repartitioned_table(spark, data_dir, "test_reviews"),
        load_model(spark, model_path),
    )


def train_by_epochs(
    spark: SparkSession, data_dir: str, output: str | None = None, epochs: int = 5
) -> DataFrame:
    """Train the linear classifiers and return the loss and validation accuracy for each epoch."""
    model_path = output or new_work_dir(spark, "epochs")
    return train_with_history(
        read_table(spark, data_dir, "train_reviews"), model_path, Recipe(epochs=epochs)
    )


def train_shared_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one network with shared layers and eight heads, save it as ONNX and report its holdout metrics."""
    model_path = output or new_work_dir(spark, "network")
    summary = train_model(
        read_table(spark, data_dir, "train_reviews"), model_path, RECIPES["network"]
    )
    return summary.select(F.lit(model_path).alias("model_path"), "*")
