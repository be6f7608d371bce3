"""Evaluate and compare saved models by running them on reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.codes import explode_aspects
from aspectflow.models.classifiers import Model
from aspectflow.models.scoring import add_predictions, predict_with_models
from aspectflow.operators.metrics import (
    compute_aspect_metrics,
    label_probability,
    build_labelled_pairs,
    pivot_metrics,
    cross_entropy_loss,
)
from aspectflow.operators.tallies import CODE_COUNTERS, count_by_aspect
from aspectflow.schema import LABEL_COLUMNS, require_labels


def audit_labels(labelled: DataFrame) -> DataFrame:
    """Report class balance and missing or invalid labels per aspect. ``majority_share`` is the baseline accuracy."""
    classes = list(CODE_COUNTERS.values())
    counters = [*classes, "missing", "invalid"]
    majority_share = F.try_divide(
        F.greatest(*classes), F.expr(" + ".join(classes))
    ).alias("majority_share")
    return count_by_aspect(require_labels(labelled), [], counters, "label").select(
        "aspect", "reviews", *counters, majority_share
    )


def compute_model_metrics(
    labelled: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Run ``compute_aspect_metrics`` for each ``model_path`` in a single pass over the reviews."""
    scored = predict_with_models(
        require_labels(labelled).select("review", *LABEL_COLUMNS), models
    )
    by_model = scored.select(
        *LABEL_COLUMNS,
        F.inline(F.map_entries("codes")).alias("model_path", "model_codes"),
    )
    return compute_aspect_metrics(
        build_labelled_pairs(by_model, ["model_path"], pred="model_codes"),
        ["model_path"],
    )


def evaluate_models(labelled: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return the 18 registry metrics per ``model_path``, or no rows if nothing is labelled."""
    return pivot_metrics(compute_model_metrics(labelled, models), ["model_path"])


def evaluate_model(labelled: DataFrame, model: Model | None) -> DataFrame:
    """Return one row with the 18 registry metrics, or no rows if ``model`` is None."""
    pairs = build_labelled_pairs(
        add_predictions(require_labels(labelled), model), pred="prediction.codes"
    )
    return pivot_metrics(compute_aspect_metrics(pairs)).filter(F.lit(model is not None))


def compute_metrics_with_loss(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute per-aspect metrics and mean cross-entropy (``loss``) from labelled rows with predicted probabilities."""
    pairs = build_labelled_pairs(
        predictions, keys, pred="prediction.codes", probabilities="prediction.probs"
    )
    pairs = pairs.withColumn("label_probability", label_probability())
    return compute_aspect_metrics(
        pairs, keys, also=[F.avg(cross_entropy_loss()).alias("loss")]
    )


def model_leaderboard(labelled: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return each model's accuracy and F1 per aspect, ranked by accuracy. Ties share a rank."""
    rank = F.rank().over(Window.partitionBy("aspect").orderBy(F.desc("correct")))
    return (
        compute_model_metrics(labelled, models)
        .withColumnRenamed("pairs", "reviews")
        .withColumn("accuracy_rank", rank)
    )


def compute_accuracy_by_length(
    labelled: DataFrame,
    model: Model | None,
    upper_bounds: Sequence[int] = (0, 10, 30, 100, 750),
) -> DataFrame:
    """Compute accuracy per aspect and review length bucket. Length is the token count before truncation."""
    lower_bounds = [0, *(end + 1 for end in upper_bounds)]
    bucket_labels = [
        F.when(F.size("tokens") <= end, str(end) if start == end else f"{start}-{end}")
        for start, end in zip(lower_bounds, upper_bounds)
    ]
    length_bucket = F.coalesce(*bucket_labels, F.lit(f"{lower_bounds[-1]}+"))
    bucketed = add_predictions(require_labels(labelled), model).withColumn(
        "length_band", length_bucket
    )
    pairs = build_labelled_pairs(bucketed, ["length_band"], pred="prediction.codes")
    return (
        compute_aspect_metrics(pairs, ["length_band"])
        .withColumnRenamed("pairs", "reviews")
        .drop("f1_score")
    )


def compare_shadow_predictions(
    reviews: DataFrame, production: Model | None, candidate: Model | None
) -> DataFrame:
    """Cross-tabulate production and candidate predictions per aspect. Return no rows if either model is missing."""
    models = (
        {"production": production, "candidate": candidate}
        if production and candidate
        else {}
    )
    scored = predict_with_models(
        reviews.select("review").filter(F.lit(bool(models))), models
    )
    codes = scored.select(
        explode_aspects(
            production_code="codes.production", candidate_code="codes.candidate"
        )
    )
    counts = codes.groupBy("aspect", "production_code", "candidate_code").agg(
        F.count("*").alias("messages")
    )
    return counts.withColumn(
        "share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("aspect")),
    )
