"""Classification metrics.

These operators take label/prediction *pairs*: one row per review and ``aspect``, with a valid ``label`` and the
predicted code ``pred``. Some also require the probability of the prediction (``confidence``) or of the label
(``label_probability``). ``keys`` lists additional grouping columns, such as the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.codes import is_valid, explode_aspects
from aspectflow.schema import (
    ACCURACY_COLUMNS,
    ASPECTS,
    CODES,
    F1_COLUMNS,
    LABEL_COLUMNS,
    METRIC_COLUMNS,
)

# Probabilities are clipped to this minimum before taking the logarithm.
MIN_PROBABILITY = 1e-7


def build_labelled_pairs(
    df: DataFrame, keep_cols: Sequence[Column | str] = (), **array_cols: Column | str
) -> DataFrame:
    """Unpivot the eight ``label_`` columns and ``array_cols`` (one element per aspect) into pairs.

    A null or invalid label drops the review for that aspect only.
    """
    return df.select(
        *keep_cols, explode_aspects(label=LABEL_COLUMNS, **array_cols)
    ).filter(is_valid(F.col("label")))


def label_probability() -> Column:
    """Return the true label's probability from a pair's four ``probabilities``."""
    return F.get("probabilities", F.col("label") + 1)


def cross_entropy_loss() -> Column:
    """Return the cross-entropy loss of each pair."""
    return -F.ln(F.greatest("label_probability", F.lit(MIN_PROBABILITY)))


def compute_aspect_metrics(
    pairs: DataFrame, keys: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``pairs``, ``correct``, ``accuracy`` and support-weighted ``f1_score`` per aspect; -1 counts as a class."""

    def build_weighted_f1_sql(code: int) -> str:
        support = f"count_if(label = {code})"
        predicted = f"count_if(pred = {code})"
        true_positives = f"count_if(label = {code} AND pred = {code})"
        return f"{support} / count(*) * coalesce(try_divide(2 * {true_positives}, {support} + {predicted}), 0)"

    return pairs.groupBy(*keys, "aspect").agg(
        F.expr("count(*) AS pairs"),
        F.expr("count_if(pred = label) AS correct"),
        F.expr("count_if(pred = label) / count(*) AS accuracy"),
        F.expr(" + ".join(map(build_weighted_f1_sql, CODES))).alias("f1_score"),
        *also,
    )


def pivot_metrics(
    aspect_metrics: DataFrame, keys: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Pivot ``compute_aspect_metrics`` output into one row of the 18 registry metrics per group.

    Aspects without pairs get nulls. Averages are summed in a fixed order so floating-point rounding cannot break ties.
    """

    def average_non_null(names: Sequence[str]) -> Column:
        total = " + ".join(f"coalesce({name}, 0)" for name in names)
        return F.expr(
            f"try_divide({total}, size(array_compact(array({', '.join(names)}))))"
        )

    pivot_exprs = [
        F.expr(f"max(if(aspect = '{aspect}', {metric}, NULL)) AS {metric}_{aspect}")
        for metric in ("accuracy", "f1_score")
        for aspect in ASPECTS
    ]
    pivoted = aspect_metrics.groupBy(*keys).agg(*also, *pivot_exprs)
    non_metric_cols = [name for name in pivoted.columns if name not in METRIC_COLUMNS]
    averages = {
        "avg_accuracy": average_non_null(ACCURACY_COLUMNS),
        "avg_f1_score": average_non_null(F1_COLUMNS),
    }
    return pivoted.withColumns(averages).select(*non_metric_cols, *METRIC_COLUMNS)


def _with_summary_row(
    by_aspect: DataFrame, keys: Sequence[str], summary_name: str, *agg_exprs: Column
) -> DataFrame:
    groups = by_aspect.groupingSets([[*keys, "aspect"], [*keys]], *keys, "aspect")
    return groups.agg(F.sum("pairs").alias("pairs"), *agg_exprs).fillna(
        {"aspect": summary_name}
    )


def compute_metrics_with_average(
    pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and F1 per aspect, plus an ``'average'`` row with their unweighted means."""
    means = [F.avg(name).alias(name) for name in ("accuracy", "f1_score")]
    return _with_summary_row(
        compute_aspect_metrics(pairs, keys), keys, "average", *means
    )


def validation_loss(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy per aspect, plus a ``'total'`` row with the sum across aspects."""
    by_aspect = pairs.groupBy(*keys, "aspect").agg(
        F.count("*").alias("pairs"), F.avg(cross_entropy_loss()).alias("loss")
    )
    return _with_summary_row(by_aspect, keys, "total", F.sum("loss").alias("loss"))


def confusion_matrix(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the full 4x4 confusion matrix per aspect. On the diagonal, the two shares are recall and precision."""
    observed = pairs.groupBy(
        *keys,
        "aspect",
        F.col("label").alias("seen_label"),
        F.col("pred").alias("seen_pred"),
    ).count()
    cells = (
        observed.withColumn("label", F.explode(F.lit(list(CODES))))
        .withColumn("pred", F.explode(F.lit(list(CODES))))
        .repartition(*keys, "aspect")
        .groupBy(*keys, "aspect", "label", "pred")
        .agg(
            F.expr(
                "sum(if(label = seen_label AND pred = seen_pred, count, 0)) AS pairs"
            )
        )
    )

    def normalize_by(column: str) -> Column:
        total = F.sum("pairs").over(Window.partitionBy(*keys, "aspect", column))
        return F.zeroifnull(F.try_divide("pairs", total))

    return cells.withColumns(
        {"share_of_label": normalize_by("label"), "share_of_pred": normalize_by("pred")}
    )


def confidence_calibration(
    pairs: DataFrame, keys: Sequence[str] = (), n_buckets: int = 10
) -> DataFrame:
    """Compare mean confidence with observed accuracy in equal-width confidence buckets."""
    bucket = (
        F.least(F.floor(F.col("confidence") * n_buckets), F.lit(n_buckets - 1))
        .cast("int")
        .alias("band")
    )
    by_bucket = pairs.groupBy(*keys, "aspect", bucket).agg(
        F.count("*").alias("pairs"),
        F.avg("confidence").alias("mean_confidence"),
        F.expr("count_if(pred = label) / count(*) AS accuracy"),
    )
    total_pairs = F.sum("pairs").over(Window.partitionBy(*keys, "aspect"))
    return by_bucket.withColumn("share_of_pairs", F.col("pairs") / total_pairs)
