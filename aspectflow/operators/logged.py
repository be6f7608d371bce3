"""Evaluate models from their logged probabilities (``schema.MODEL_OUTPUTS_SCHEMA``) without rerunning inference.

An output may be logged more than once. Each operator deduplicates (map-side first) and joins the labels at review
level before exploding the eight aspects into rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.functions.codes import (
    decode_scores,
    expand_predictions,
    is_valid,
    likeliest_code,
)
from aspectflow.functions.splits import DEFAULT_SEED
from aspectflow.operators.metrics import label_probability, build_labelled_pairs
from aspectflow.operators.tallies import top_n_per_group
from aspectflow.schema import ASPECTS, CODES, LABEL_COLUMNS

OUTPUT_KEY = ("model_name", "review_id")

# The 95% critical value of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_95 = 3.841


def is_complete() -> Column:
    """Check that ``probs`` holds exactly eight arrays of four values in [0, 1]. The result is never null."""
    has_valid_shape = F.transform("probs", F.array_size) == F.array_repeat(
        F.lit(len(CODES)), len(ASPECTS)
    )
    in_range = F.forall(
        F.flatten("probs"), lambda probability: probability.between(0, 1)
    )
    return F.coalesce(has_valid_shape & in_range, F.lit(False))


def decode_outputs(outputs: DataFrame) -> DataFrame:
    """Return ``is_complete`` and the eight ``pred_`` codes per distinct output. Incomplete outputs get null codes."""
    decoded = outputs.select(
        *OUTPUT_KEY, F.when(is_complete(), decode_scores("probs")).alias("codes")
    ).distinct()
    return decoded.select(
        *OUTPUT_KEY,
        F.isnotnull("codes").alias("is_complete"),
        *expand_predictions("codes"),
    )


def decode_complete_outputs(outputs: DataFrame) -> DataFrame:
    """Decode each complete output's probabilities into an array of eight ``codes``, without deduplicating."""
    return outputs.filter(is_complete()).select(
        *OUTPUT_KEY, decode_scores("probs").alias("codes")
    )


def join_codes_with_labels(outputs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join distinct, complete outputs to their labels to build pairs. Outputs are reduced to codes before shuffling."""
    return build_labelled_pairs(
        decode_complete_outputs(outputs).distinct().join(labelled, "review_id"),
        OUTPUT_KEY,
        pred="codes",
    )


def join_outputs_with_labels(outputs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Like ``join_codes_with_labels``, plus ``review``, ``probabilities``, ``confidence`` and ``label_probability``."""
    joined = (
        outputs.filter(is_complete())
        .select(*OUTPUT_KEY, "probs")
        .distinct()
        .join(labelled, "review_id")
    )
    return build_labelled_pairs(
        joined, [*OUTPUT_KEY, "review"], probabilities="probs"
    ).withColumns(
        {
            "pred": likeliest_code(F.col("probabilities")),
            "confidence": F.array_max("probabilities"),
            "label_probability": label_probability(),
        }
    )


def most_confident_errors(
    outputs: DataFrame, labelled: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the highest-confidence misclassifications per model and aspect, with their review texts."""
    detail_cols = ["review_id", "review", "label", "pred", "confidence"]
    errors = (
        join_outputs_with_labels(outputs, labelled)
        .filter("pred != label")
        .select("model_name", "aspect", *detail_cols)
    )
    top_errors = top_n_per_group(
        errors,
        ["model_name", "aspect"],
        [F.desc("confidence"), F.asc("review_id")],
        limit,
    )
    return top_errors.select("model_name", "aspect", "position", *detail_cols)


def _pair_model_predictions(
    outputs: DataFrame, labelled: DataFrame, baseline: str, challenger: str
) -> DataFrame:
    """Return labelled reviews fully scored by both models, with ``baseline`` and ``challenger`` code arrays."""
    # Pack the codes into one integer, two bits each, to avoid a sort-based aggregation.
    packed = F.expr(
        " + ".join(
            f"shiftleft(codes[{index}] + 1, {2 * index})"
            for index in range(len(ASPECTS))
        )
    )

    def unpack_codes(role: str) -> Column:
        return F.array(
            *(
                F.expr(f"(shiftright({role}, {2 * index}) & 3) - 1")
                for index in range(len(ASPECTS))
            )
        )

    roles = {"baseline": baseline, "challenger": challenger}
    pivoted = (
        decode_complete_outputs(
            outputs.filter(F.col("model_name").isin(baseline, challenger))
        )
        .groupBy("review_id")
        .agg(
            *(
                F.max(F.when(F.col("model_name") == name, packed)).alias(role)
                for role, name in roles.items()
            )
        )
    )
    return (
        pivoted.dropna()
        .join(labelled, "review_id")
        .withColumns({role: unpack_codes(role) for role in roles})
    )


def compare_logged_models(
    outputs: DataFrame, labelled: DataFrame, baseline: str, challenger: str
) -> DataFrame:
    """Compare two models' per-aspect accuracy on the same reviews using McNemar's test."""
    reviews = _pair_model_predictions(outputs, labelled, baseline, challenger)
    pairs = build_labelled_pairs(reviews, baseline="baseline", challenger="challenger")
    counts = pairs.groupBy("aspect").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count_if(baseline = label AND challenger = label) AS both_right"),
        F.expr("count_if(baseline = label AND challenger != label) AS only_baseline"),
        F.expr("count_if(baseline != label AND challenger = label) AS only_challenger"),
        F.expr("count_if(baseline != label AND challenger != label) AS both_wrong"),
    )
    correct_diff = F.expr("double(only_challenger - only_baseline)")
    chi_square = F.zeroifnull(
        F.try_divide(
            correct_diff * correct_diff, F.expr("only_challenger + only_baseline")
        )
    )
    return counts.withColumns(
        {
            "accuracy_gain": correct_diff / F.col("reviews"),
            "chi_square": chi_square,
            "is_significant": chi_square > _CHI_SQUARE_95,
        }
    )


def bootstrap_accuracy_gain(
    outputs: DataFrame,
    labelled: DataFrame,
    baseline: str,
    challenger: str,
    n_resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the challenger's mean accuracy gain on fully labelled reviews, with a 95% bootstrap confidence interval.

    A review's gain takes one of 17 values, so resampling n reviews is equivalent to one multinomial draw from the
    histogram of gains. The cost of a resample is therefore independent of the number of reviews.
    """
    labels = F.array(*LABEL_COLUMNS)

    def count_correct_aspects(codes_col: str) -> Column:
        return F.size(
            F.array_remove(
                F.zip_with(codes_col, labels, lambda code, label: code == label), False
            )
        )

    def bootstrap_ci(histogram: pa.ListScalar) -> np.ndarray:
        gains, counts = (values.to_numpy() for values in histogram.values.flatten())
        draws = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        )
        return np.quantile(draws @ gains / counts.sum(), [0.025, 0.975])

    @F.arrow_udf("array<double>")
    def bootstrap_ci_udf(histograms: pa.Array) -> pa.Array:
        return pa.array(
            [bootstrap_ci(hist) if len(hist) else None for hist in histograms],
            pa.list_(pa.float64()),
        )

    gain = (
        count_correct_aspects("challenger") - count_correct_aspects("baseline")
    ) / len(ASPECTS)
    summary = (
        _pair_model_predictions(
            outputs, labelled.filter(F.forall(labels, is_valid)), baseline, challenger
        )
        .groupBy(gain.alias("gain"))
        .count()
        .agg(
            F.expr("sum(count) AS reviews"),
            F.expr("sum(gain * count) / sum(count) AS accuracy_gain"),
            F.expr("sort_array(collect_list(struct(gain, count))) AS histogram"),
        )
    )
    with_bounds = summary.filter("reviews > 0").withColumn(
        "bounds", bootstrap_ci_udf("histogram")
    )
    return with_bounds.selectExpr(
        "reviews",
        "accuracy_gain",
        "bounds[0] AS lower_bound",
        "bounds[1] AS upper_bound",
    )
