"""Detect complaint spikes and rank the phrases most associated with complaints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.clock import floor_hour, epoch_hours
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.text import tokens, word_pairs
from aspectflow.operators.tallies import count_by_aspect, top_n_per_group
from aspectflow.operators.trends import filter_timestamped
from aspectflow.schema import PRED_COLUMNS


def complaint_spikes(
    results: DataFrame,
    baseline_hours: int = 168,
    min_complaints: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Return the hours in which an aspect's complaint rate is at least ``min_ratio`` times its trailing baseline."""
    hourly_counts = count_by_aspect(
        filter_timestamped(results),
        [floor_hour("processed_at").alias("hour_start")],
        ["negative"],
    )
    baseline_window = (
        Window.partitionBy("aspect")
        .orderBy(epoch_hours("hour_start"))
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_counts.select(
        "hour_start",
        "aspect",
        "reviews",
        "negative",
        F.sum("reviews").over(baseline_window).alias("baseline_reviews"),
        F.sum("negative").over(baseline_window).alias("baseline_negative"),
    )
    # Cross-multiply the counts to compare rates exactly, casting to decimal to avoid overflow.
    negative, baseline_negative = (
        F.col(name).cast("decimal(18, 0)") for name in ("negative", "baseline_negative")
    )
    meets_min_ratio = negative * F.col("baseline_reviews") >= baseline_negative * (
        F.col("reviews") * min_ratio
    )
    return with_baseline.filter(
        (negative >= min_complaints) & (F.col("baseline_reviews") > 0) & meets_min_ratio
    ).withColumn(
        "rate_ratio",
        F.expr("try_divide(negative / reviews, baseline_negative / baseline_reviews)"),
    )


def complaint_phrases(
    results: DataFrame,
    limit: int = 20,
    smoothing: int = 20,
    min_complaints: int = 2,
    lexicon: Lexicon = VIETNAMESE,
) -> DataFrame:
    """Return the bigrams most typical of each aspect's complaints.

    ``typicality`` is the fraction of reviews containing the phrase that are negative, with ``smoothing`` added to
    the denominator to down-weight rare phrases.
    """
    phrases = results.withColumn("tokens", tokens("review", lexicon)).select(
        *PRED_COLUMNS, F.explode(F.array_distinct(word_pairs("tokens"))).alias("phrase")
    )
    counts = count_by_aspect(phrases, ["phrase"], ["negative"]).filter(
        F.col("negative") >= min_complaints
    )
    scored = counts.withColumn(
        "typicality", F.col("negative") / (F.col("reviews") + smoothing)
    )
    ranked = top_n_per_group(
        scored,
        ["aspect"],
        [F.desc("typicality"), F.desc("negative"), F.asc("phrase")],
        limit,
    )
    return ranked.select(
        "aspect", "position", "phrase", "reviews", "negative", "typicality"
    )
