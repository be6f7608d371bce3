"""Resample the sources of a corpus to target word counts using entropy balancing (Hainmueller, 2012).

Every document gets a sampling rate. The rates are as close to 1 in relative entropy as the targets and a cap on
copies allow, which makes them ``min(cap, exp(multiplier * size))`` with one multiplier per source. The multipliers
minimise the convex dual and are found by Newton's method. The rates are then rounded to integer copy counts.

A document's size is its word count, which is 0 for a null text. Per-source data stays in DataFrames throughout and is
never collected into one task. A null source is treated like any other.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.llm.frames import WORD_PATTERN, store, select_texts, join_decisions
from aspectflow.operators.ranges import running_total

# Maps a DataFrame with one row per ``source`` to one with ``source`` and ``weight`` columns.
WeightFn = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
# Fixed-point scale factor. Rates are summed as integers so that the result does not depend on the partitioning.
_PARTS = 2**24
# The relative rounding error above which a source is corrected, and the maximum number of correction passes.
_NEAR_ENOUGH, _CORRECTIONS = 0.02, 2


def round_robin_weights(cycle: Sequence[float]) -> WeightFn:
    """Return a function that assigns the weights in ``cycle`` round-robin to the sorted sources, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.select(
            "source", F.col("source").isNull().alias("is_null"), F.lit(1).alias("one")
        )
        ranked = running_total(rank_input, "one", ["is_null", "source"], "one")
        cycle_index = ((F.col("total") - 1) % len(cycle)).cast("int")
        return ranked.select(
            "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
        )

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | WeightFn,
    budget: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 1.0,
) -> DataFrame:
    """Compute a sampling rate and copy count for each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    ``budget`` times the total word count is allocated to the sources in proportion to ``weights`` (``source``,
    ``weight``). An unlisted source has weight 0, and duplicate entries are summed. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed by weight. A source's sampled word count
    differs from its target by at most half its longest document, and by far less if it has shorter documents.

    With a ``length_tilt`` of 1, entropy is measured per document, so the rates of long documents deviate most from 1.
    With 0, it is measured per word, and all documents of a source share one rate. A document without words gets no
    copies. Rows with a null id are dropped, and the rest are deduplicated by id. The copy counts are deterministic.
    """
    if budget < 0 or max_copies < 1 or length_tilt < 0:
        raise ValueError(
            "budget and length_tilt must not be negative, and max_copies must be at least 1"
        )
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = store(
        select_texts(docs, F.struct("source").alias("key")).select(
            "doc_id", "key", size
        ),
        "sizes",
    )
    histogram = store(
        doc_sizes.filter("size > 0")
        .groupBy("key", "size")
        .agg(F.sum("size").alias("words")),
        "size-counts",
    )
    sources = _allocate_targets(
        _compute_source_weights(doc_sizes, weights), budget, max_copies
    )

    feature = F.pow("size", length_tilt)
    exponent = F.least(F.col("multiplier") * feature, F.lit(math.log(max_copies) + 1))
    rate = F.when(
        (F.col("size") > 0) & (F.col("target") > 0),
        F.least(F.exp(exponent), F.lit(max_copies)),
    ).otherwise(0)
    doc_rates = doc_sizes.join(
        _solve_dual(histogram, sources, feature, rate, max_copies), "key"
    ).withColumn("rate", rate)
    rounded = _assign_copy_counts(doc_rates, max_copies)
    return rounded.select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to its ``copies`` in the plan."""
    joined = join_decisions(docs, plan.select("doc_id", "copies"))
    return joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _compute_source_weights(
    doc_sizes: DataFrame, weights: DataFrame | WeightFn
) -> DataFrame:
    sources = store(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size")), "sources"
    )
    raw_weights = (
        weights
        if isinstance(weights, DataFrame)
        else weights(sources.select("key.source"))
    )
    summed = raw_weights.groupBy(F.struct("source").alias("key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    return store(
        sources.join(summed, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        ),
        "weights",
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by water-filling, redistributing the excess of capped sources by weight."""
    cap = (max_copies * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "key",
                "source_size",
                F.least(F.col("weight") * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _solve_dual(
    histogram: DataFrame,
    sources: DataFrame,
    feature: Column,
    rate: Column,
    max_copies: int,
) -> DataFrame:
    """Solve for each source's ``multiplier``. Each step computes the dual's gradient and Hessian in one aggregation.

    The gradient is the expected word count minus the target. Newton's step is applied in log space, where the
    equation is nearly linear. The cap can make a step overshoot, so one that leaves the bracket falls back to bisection.
    """
    multiplier = F.col("multiplier")
    target = F.col("target")
    expected_words = F.col("taken")
    max_multiplier = F.lit(math.log(max_copies))
    state = sources.withColumns(
        {
            "multiplier": F.when(
                target >= max_copies * F.col("source_size"), max_multiplier
            ).otherwise(0.0),
            "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1,
            "high": max_multiplier,
        }
    )
    curvature = F.sum(F.when(rate < max_copies, F.col("words") * feature * rate)).alias(
        "curvature"
    )
    has_converged = F.coalesce(
        F.abs(expected_words - target) <= _TOLERANCE * target, F.lit(True)
    )
    low = F.when(expected_words < target, multiplier).otherwise(F.col("low"))
    high = F.when(expected_words > target, multiplier).otherwise(F.col("high"))
    newton = multiplier - F.log(F.try_divide(expected_words, target)) * F.try_divide(
        expected_words, "curvature"
    )
    next_multiplier = (
        F.when(has_converged, multiplier)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        sums = (
            histogram.join(state, "key")
            .groupBy("key")
            .agg(F.sum(F.col("words") * rate).alias("taken"), curvature)
        )
        next_state = state.join(sums, "key", "left")
        next_state = next_state.withColumns(
            {
                "multiplier": next_multiplier,
                "low": low,
                "high": high,
                "is_solved": has_converged,
            }
        )
        state = store(next_state.drop("taken", "curvature"), "multipliers")
        if state.filter("NOT is_solved").count() == 0:
            return state.select(*sources.columns, "multiplier")
    raise ArithmeticError(f"the mixture did not converge in {_MAX_NEWTON_STEPS} steps")


def _assign_copy_counts(doc_rates: DataFrame, max_copies: int) -> DataFrame:
    """Round rates to copy counts, adjusting shorter documents to offset the rounding error from very long ones."""
    residual = F.col("miss")
    size = F.col("size")
    copies = F.col("copies")
    max_adjustment = F.when(
        size.between(1, F.abs(residual)),
        F.when(residual > 0, max_copies - copies).otherwise(copies),
    ).otherwise(0)
    rounded = _round_systematically(doc_rates, F.col("rate"))
    for _ in range(_CORRECTIONS):
        residuals = rounded.groupBy("key", "target").agg(
            (F.col("target") - F.sum(size * copies)).alias("miss")
        )
        residuals = store(
            residuals.filter(F.abs(residual) > _NEAR_ENOUGH * F.col("target")).drop(
                "target"
            ),
            "misses",
        )
        if residuals.isEmpty():
            break
        denominator = F.greatest(F.sum(max_adjustment * size), F.abs(residual))
        shifts = store(
            rounded.join(residuals, "key")
            .groupBy("key", "miss")
            .agg((residual / denominator).alias("shift")),
            "shifts",
        )
        with_shifts = rounded.join(shifts, "key", "left")
        rounded = _round_systematically(
            with_shifts, copies + F.zeroifnull("shift") * max_adjustment
        ).select(*rounded.columns)
    return rounded


def _round_systematically(docs: DataFrame, rate: Column) -> DataFrame:
    """Derive copy counts by rounding each source's running total of rates, ordered by descending document size."""
    scaled_rate = F.round(rate * _PARTS).cast("long")
    with_sort_keys = docs.withColumns(
        {"parts": scaled_rate, "shortness": -F.col("size"), "lot": F.xxhash64("doc_id")}
    )
    cumulative = running_total(
        with_sort_keys, "key", ["shortness", "lot", "doc_id"], "parts"
    )
    half = _PARTS // 2
    copies = F.expr(
        f"(total + {half}) div {_PARTS} - (total - parts + {half}) div {_PARTS}"
    )
    return store(
        cumulative.withColumn("copies", copies).drop(
            "parts", "shortness", "lot", "total"
        ),
        "copies",
    )
