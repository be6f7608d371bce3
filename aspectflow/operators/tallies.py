"""Per-aspect sentiment code counts, the base aggregation for most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.codes import explode_aspects
from aspectflow.schema import ASPECTS, CODES, NEGATIVE, NEUTRAL, NOT_MENTIONED, POSITIVE

# The SQL predicate that each counter applies to a stored sentiment code.
COUNTER_CONDITIONS = {
    "not_mentioned": f"= {NOT_MENTIONED}",
    "negative": f"= {NEGATIVE}",
    "positive": f"= {POSITIVE}",
    "neutral": f"= {NEUTRAL}",
    "mentions": f"IN ({NEGATIVE}, {POSITIVE}, {NEUTRAL})",
    "missing": "IS NULL",
    "invalid": f"NOT IN {CODES}",
}
CODE_COUNTERS = dict(zip(CODES, ("not_mentioned", "negative", "positive", "neutral")))
OPINIONS = ("positive", "negative", "neutral")


def build_wide_counters(counters: Sequence[str], prefix: str = "pred") -> list[Column]:
    """Build the aggregate expressions for the ``reviews`` and ``<aspect>_<counter>`` columns."""
    counts = [
        F.expr(
            f"count_if({prefix}_{aspect} {COUNTER_CONDITIONS[counter]}) AS {aspect}_{counter}"
        )
        for aspect in ASPECTS
        for counter in counters
    ]
    return [F.count("*").alias("reviews"), *counts]


def unpivot_counters(wide_df: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Unpivot the ``build_wide_counters`` columns into one row per aspect, keeping all other columns."""
    counter_columns = {
        counter: [f"{aspect}_{counter}" for aspect in ASPECTS] for counter in counters
    }
    passthrough_columns = [
        column
        for column in wide_df.columns
        if column not in set().union(*counter_columns.values())
    ]
    return wide_df.select(*passthrough_columns, explode_aspects(**counter_columns))


def count_by_aspect(
    df: DataFrame,
    keys: Sequence[Column | str],
    counters: Sequence[str],
    prefix: str = "pred",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and aspect with ``reviews``, the ``counters`` and the extra aggregates in ``also``.

    All aspects are counted in wide format in one partial aggregation, and only the totals are unpivoted. Even a
    skewed key therefore shuffles just one row per task. Streaming DataFrames are also supported.
    """
    return unpivot_counters(
        df.groupBy(*keys).agg(*build_wide_counters(counters, prefix), *also), counters
    )


def explode_code_counts() -> Column:
    """Return a generator expression that unpivots the four ``CODE_COUNTERS`` columns into ``code`` and ``count``."""
    structs = ", ".join(
        f"struct({code} AS code, {counter} AS count)"
        for code, counter in CODE_COUNTERS.items()
    )
    return F.expr(f"inline(array({structs}))")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered by ``position``.

    Spark pushes the window group limit below the shuffle, so no group has to be shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
