"""Low-cost statistics for large tables, using sketches, histograms and sampling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.functions.clock import day_of
from aspectflow.functions.lexicon import VIETNAMESE, Lexicon
from aspectflow.functions.splits import DEFAULT_SEED
from aspectflow.functions.text import tokens
from aspectflow.models.classifiers import Model
from aspectflow.models.scoring import score_reviews
from aspectflow.operators.tallies import (
    CODE_COUNTERS,
    explode_code_counts,
    count_by_aspect,
)
from aspectflow.operators.trends import filter_timestamped

# 2^14 registers: about 8 KB per day, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_daily_text_sketches(results: DataFrame) -> DataFrame:
    """Return the review count and a HyperLogLog sketch of the review texts for each day.

    Texts are hashed first, since the sketch would ignore an empty string.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("review"), _SKETCH_PRECISION)
    by_day = filter_timestamped(results).groupBy(
        day_of("processed_at").alias("processed_date")
    )
    return by_day.agg(F.count("*").alias("reviews"), sketch.alias("sketch"))


def distinct_texts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct texts per day, with an ``'all'`` rollup row across the given days."""
    periods = sketches.rollup("processed_date").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_texts"),
    )
    period = F.coalesce(F.col("processed_date").cast("string"), F.lit("all")).alias(
        "period"
    )
    return periods.filter("reviews > 0").select(period, "reviews", "distinct_texts")


def compute_length_quantiles(
    sources: Mapping[str, DataFrame],
    permilles: Sequence[int] = (500, 900, 990, 999),
    lexicon: Lexicon = VIETNAMESE,
) -> DataFrame:
    """Compute quantiles of the token count per review for each named source.

    Token counts have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    token_count = F.size(tokens("review", lexicon)).alias("token_count")
    length_dfs = [
        df.select(F.lit(name).alias("source"), token_count)
        for name, df in sources.items()
    ]
    source_window = Window.partitionBy("source")
    return (
        reduce(DataFrame.union, length_dfs)
        .groupBy("source", "token_count")
        .count()
        .withColumn("reviews", F.sum("count").over(source_window))
        .withColumn(
            "up_to_here", F.sum("count").over(source_window.orderBy("token_count"))
        )
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter("up_to_here * 1000 >= reviews * permille")
        .groupBy("source", "permille", "reviews")
        .agg(F.min("token_count").alias("token_count"))
    )


def estimate_sentiment_distribution(
    results: DataFrame,
    model: Model | None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the share of each sentiment code by scoring a random ``fraction`` of the rows with ``model``.

    Sampling is based on a hash of the id, so it is deterministic and independent of partitioning.
    """
    normalized_hash = F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5
    scored = score_reviews(
        results.filter(normalized_hash < fraction).select("review"), model
    )
    counts = count_by_aspect(scored, [], list(CODE_COUNTERS.values())).filter(
        "reviews > 0"
    )
    return counts.select("aspect", "reviews", explode_code_counts()).select(
        "aspect",
        "code",
        results.select(F.count("*")).scalar().alias("total_reviews"),
        F.col("reviews").alias("sampled_reviews"),
        F.expr("count / reviews AS share"),
    )
