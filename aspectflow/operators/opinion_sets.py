"""Frequent itemset mining for opinions that co-occur in a review.

An opinion set is encoded as a bitmask with two bits per aspect, where zero means no opinion. A result table of any
size therefore aggregates to at most 4^8 counts, from which all subset counts are derived.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectflow.schema import ASPECTS, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENT_LABELS

_EMPTY_OPINION_MASK = 0
_ASPECT_BIT_OFFSETS = {aspect: 2 * index for index, aspect in enumerate(ASPECTS)}
_OPINION_LABELS = {
    (code + 1) << shift: f"{aspect}={SENTIMENT_LABELS[code]}"
    for aspect, shift in _ASPECT_BIT_OFFSETS.items()
    for code in (NEGATIVE, POSITIVE, NEUTRAL)
}


def _encode_opinion_mask() -> Column:
    def encode_opinion(code: Column, shift: int) -> Column:
        return F.when(
            code.between(NEGATIVE, NEUTRAL), F.shiftleft(code + 1, shift)
        ).otherwise(0)

    return sum(
        encode_opinion(F.col(f"pred_{aspect}"), shift)
        for aspect, shift in _ASPECT_BIT_OFFSETS.items()
    )


def _split_opinion_mask(mask: Column) -> Column:
    """Split a bitmask into an array of single-opinion masks, in aspect order."""
    return F.array_remove(
        F.array(
            *(mask.bitwiseAND(3 << shift) for shift in _ASPECT_BIT_OFFSETS.values())
        ),
        _EMPTY_OPINION_MASK,
    )


def _enumerate_subsets(mask: Column) -> Column:
    def extend_subsets(subsets: Column, item: Column) -> Column:
        return F.concat(subsets, F.transform(subsets, lambda subset: subset + item))

    return F.aggregate(
        _split_opinion_mask(mask), F.lit([_EMPTY_OPINION_MASK]), extend_subsets
    )


def frequent_opinion_sets(
    results: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return opinion sets found in at least ``1 / support_denominator`` of reviews, with their support and lift."""
    mask = F.col("bits")
    subset_counts = (
        results.groupBy(_encode_opinion_mask().alias("bits"))
        .count()
        .select(F.explode(_enumerate_subsets(mask)).alias("bits"), "count")
        .groupBy("bits")
        .agg(F.sum("count").alias("reviews"))
    )
    # Collect review counts for the 24 single opinions and the empty set, whose count is the overall total.
    entries = F.collect_list(
        F.when(
            mask.isin(_EMPTY_OPINION_MASK, *_OPINION_LABELS),
            F.struct("bits", "reviews"),
        )
    )
    item_counts = F.col("singles")
    total = item_counts[_EMPTY_OPINION_MASK]
    items = _split_opinion_mask(mask)
    support = F.col("reviews") / total
    label_map = F.map_from_arrays(
        F.lit(list(_OPINION_LABELS)), F.lit(list(_OPINION_LABELS.values()))
    )
    return (
        subset_counts.withColumn(
            "singles", subset_counts.select(F.map_from_entries(entries)).scalar()
        )
        .filter(
            F.when(mask != _EMPTY_OPINION_MASK, F.col("reviews") * support_denominator)
            >= total
        )
        .select(
            F.array_join(F.transform(items, lambda item: label_map[item]), ",").alias(
                "opinions"
            ),
            F.size(items).alias("set_size"),
            "reviews",
            support.alias("support"),
            F.aggregate(
                items, support, lambda lift, item: lift / (item_counts[item] / total)
            ).alias("lift"),
        )
    )
