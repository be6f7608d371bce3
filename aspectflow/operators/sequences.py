"""Distributed ``lag`` over sequences that are too large for a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame, start_column: str, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Merge each group into one span: the row with the minimum ``start_column``, extended to the maximum ``end``."""
    aggregates = [
        (F.max(name) if name == "end" else F.min_by(name, start_column)).alias(name)
        for name in spans.columns
    ]
    return (
        spans.groupBy(*group_keys)
        .agg(F.struct(*aggregates).alias("span"))
        .select("span.*")
    )


def with_previous_end(
    spans: DataFrame,
    start_column: str,
    buckets: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, the ``end`` of the preceding span with the same ``keys``, and drop each key's first span.

    Spans must not overlap, but may be single points. A plain ``lag`` would sort each sequence in one task. Instead,
    ``buckets`` partition it into progressively coarser ranges; each must be a non-decreasing function of
    ``start_column``. The lag is computed within the finest buckets first, and each bucket is then merged into a
    single span for the next level.
    """
    levels = []
    for group_keys in (*([*keys, bucket] for bucket in buckets), keys):
        levels.append(
            spans.withColumn(
                "previous",
                F.lag("end").over(
                    Window.partitionBy(*group_keys).orderBy(start_column)
                ),
            )
        )
        spans = merge_spans(spans, start_column, group_keys)
    return (
        reduce(DataFrame.union, levels)
        .filter(F.col("previous").isNotNull())
        .drop("end")
    )
