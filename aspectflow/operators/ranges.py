"""Skew-resistant ordered operations that use equal-sized key ranges to spread hot keys across tasks."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_RANGES = 32_768
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns rows to key ranges based on a set of sort columns.

    Unlike with ``repartitionByRange``, the boundaries are available to the query, so it can carry a count or an open
    interval across ranges. They are sampled and affect only where rows are processed, never the result.
    """

    names: tuple[str, ...]
    cuts: Column
    n_cuts: int

    @classmethod
    def of(cls, rows: DataFrame, *names: str) -> Self:
        """Sample ``rows`` to build a few ranges per shuffle partition, capped at roughly ``MAX_RANGES``."""
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = _SAMPLES_PER_RANGE * min(
            _RANGES_PER_TASK * n_partitions, MAX_RANGES
        )
        keys = rows.select(F.struct(*names).alias("key"))
        sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
        sorted_keys = F.sort_array(F.collect_list("key"))
        bounds = F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        bounds_json, n_bounds = sample.agg(F.to_json(bounds), F.size(bounds)).first()
        return cls(
            names,
            F.from_json(F.lit(bounds_json), ArrayType(keys.schema["key"].dataType)),
            n_bounds,
        )

    def number(self, *values: Column) -> Column:
        """Find the index of the range containing ``values`` by binary search. Defaults to the row's own key."""
        values = values or tuple(map(F.col, self.names))
        key = F.struct(
            *(value.alias(name) for value, name in zip(values, self.names, strict=True))
        )
        steps = F.lit([2**power for power in range(self.n_cuts.bit_length(), -1, -1)])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.cuts, index + step - 1) <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    def split_keys(self, spark: SparkSession) -> DataFrame:
        """Return first-column values that may span multiple ranges, one row per boundary, with a broadcast hint."""
        return F.broadcast(
            spark.range(1, numPartitions=1)
            .select(F.inline(self.cuts))
            .select(self.names[0])
        )


def running_total(
    rows: DataFrame, group: str, order: list[str], amount: str
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``amount`` within each ``group``, sorted by the unique key ``order``.

    Equivalent to a window sum, but scales to groups of any size. ``group`` must not be null; a struct of nulls is fine.
    """
    partitioner = RangePartitioner.of(rows, group, *order)
    with_range = rows.withColumn("range", partitioner.number())
    split_group_rows = with_range.join(
        partitioner.split_keys(rows.sparkSession), group, "semi"
    )
    # There are at most two subtotals per boundary, so accumulate them in one task and broadcast the result.
    subtotals = (
        split_group_rows.groupBy(group, "range")
        .agg(F.sum(amount).alias("piece"))
        .repartition(1)
    )
    cumulative_sum = F.sum("piece").over(Window.partitionBy(group).orderBy("range"))
    range_offsets = F.broadcast(
        subtotals.select(
            group, "range", (cumulative_sum - F.col("piece")).alias("carried")
        )
    )
    range_window = (
        Window.partitionBy("range", group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.zeroifnull("carried") + F.sum(amount).over(range_window)
    return with_range.join(range_offsets, [group, "range"], "left").select(
        *rows.columns, total.alias("total")
    )
