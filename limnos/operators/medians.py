"""Exact medians of groups of any size.

Values are counted per narrow value range first. Running counts over the ranges of a
group, a small table, show which one or two ranges hold the middle ranks. Only the
distinct values of those ranges are then put in order, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos.functions.joins import join_null_safe

# Value ranges for each doubling of a value; a range spans about half a percent.
RANGES_PER_DOUBLING = 128

# Larger than the range number of any double, so that zero lies between the signs.
_RANGE_OFFSET = 200_000


def value_range(value: Column, per_doubling: int = RANGES_PER_DOUBLING) -> Column:
    """Number of the range that holds ``value``; it never falls as the value rises."""
    size = F.rint(F.log2(F.abs(value)) * per_doubling) + _RANGE_OFFSET
    return F.when(value == 0, F.lit(0.0)).otherwise(F.signum(value) * size)


def middle_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ranges that hold a group's middle ranks, from rows ``(keys, _range, _n)``.

    ``_lower`` and ``_upper`` are the two middle ranks, counted from the start of the range.
    """
    group = Window.partitionBy(*keys)
    through = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = ranges.select(
        *keys, "_range", "_n", (through - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("_total")
    )
    lower = F.floor((F.col("_total") - 1) / 2) - F.col("_before")
    upper = F.floor(F.col("_total") / 2) - F.col("_before")
    return counted.filter((upper >= 0) & (lower < F.col("_n"))).select(
        *keys, "_range", lower.alias("_lower"), upper.alias("_upper")
    )


def medians_in_ranges(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``median_value`` per group, from the values of its middle ranges with their count ``_n``."""
    counts = values.groupBy(*keys, "_range", "_lower", "_upper", value).agg(F.sum("_n").alias("_n"))
    in_order = Window.partitionBy(*keys, "_range").orderBy(value)
    through = F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumn("_through", through)

    def holds(rank: str) -> Column:
        return (F.col("_through") > F.col(rank)) & (F.col("_through") - F.col("_n") <= F.col(rank))

    middle = [F.max(F.when(holds(rank), F.col(value))) for rank in ("_lower", "_upper")]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median_value"))


def exact_medians(counts: DataFrame, keys: Sequence[str], value: str = "value_std") -> DataFrame:
    """``median_value`` per group with values, from rows ``(keys, value, _n)``; ``_n`` counts equal values."""
    ranged = counts.filter(F.col(value).isNotNull()).withColumn("_range", value_range(F.col(value)))
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
    middle = middle_ranges(ranges, keys)
    return medians_in_ranges(join_null_safe(ranged, middle, [*keys, "_range"]), keys, value)
