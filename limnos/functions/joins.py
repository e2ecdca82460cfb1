"""Joins on grouping keys, where null is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", also: Column | None = None
) -> DataFrame:
    """Join on ``keys`` where null equals null; ``also`` is a further condition on the two sides' columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    conditions = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    if also is not None:
        conditions.append(also)
    joined = left.join(renamed, reduce(lambda a, b: a & b, conditions), how)
    return joined.drop(*[f"_r_{k}" for k in keys])


#: A key is hot if it holds more than one in so many rows, so there are fewer hot keys than this.
HOT_KEY_SHARE = 1000


def join_with_hot_keys(
    large: DataFrame, small: DataFrame, keys: str | Sequence[str], how: str = "inner", also: Column | None = None
) -> DataFrame:
    """Join on ``keys``, where a few keys may hold most rows of ``large``; null equals nothing.

    Rows with a hot key stay in the tasks that read them: the rows of ``small`` with hot keys are sent
    there. ``small`` should have few rows for each key; a hot key can't then fill one task, and what is
    sent is bounded. All other rows are shuffled by their keys. ``large`` is read three times, so
    it should be a written table. ``how`` is ``inner`` or ``left``; ``also`` is a further condition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot = large.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") * HOT_KEY_SHARE > large.count())
    hot = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys]))

    def equal(prefix: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k) == F.col(f"{prefix}{k}") for k in keys])

    parts = []
    for kind in ("left_semi", "left_anti"):
        matches = small.join(hot, equal("_hot_"), kind).withColumnsRenamed({k: f"_match_{k}" for k in keys})
        if kind == "left_semi":
            matches = F.broadcast(matches)
        condition = equal("_match_") if also is None else equal("_match_") & also
        joined = large.join(hot, equal("_hot_"), kind).join(matches, condition, how)
        parts.append(joined.drop(*[f"_match_{k}" for k in keys]))
    return parts[0].unionByName(parts[1])
