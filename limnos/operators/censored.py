"""Monthly statistics that take a non-detect as some value below its reporting limit.

The distribution of the true values is the Kaplan-Meier estimate, turned round for data with
upper limits: from the greatest detected value down, each takes its part of the probability that
is left. That needs running counts from below and running products from above. Both are first
taken over narrow value ranges and then within each range, so no task puts a whole month in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.operators.medians import value_range
from limnos.operators.summaries import CELL, dated
from limnos.session import checkpointed

# Shares this close to one half count as one half.
HALF_TOLERANCE = 1e-9


def monthly_censored_summary(results: DataFrame) -> DataFrame:
    """Per cell with values: ``n``, ``n_censored``, and mean and median of the estimated distribution.

    A non-detect with a reporting limit is censored at the limit; every other row counts as detected
    at its value. Rows at the smallest value or limit of a cell count as detected there, as the estimate would
    leave their probability without a place. ``mean_km`` and ``median_km`` are null where all rows are censored.
    """
    limited = F.col("is_nondetect") & F.col("rl_raw").isNotNull()
    points = checkpointed(
        dated(results)
        .filter(F.col("value_std").isNotNull())
        .groupBy(*CELL, F.when(limited, F.col("rl_raw")).otherwise(F.col("value_std")).alias("x"))
        .agg(F.count(F.when(~limited, 1)).alias("detected"), F.count(F.when(limited, 1)).alias("censored"))
        .withColumn("_range", value_range(F.col("x")))
    )
    rows = F.col("detected") + F.col("censored")

    ranges = points.groupBy(*CELL, "_range").agg(F.sum(rows).alias("_rows"))
    upwards = Window.partitionBy(*CELL).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(*CELL, "_range", F.coalesce(F.sum("_rows").over(upwards), F.lit(0)).alias("_before"))
    in_range = Window.partitionBy(*CELL, "_range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce(F.sum(rows).over(in_range), F.lit(0))
    # The part that a value takes of the probability at it or below, and the logarithm of what it leaves.
    taken = F.when(F.col("_below") == 0, F.lit(1.0)).otherwise(F.col("detected") / (F.col("_below") + rows))
    parts = checkpointed(
        points.join(before, [*CELL, "_range"])
        .withColumn("_below", below)
        .withColumn("_taken", taken)
        .withColumn("_left", F.when(F.col("_below") > 0, F.log1p(-F.col("_taken"))))
    )

    products = parts.groupBy(*CELL, "_range").agg(F.sum("_left").alias("_left"))
    downwards = Window.partitionBy(*CELL).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    above = products.select(*CELL, "_range", F.coalesce(F.sum("_left").over(downwards), F.lit(0.0)).alias("_above"))
    down_in_range = Window.partitionBy(*CELL, "_range").orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, -1)
    share = F.exp(F.col("_above") + F.coalesce(F.sum("_left").over(down_in_range), F.lit(0.0)))
    shares = parts.join(above, [*CELL, "_range"]).withColumn("share", share)

    middle = [
        F.min(F.when(F.col("share") >= 0.5 - HALF_TOLERANCE, F.col("x"))),
        F.min(F.when(F.col("share") > 0.5 + HALF_TOLERANCE, F.col("x"))),
    ]
    some_detected = F.sum("detected") > 0
    return shares.groupBy(*CELL).agg(
        F.sum(rows).alias("n"),
        F.sum("censored").alias("n_censored"),
        F.when(some_detected, F.sum(F.col("share") * F.col("_taken") * F.col("x"))).alias("mean_km"),
        F.when(some_detected, (middle[0] + middle[1]) / 2).alias("median_km"),
    )
