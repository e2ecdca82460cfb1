"""How values change over the years at a site, and how late pulls change monthly figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos.functions.joins import join_null_safe
from limnos.operators.medians import medians_in_ranges, middle_ranges, value_range
from limnos.operators.summaries import CELL, dated, site_monthly_summary, value_counts

SITE = ("site_id", "chemical")


def normal_two_sided(z: Column) -> Column:
    """Probability that a standard normal value is at least as far from 0 as ``z``.

    Abramowitz and Stegun's rational approximation 7.1.26; the error is below 2e-7.
    """
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    series = F.lit(0.0)
    for factor in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        series = (series + factor) * t
    return F.when(x == 0, F.lit(1.0)).otherwise(series * F.exp(-x * x))


def site_trend_test(results: DataFrame) -> DataFrame:
    """Seasonal Kendall test of each site's monthly medians, with the median yearly change.

    Only medians of the same calendar month are compared, so the season plays no part. Such a
    month holds one median a year; the pairs within it are few, however many samples there are.
    """
    medians = site_monthly_summary(results).select(
        *SITE,
        F.month("month_start").alias("_month"),
        F.struct(F.year("month_start").alias("year"), F.round("median_value", 9).alias("v")).alias("_median"),
    )
    months = medians.groupBy(*SITE, "_month").agg(F.sort_array(F.collect_list("_median")).alias("_years"))
    years, k = F.col("_years"), F.size("_years").cast("double")
    same = F.transform(
        F.array_distinct(F.transform(years, lambda a: a["v"])),
        lambda v: F.size(F.filter(years, lambda b: b["v"] == v)).cast("double"),
    )
    ties = F.aggregate(same, F.lit(0.0), lambda total, t: total + t * (t - 1) * (2 * t + 5))
    slopes = F.flatten(
        F.transform(
            years,
            lambda a: F.transform(
                F.filter(years, lambda b: b["year"] > a["year"]),
                lambda b: (b["v"] - a["v"]) / (b["year"] - a["year"]),
            ),
        )
    )
    per_month = months.select(
        *SITE, F.size("_years").alias("_n"), slopes.alias("_slopes"),
        ((k * (k - 1) * (2 * k + 5) - ties) / 18).alias("_variance"),
    ).withColumn("_s", F.aggregate("_slopes", F.lit(0.0), lambda total, x: total + F.signum(x)))
    per_site = per_month.groupBy(*SITE).agg(
        F.sum("_n").alias("n"),
        F.sum("_s").cast("bigint").alias("s"),
        F.sum("_variance").alias("_variance"),
        F.flatten(F.collect_list("_slopes")).alias("_slopes"),
    )
    ordered, size = F.sort_array("_slopes"), F.size("_slopes")
    middle = [F.get(ordered, F.floor(rank / 2).cast("int")) for rank in (size - 1, size)]
    z = F.when(F.col("s") == 0, F.lit(0.0)).otherwise((F.col("s") - F.signum("s")) / F.sqrt("_variance"))
    return (
        per_site.filter(size > 0)
        .withColumn("z", z)
        .select(*SITE, "n", "s", "z", normal_two_sided(F.col("z")).alias("p_value"),
                ((middle[0] + middle[1]) / 2).alias("slope"))
    )


def monthly_summary_vintages(results: DataFrame) -> DataFrame:
    """The monthly summary as it stood after each month of pulls that added to a cell.

    ``results`` carries ``retrieved_at``. Counts and sums are running totals over the pull months of
    a cell. For medians only the counts per value range are repeated for later months, not the rows.
    """
    keys = (*CELL, "retrieved_month")
    pulled = F.trunc(F.col("retrieved_at").cast("date"), "month")
    counts = value_counts(dated(results).withColumn("retrieved_month", pulled), keys)
    valued = F.col("value_std").isNotNull()
    added = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(valued, F.col("_n"))), F.lit(0)).alias("_values"),
        F.sum("_n").alias("_rows"),
        F.sum("_nd").alias("_nd"),
        F.sum(F.col("value_std") * F.col("_n")).alias("_sum"),
    )
    first_seen = counts.groupBy(*CELL, "site_id").agg(F.min("retrieved_month").alias("retrieved_month"))
    new_sites = first_seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sites"))
    so_far = Window.partitionBy(*CELL).orderBy("retrieved_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = join_null_safe(added, new_sites, keys, "left").select(
        *keys,
        F.sum("_values").over(so_far).cast("int").alias("n"),
        F.coalesce(F.sum("_sites").over(so_far), F.lit(0)).cast("int").alias("n_sites"),
        (F.sum("_nd").over(so_far) / F.sum("_rows").over(so_far)).cast("double").alias("nd_frac"),
        F.sum("_sum").over(so_far).alias("_total"),
    )

    ranged = counts.filter(valued).withColumn("_range", value_range(F.col("value_std")))
    ranged = ranged.withColumnRenamed("retrieved_month", "_arrived")
    arrived_by_then = F.col("_arrived") <= F.col("retrieved_month")
    ranges = ranged.groupBy(*CELL, "_arrived", "_range").agg(F.sum("_n").alias("_n"))
    ranges = join_null_safe(ranges, added.select(*keys), CELL, also=arrived_by_then)
    middle = middle_ranges(ranges.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")), keys)
    medians = medians_in_ranges(
        join_null_safe(ranged, middle, [*CELL, "_range"], also=arrived_by_then), keys, "value_std"
    )
    mean = F.when(F.col("n") > 0, F.col("_total") / F.col("n"))
    return join_null_safe(totals, medians, keys, "left").select(
        *keys, "n", "n_sites", "nd_frac", mean.alias("mean_value"), "median_value"
    )
