"""Yearly and county figures merged from stored monthly summaries, without reading results again.

Counts and sums add up. Distinct sites and medians don't, so each month also keeps two sketches of
bounded size that can be merged: HyperLogLog for the sites, and quantile sketches for the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.operators.summaries import dated

GROUP = ("chemical", "water_type")

# Base-2 logarithm of the registers of a site sketch; the standard error is 0.8 %.
SITE_SKETCH_SIZE = 14
# Size of a quantile sketch; ranks are wrong by some 0.15 % of the values, and exact for few values.
VALUE_SKETCH_SIZE = 4000


def monthly_rollup(enriched: DataFrame) -> DataFrame:
    """One mergeable summary per analyte, water type, county and month; unknown sites form the null county."""
    return dated(enriched).groupBy(*GROUP, "county_fips5", "month_start").agg(
        F.count("value_std").alias("n"),
        F.sum("value_std").alias("total"),
        F.hll_sketch_agg("site_id", F.lit(SITE_SKETCH_SIZE)).alias("sites"),
        F.kll_sketch_agg_double("value_std", F.lit(VALUE_SKETCH_SIZE)).alias("value_sketch"),
    )


def dashboard_rollups(monthly: DataFrame) -> DataFrame:
    """Figures per county and year, with totals over years, over counties and over both.

    ``monthly`` comes from :func:`monthly_rollup`. ``level`` names what a row covers; what it
    spans is null.
    """
    yearly = monthly.withColumn("year", F.year("month_start"))
    levels = [[*GROUP, *more] for more in (["county_fips5", "year"], ["county_fips5"], ["year"], [])]
    all_counties, all_years = F.grouping("county_fips5") == 1, F.grouping("year") == 1
    level = (
        F.when(all_counties & all_years, "total").when(all_counties, "year").when(all_years, "county").otherwise("county_year")
    )
    merged = yearly.groupingSets(levels, *GROUP, "county_fips5", "year").agg(
        level.alias("level"),
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites_approx"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_value"),
        F.kll_merge_agg_double("value_sketch", F.lit(VALUE_SKETCH_SIZE)).alias("value_sketch"),
    )
    # A sketch without values has no median, and asking for it fails.
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("value_sketch", F.lit(0.5)))
    return merged.filter(F.col("n") > 0).select(
        "level", *GROUP, "county_fips5", "year", "n", "n_sites_approx", "mean_value", median.alias("median_approx")
    )
