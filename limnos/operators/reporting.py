"""Reporting views: results enriched with their sites, and the monthly summary layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.operators.quality import RESULTS_AND_SITES_CTES
from limnos.operators.summaries import area_monthly_summary

ENRICHED_COLUMNS = (
    "result_id", "site_id", "site_name", "lat", "lon", "huc8", "state_fips", "county_fips5", "provider",
    "sample_date", "chemical", "water_type", "location_type", "activity_media", "activity_media_sub",
    "is_nondetect", "value_for_stats", "value_std", "std_unit", "rl_raw", "detect_condition",
)

MONTHLY_SUMMARY_COLUMNS = (
    "chemical", "water_type", "month_start", "metric", "n", "n_sites", "nd_frac", "mean_value",
    "median_value", "ci_low", "ci_high",
)


def results_enriched(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Every result with its site's attributes; results of unknown sites keep null site fields.

    A left equi-join on ``site_id``: the site master (one row per site) is the
    build side, broadcast by AQE when its measured size is small, else a
    shuffled join whose skewed partitions AQE splits.
    """
    site_cols = sites.select("site_id", "site_name", "lat", "lon", "huc8", "state_fips", "county_fips5", "provider")
    return results.join(site_cols, "site_id", "left").select(*ENRICHED_COLUMNS)


def monthly_summary_view(agg_month: DataFrame) -> DataFrame:
    """The monthly summary with ``metric`` moved next to the cell keys."""
    return agg_month.select(*MONTHLY_SUMMARY_COLUMNS)


def results_by_provider(enriched: DataFrame) -> DataFrame:
    """Rows, distinct sites and rows with a standardized value per provider and analyte."""
    per_site = enriched.groupBy("provider", "chemical", "site_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("value_std").alias("_v")
    )
    return per_site.groupBy("provider", "chemical").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("_v").cast("bigint").alias("n_with_value"),
    )


def county_monthly_summary(enriched: DataFrame) -> DataFrame:
    """Monthly counts, mean and median per county, analyte and water type."""
    return area_monthly_summary(enriched, "county_fips5")


def huc8_monthly_summary(enriched: DataFrame) -> DataFrame:
    """Monthly counts, mean and median per watershed (eight-digit code), analyte and water type."""
    return area_monthly_summary(enriched, "huc8")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reporting views, over the raw views.

_ENRICHED_SELECT = ", ".join(
    f"s.{c}" if c in ("site_name", "lat", "lon", "huc8", "state_fips", "county_fips5", "provider") else f"r.{c}"
    for c in ENRICHED_COLUMNS
)
ENRICHED_CTES = RESULTS_AND_SITES_CTES.rstrip() + (
    f",\nenriched AS (SELECT {_ENRICHED_SELECT} FROM results r LEFT JOIN sites s ON s.site_id = r.site_id)\n"
)
RESULTS_ENRICHED_SQL = ENRICHED_CTES + "SELECT * FROM enriched"


def _area_sql(area: str) -> str:
    return ENRICHED_CTES + f"""SELECT chemical, water_type, {area}, CAST(date_trunc('month', sample_date) AS DATE) AS month_start,
  count(value_std) AS n, count(DISTINCT site_id) AS n_sites, avg(value_std) AS mean_value,
  CAST(median(value_std) AS DOUBLE) AS median_value
FROM enriched WHERE sample_date IS NOT NULL GROUP BY ALL HAVING count(value_std) > 0"""


COUNTY_MONTHLY_SUMMARY_SQL = _area_sql("county_fips5")
HUC8_MONTHLY_SUMMARY_SQL = _area_sql("huc8")
RESULTS_BY_PROVIDER_SQL = ENRICHED_CTES + (
    "SELECT provider, chemical, count(*) AS n, count(DISTINCT site_id) AS n_sites, "
    "count(value_std) AS n_with_value FROM enriched GROUP BY ALL"
)
