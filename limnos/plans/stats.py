"""Statistics jobs: monthly summaries, bootstrap intervals and the seasonal test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import bootstrap as bs
from limnos.operators import censored, cleaning, loading, rollups, summaries, trends
from limnos.plans.build import results_frame
from limnos.plans.catalog import dataset_path, raw_results
from limnos.plans.reporting import enriched_frame
from limnos.session import checkpointed
from limnos.sources.tables import publish_parquet

# Drinking-water limit for nitrate (mg/L as N) and a common stream target for phosphate (mg/L as P).
EXCEEDANCE_THRESHOLDS = {"nitrate": 10.0, "ortho": 0.1}


def publish_keyed(spark: SparkSession, tables_dir: str, layout: loading.StagedLayout, table: DataFrame) -> DataFrame:
    """Write a table as its new current version; a repeated primary key raises and nothing is published."""
    table = checkpointed(table)
    loading.require_unique_key(table, layout.key, layout.name, dataset_path(spark, tables_dir, "reports", f"{layout.name}_repeated_keys"))
    return publish_parquet(table, dataset_path(spark, tables_dir, "tables", layout.name))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with a value, sites and non-detect share per analyte, water type and month."""
    return summaries.monthly_counts(results_frame(spark, tables_dir))


def monthly_point_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and exact median of standardized values per analyte and water type."""
    return summaries.monthly_point_estimates(results_frame(spark, tables_dir))


def agg_month_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary with site-cluster bootstrap intervals (B = 2000, seed 7), two rows per cell."""
    table = summaries.agg_month(results_frame(spark, tables_dir), bs.DEFAULT_REPLICATES, bs.DEFAULT_SEED)
    return publish_keyed(spark, tables_dir, loading.AGG_MONTH, table)


def monthly_mean_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean with its site-cluster bootstrap interval."""
    return summaries.monthly_mean_interval(results_frame(spark, tables_dir))


def monthly_median_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median with its site-cluster bootstrap interval."""
    return summaries.monthly_median_interval(results_frame(spark, tables_dir))


def seasonal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer minus winter mean per analyte and water type, with sample counts."""
    return summaries.seasonal_effect(results_frame(spark, tables_dir))


def seasonal_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer-versus-winter test: effect, bootstrap interval and p-value (a drawn site counts once)."""
    table = summaries.seasonal_test(results_frame(spark, tables_dir))
    return publish_keyed(spark, tables_dir, loading.TEST_RESULTS, table)


def seasonal_test_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal test with the ordinary cluster bootstrap (a site drawn twice counts twice)."""
    t = summaries.seasonal_test(results_frame(spark, tables_dir), multiplicity=True)
    return t.drop("test_name")


def site_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, non-detect share, mean and median per site, analyte and month."""
    return summaries.site_monthly_summary(results_frame(spark, tables_dir))


def seasonal_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, values and sites per analyte, water type and season."""
    return summaries.seasonal_sample_counts(results_frame(spark, tables_dir))


def monthly_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly medians (rank error far inside one percent)."""
    return summaries.monthly_median_approx(results_frame(spark, tables_dir))


def monthly_distinct_sites_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sites per analyte, water type and month (HyperLogLog++)."""
    return summaries.monthly_distinct_sites_approx(results_frame(spark, tables_dir))


def seasonal_test_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summer-versus-winter test per county; results of unknown sites form the null county."""
    enriched = enriched_frame(spark, tables_dir)
    return summaries.seasonal_test(enriched, keys=(*summaries.SEASONAL_GROUP, "county_fips5"))


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts, mean and median per analyte and water type."""
    return summaries.annual_summary(results_frame(spark, tables_dir))


def site_exceedance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples above the analyte's threshold per site, to screen sites against a limit."""
    return summaries.site_exceedance_counts(results_frame(spark, tables_dir), EXCEEDANCE_THRESHOLDS)


def site_trend_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of each site's monthly medians over the years, free of seasonal effects."""
    return trends.site_trend_test(results_frame(spark, tables_dir))


def monthly_summary_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures as they stood after each month of pulls."""
    return trends.monthly_summary_vintages(
        cleaning.build_results(raw_results(spark, tables_dir), keep=("retrieved_at",))
    )


def monthly_censored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and median with non-detects as some value below their reporting limit."""
    return censored.monthly_censored_summary(results_frame(spark, tables_dir))


def dashboard_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mergeable monthly summaries per county and derive yearly, county and total figures from them alone."""
    monthly = rollups.monthly_rollup(enriched_frame(spark, tables_dir))
    stored = publish_parquet(monthly, dataset_path(spark, tables_dir, "tables", "monthly_rollup"))
    return rollups.dashboard_rollups(stored)
