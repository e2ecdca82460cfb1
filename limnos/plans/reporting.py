"""Reporting jobs: the enriched results view, the monthly summary view and area summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import cleaning, reporting, site_versions, summaries
from limnos.plans.build import results_frame, site_history_frame, sites_frame
from limnos.plans.catalog import raw_results
from limnos.session import checkpointed

RESULTS_ENRICHED_VIEW = "results_enriched"
MONTHLY_SUMMARY_VIEW = "monthly_summary"


def enriched_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.results_enriched(results_frame(spark, tables_dir), sites_frame(spark, tables_dir))


def results_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result with its site's attributes, published as the view ``results_enriched``."""
    df = enriched_frame(spark, tables_dir)
    df.createOrReplaceTempView(RESULTS_ENRICHED_VIEW)
    return df


def monthly_summary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary with metric next to the cell keys, published as ``monthly_summary``."""
    df = reporting.monthly_summary_view(summaries.agg_month(results_frame(spark, tables_dir)))
    df.createOrReplaceTempView(MONTHLY_SUMMARY_VIEW)
    return df


def county_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts, mean and median per county, analyte and water type."""
    return reporting.county_monthly_summary(enriched_frame(spark, tables_dir))


def huc8_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts, mean and median per watershed, analyte and water type."""
    return reporting.huc8_monthly_summary(enriched_frame(spark, tables_dir))


def results_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and site counts per data provider and analyte."""
    return reporting.results_by_provider(enriched_frame(spark, tables_dir))


def results_with_site_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result with the site record that was valid when the result was retrieved."""
    results = checkpointed(cleaning.build_results(raw_results(spark, tables_dir), keep=("retrieved_at",)))
    return site_versions.results_with_site_as_of(results, checkpointed(site_history_frame(spark, tables_dir)))
