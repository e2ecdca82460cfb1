"""Data-quality jobs over the raw rows, the results table and the site master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import quality, suspects
from limnos.plans.build import read_raw_results, results_frame, sites_frame
from limnos.plans.catalog import raw_results


def qa_orphan_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 unknown sites with the most results."""
    return quality.qa_orphan_sites(results_frame(spark, tables_dir), sites_frame(spark, tables_dir))


def qa_duplicate_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result ids occurring more than once in the results table."""
    return quality.qa_duplicate_result_ids(results_frame(spark, tables_dir))


def qa_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest sample date and the number of results."""
    return quality.qa_date_coverage(results_frame(spark, tables_dir))


def qa_unit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per analyte and standard unit."""
    return quality.qa_unit_counts(results_frame(spark, tables_dir))


def qa_nondetect_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-detect share and result count per analyte and water type."""
    return quality.qa_nondetect_rate(results_frame(spark, tables_dir))


def qa_nondetect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected and non-detected results per analyte."""
    return quality.qa_nondetect_counts(results_frame(spark, tables_dir))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All results whose site id is missing from the site master."""
    return quality.orphan_results(results_frame(spark, tables_dir), sites_frame(spark, tables_dir))


def nondetect_value_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-detects whose reported value was replaced by half the reporting limit."""
    return quality.nondetect_value_overrides(results_frame(spark, tables_dir))


def unparsed_measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present measurement texts that are not numbers, with counts."""
    return quality.unparsed_measure_values(read_raw_results(spark, tables_dir))


def unparsed_sample_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present sample-date texts that are not dates, with counts."""
    return quality.unparsed_sample_dates(read_raw_results(spark, tables_dir))


def result_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results delivered again with changed content."""
    return quality.result_revisions(raw_results(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result rows delivered more than once, identical in every column."""
    return quality.exact_duplicate_rows(raw_results(spark, tables_dir))


def site_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sample date and result counts per site."""
    return quality.site_date_coverage(results_frame(spark, tables_dir))


def chemical_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest sample date and result count per analyte."""
    return quality.chemical_date_coverage(results_frame(spark, tables_dir))


def retrieval_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sampling-to-retrieval delay per analyte and pull month."""
    return quality.retrieval_lag_summary(raw_results(spark, tables_dir))


def suspect_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results far from what their site usually shows."""
    return suspects.suspect_values(results_frame(spark, tables_dir))
