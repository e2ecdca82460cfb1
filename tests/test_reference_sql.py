"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from limnos.operators import cleaning, loading, quality, repair, reporting, sites, summaries
from limnos.plans import build, exports, quality as quality_jobs, reporting as reporting_jobs, staging, stats
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import tables

CASES = {
    "read_raw_results": (build.read_raw_results, cleaning.READ_RAW_RESULTS_SQL),
    "read_raw_sites": (build.read_raw_sites, sites.READ_RAW_SITES_SQL),
    "tidy_results": (build.tidy_results, cleaning.TIDY_RESULTS_SQL),
    "build_results": (build.build_results, cleaning.BUILD_RESULTS_SQL),
    "build_sites": (build.build_sites, sites.BUILD_SITES_SQL),
    "merge_results_latest": (build.merge_results_latest, cleaning.MERGE_RESULTS_LATEST_SQL),
    "dropped_results_audit": (build.dropped_results_audit, quality.DROPPED_RESULTS_AUDIT_SQL),
    "water_type_counts": (build.water_type_counts, quality.WATER_TYPE_COUNTS_SQL),
    "unit_standardization_audit": (build.unit_standardization_audit, quality.UNIT_STANDARDIZATION_AUDIT_SQL),
    "alternate_basis_rows": (build.alternate_basis_rows, quality.ALTERNATE_BASIS_ROWS_SQL),
    "site_duplicates": (build.site_duplicates, sites.SITE_DUPLICATES_SQL),
    "sites_missing_coordinates": (build.sites_missing_coordinates, sites.SITES_MISSING_COORDINATES_SQL),
    "monthly_counts": (stats.monthly_counts, summaries.MONTHLY_COUNTS_SQL),
    "monthly_point_estimates": (stats.monthly_point_estimates, summaries.MONTHLY_POINT_ESTIMATES_SQL),
    "seasonal_effect": (stats.seasonal_effect, summaries.SEASONAL_EFFECT_SQL),
    "site_monthly_summary": (stats.site_monthly_summary, summaries.SITE_MONTHLY_SUMMARY_SQL),
    "seasonal_sample_counts": (stats.seasonal_sample_counts, summaries.SEASONAL_SAMPLE_COUNTS_SQL),
    "annual_summary": (stats.annual_summary, summaries.ANNUAL_SUMMARY_SQL),
    "site_exceedance_counts": (stats.site_exceedance_counts, summaries.SITE_EXCEEDANCE_COUNTS_SQL),
    "qa_orphan_sites": (quality_jobs.qa_orphan_sites, quality.QA_ORPHAN_SITES_SQL),
    "qa_duplicate_result_ids": (quality_jobs.qa_duplicate_result_ids, quality.QA_DUPLICATE_RESULT_IDS_SQL),
    "qa_date_coverage": (quality_jobs.qa_date_coverage, quality.QA_DATE_COVERAGE_SQL),
    "qa_unit_counts": (quality_jobs.qa_unit_counts, quality.QA_UNIT_COUNTS_SQL),
    "qa_nondetect_rate": (quality_jobs.qa_nondetect_rate, quality.QA_NONDETECT_RATE_SQL),
    "qa_nondetect_counts": (quality_jobs.qa_nondetect_counts, quality.QA_NONDETECT_COUNTS_SQL),
    "orphan_results": (quality_jobs.orphan_results, quality.ORPHAN_RESULTS_SQL),
    "nondetect_value_overrides": (quality_jobs.nondetect_value_overrides, quality.NONDETECT_VALUE_OVERRIDES_SQL),
    "unparsed_measure_values": (quality_jobs.unparsed_measure_values, quality.UNPARSED_MEASURE_VALUES_SQL),
    "unparsed_sample_dates": (quality_jobs.unparsed_sample_dates, quality.UNPARSED_SAMPLE_DATES_SQL),
    "result_revisions": (quality_jobs.result_revisions, quality.RESULT_REVISIONS_SQL),
    "exact_duplicate_rows": (quality_jobs.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    "site_date_coverage": (quality_jobs.site_date_coverage, quality.SITE_DATE_COVERAGE_SQL),
    "chemical_date_coverage": (quality_jobs.chemical_date_coverage, quality.CHEMICAL_DATE_COVERAGE_SQL),
    "retrieval_lag_summary": (quality_jobs.retrieval_lag_summary, quality.RETRIEVAL_LAG_SUMMARY_SQL),
    "results_enriched": (reporting_jobs.results_enriched, reporting.RESULTS_ENRICHED_SQL),
    "county_monthly_summary": (reporting_jobs.county_monthly_summary, reporting.COUNTY_MONTHLY_SUMMARY_SQL),
    "huc8_monthly_summary": (reporting_jobs.huc8_monthly_summary, reporting.HUC8_MONTHLY_SUMMARY_SQL),
    "results_by_provider": (reporting_jobs.results_by_provider, reporting.RESULTS_BY_PROVIDER_SQL),
    "split_staged_lines": (staging.split_staged_lines, loading.SPLIT_STAGED_LINES_SQL),
    "load_staged_sites": (staging.load_staged_sites, loading.LOAD_STAGED_SITES_SQL),
    "load_staged_results": (staging.load_staged_results, loading.LOAD_STAGED_RESULTS_SQL),
    "load_staged_agg_month": (staging.load_staged_agg_month, loading.LOAD_STAGED_AGG_MONTH_SQL),
    "load_staged_test_results": (staging.load_staged_test_results, loading.LOAD_STAGED_TEST_RESULTS_SQL),
    "load_row_counts": (staging.load_row_counts, loading.LOAD_ROW_COUNTS_SQL),
    "staged_duplicate_keys": (staging.staged_duplicate_keys, loading.STAGED_DUPLICATE_KEYS_SQL),
    "staged_rejected_rows": (staging.staged_rejected_rows, loading.STAGED_REJECTED_ROWS_SQL),
    "split_export_lines": (exports.split_export_lines, repair.SPLIT_EXPORT_LINES_SQL),
    "repair_export_rejects": (exports.repair_export_rejects, repair.REPAIR_EXPORT_REJECTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    tables_dir = tables(folder)
    got = job(spark, tables_dir)
    columns = got.columns
    want = duckdb_result(sql, tables_dir)
    assert list(want.columns)[: len(columns)] == columns or set(columns) <= set(want.columns)
    assert_same_rows(got.toPandas(), want, columns)
