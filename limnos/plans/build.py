"""Build jobs: raw exports to the cleaned results table and the site master."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import changes, cleaning, quality, site_versions, sites, stations
from limnos.plans.catalog import dataset_path, raw_results, raw_sites
from limnos.sources import raw as raw_src
from limnos.sources.tables import complete_versions, latest_version_path, publish_parquet
from limnos.sources.text import scan_portal_csv


def read_raw_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result rows with short names and missing tokens as nulls."""
    return raw_src.read_raw_results(raw_results(spark, tables_dir))


def read_raw_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw site rows with short names and missing tokens as nulls."""
    return raw_src.read_raw_sites(raw_sites(spark, tables_dir))


def read_portal_results(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Raw result rows of headed portal CSV files, given as paths by analyte, whatever their column order."""
    scans = [scan_portal_csv(spark, list(paths), analyte, raw_src.RESULT_REQUIRED) for analyte, paths in files.items()]
    return reduce(DataFrame.unionByName, map(raw_src.read_raw_results, scans))


def read_portal_sites(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Raw site rows of headed portal CSV files, given as paths by analyte, whatever their column order."""
    scans = [scan_portal_csv(spark, list(paths), analyte, raw_src.SITE_REQUIRED) for analyte, paths in files.items()]
    return raw_src.read_raw_sites(*scans)


def tidy_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, flagged and classified result rows that have both ids."""
    return cleaning.tidy_results(raw_results(spark, tables_dir))


def results_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardized results table as a lazy DataFrame (not written)."""
    return cleaning.build_results(raw_results(spark, tables_dir))


def sites_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site master as a lazy DataFrame (not written)."""
    return sites.build_sites(raw_src.read_raw_sites(raw_sites(spark, tables_dir)))


def build_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the results table (16 columns) as the new current version and return it."""
    return publish_parquet(results_frame(spark, tables_dir), dataset_path(spark, tables_dir, "tables", "results"))


def build_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the site master as the new current version and return it."""
    return publish_parquet(sites_frame(spark, tables_dir), dataset_path(spark, tables_dir, "tables", "sites"))


def merge_results_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the raw pulls into the latest-version results table keyed by result id.

    The merge state is the latest raw row per result id. The incoming rows are
    combined with the current state by the same latest-wins rule and the new
    state is published as a new version, so merging the same pulls again, or
    re-running, leaves the rows unchanged.
    """
    incoming = raw_results(spark, tables_dir)
    state_path = dataset_path(spark, tables_dir, "tables", "results_latest_raw")
    current = latest_version_path(spark, state_path) if complete_versions(spark, state_path) else None
    combined = incoming if current is None else incoming.unionByName(spark.read.parquet(current))
    state = publish_parquet(cleaning.latest_result_versions(combined), state_path)
    merged = cleaning.merge_results_latest(state)
    return publish_parquet(merged, dataset_path(spark, tables_dir, "tables", "results_latest"))


def dropped_results_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result rows per analyte and the first rule that drops them (or kept)."""
    return quality.dropped_results_audit(raw_results(spark, tables_dir))


def water_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed result rows and sites per analyte and water type, unknown included."""
    return quality.water_type_counts(tidy_results(spark, tables_dir))


def unit_standardization_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valued rows and standardized rows per analyte and normalized unit."""
    return quality.unit_standardization_audit(results_frame(spark, tables_dir))


def alternate_basis_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped as NO3/PO4-basis duplicates and whether an N/P twin remains."""
    tidy = tidy_results(spark, tables_dir)
    return quality.alternate_basis_rows(tidy, cleaning.standardize(tidy))


def site_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites delivered more than once, their distinct versions and the kept record."""
    return sites.site_duplicates(raw_src.read_raw_sites(raw_sites(spark, tables_dir)))


def sites_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master sites whose latitude or longitude is missing or unparsable."""
    return sites.sites_missing_coordinates(sites_frame(spark, tables_dir))


def site_history_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all site records as a lazy DataFrame (not written)."""
    return site_versions.site_history(raw_src.read_raw_sites(raw_sites(spark, tables_dir), keep=("retrieved_at",)))


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each site's record, with its period, as the new current site history."""
    return publish_parquet(site_history_frame(spark, tables_dir), dataset_path(spark, tables_dir, "tables", "site_history"))


def station_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The physical station of each site id, by position."""
    return stations.station_crosswalk(sites_frame(spark, tables_dir))


def results_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every insert, update and delete that the pulls cause in the merged results table."""
    return changes.results_change_feed(raw_results(spark, tables_dir))
