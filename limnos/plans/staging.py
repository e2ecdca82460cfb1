"""Typed-load jobs over staged tab-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import loading
from limnos.plans.catalog import dataset_path, staged_lines
from limnos.sources.tables import publish_parquet


def split_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every staged line after each file's header line."""
    return loading.split_staged_lines(staged_lines(spark, tables_dir))


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    split = split_staged_lines(spark, tables_dir)
    typed = loading.load_table(split, loading.LAYOUTS[name])
    return publish_parquet(typed, dataset_path(spark, tables_dir, "typed", name))


def load_staged_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sites per staging run; a repeated site id rejects the run's table."""
    return _load(spark, tables_dir, "sites")


def load_staged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed results per staging run; a repeated result id rejects the run's table."""
    return _load(spark, tables_dir, "results")


def load_staged_agg_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed monthly summaries per staging run, keyed by analyte, water type, month and metric."""
    return _load(spark, tables_dir, "agg_month")


def load_staged_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed test results per staging run, keyed by analyte, water type and test name."""
    return _load(spark, tables_dir, "test_results")


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four typed tables per staging run (0 when rejected or absent)."""
    return loading.load_row_counts(staged_lines(spark, tables_dir))


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys that reject a staging run's table."""
    return loading.all_duplicate_keys(split_staged_lines(spark, tables_dir))


def staged_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines the typed load drops, with the first reason; written as a quarantine table."""
    rejected = loading.rejected_rows(split_staged_lines(spark, tables_dir))
    return publish_parquet(rejected, dataset_path(spark, tables_dir, "quarantine", "staged_rejected_rows"))
