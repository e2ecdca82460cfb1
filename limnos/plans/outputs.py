"""Whole-build jobs: output tables as text, the typed refresh and the dashboard export.

``build_outputs`` writes the four output tables (sites, results, agg_month,
test_results) as headed tab-separated text; ``refresh_all`` loads those
files as typed tables with primary-key checks, publishes the reporting views
and runs the quality reports; ``export_reporting_csv`` writes the views and
the test table as headed comma-separated files.

Every run writes a new version folder and marks it complete only after all
of its tables are written, so a run that stops midway never becomes current
and a re-run simply publishes again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.operators import loading, quality, reporting, summaries
from limnos.operators.cleaning import RESULT_COLUMNS
from limnos.operators.reporting import ENRICHED_COLUMNS, MONTHLY_SUMMARY_COLUMNS
from limnos.operators.sites import SITE_COLUMNS
from limnos.operators.summaries import AGG_MONTH_COLUMNS, TEST_COLUMNS
from limnos.plans.build import results_frame, sites_frame
from limnos.plans.catalog import dataset_path
from limnos.sources.tables import latest_version_path, mark_complete, new_version_path, publish_parquet, read_parquet_table
from limnos.sources.text import read_delimited, write_delimited
from limnos.session import checkpointed

TAB = "\t"
OUTPUT_COLUMNS = {
    "sites": SITE_COLUMNS,
    "results": RESULT_COLUMNS,
    "agg_month": AGG_MONTH_COLUMNS,
    "test_results": TEST_COLUMNS,
}
TYPED_KEYS = {name: layout.key for name, layout in loading.LAYOUTS.items()}
REPORTING_VIEWS = {"results_enriched": "results_enriched", "monthly_summary": "monthly_summary"}


def output_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four output tables; the results table is written once and shared by the statistics."""
    results = checkpointed(results_frame(spark, tables_dir))
    return {
        "sites": sites_frame(spark, tables_dir),
        "results": results,
        "agg_month": summaries.agg_month(results),
        "test_results": summaries.seasonal_test(results),
    }


def write_tables(spark: SparkSession, frames: dict[str, DataFrame], columns: dict, sep: str, folder: str) -> dict[str, int]:
    """Write tables as headed text into a new version folder; the number of rows written of each."""
    written = {name: write_delimited(frames[name].select(*cols), f"{folder}/{name}", sep) for name, cols in columns.items()}
    mark_complete(spark, folder)
    return written


def write_output_tables(spark: SparkSession, tables_dir: str, frames: dict[str, DataFrame] | None = None) -> tuple[str, dict[str, int]]:
    """Write the four output tables as headed TSV; the new version folder and the rows of each table."""
    folder = new_version_path(dataset_path(spark, tables_dir, "outputs"))
    return folder, write_tables(spark, frames or output_frames(spark, tables_dir), OUTPUT_COLUMNS, TAB, folder)


def build_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole build and write the four output tables; one row per table with its row count."""
    _, written = write_output_tables(spark, tables_dir)
    return spark.createDataFrame(list(written.items()), "tbl string, n long")


def write_outputs_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four output tables as export-compatible TSV; per table its rows and location."""
    folder, written = write_output_tables(spark, tables_dir)
    return spark.createDataFrame([(name, n, f"{folder}/{name}") for name, n in written.items()], "tbl string, n long, path string")


def _as_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    text = read_delimited(spark, f"{folder}/{name}", TAB, list(OUTPUT_COLUMNS[name]))
    return text.select(
        F.lit("refresh").alias("run_id"),
        F.lit(name).alias("table_name"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.array(*[F.col(c) for c in OUTPUT_COLUMNS[name]]).alias("fields"),
    )


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild outputs, load them as typed tables with key checks, publish views, run quality reports.

    A table whose primary key repeats is rejected whole (it is published
    empty) and its repeated keys are written as a report; the other tables
    still load. Returns one row per typed table with its loaded row count.
    """
    folder, _ = write_output_tables(spark, tables_dir)
    refresh = new_version_path(dataset_path(spark, tables_dir, "refresh"))
    typed: dict[str, DataFrame] = {}
    rejected = []
    for name, layout in loading.LAYOUTS.items():
        rows = checkpointed(loading.candidate_rows(_as_staged(spark, folder, name), layout))
        typed[name] = publish_parquet(loading.load_rows(rows, layout).drop("run_id"), f"{refresh}/tables/{name}")
        rejected.append(loading.duplicate_keys(rows, layout))
    keys = rejected[0]
    for r in rejected[1:]:
        keys = keys.unionByName(r)
    publish_parquet(keys.drop("run_id"), f"{refresh}/reports/repeated_keys")

    enriched = reporting.results_enriched(typed["results"], typed["sites"])
    enriched.createOrReplaceTempView(REPORTING_VIEWS["results_enriched"])
    reporting.monthly_summary_view(typed["agg_month"]).createOrReplaceTempView(REPORTING_VIEWS["monthly_summary"])

    results, sites = typed["results"], typed["sites"]
    reports = {
        "qa_orphan_sites": quality.qa_orphan_sites(results, sites),
        "qa_duplicate_result_ids": quality.qa_duplicate_result_ids(results),
        "qa_date_coverage": quality.qa_date_coverage(results),
        "qa_unit_counts": quality.qa_unit_counts(results),
        "qa_nondetect_rate": quality.qa_nondetect_rate(results),
        "qa_nondetect_counts": quality.qa_nondetect_counts(results),
    }
    for name, df in reports.items():
        publish_parquet(df, f"{refresh}/reports/{name}")
    mark_complete(spark, refresh)

    parts = [typed[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("tbl"), "n") for n in loading.LAYOUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXPORT_COLUMNS = {
    "results_enriched": ENRICHED_COLUMNS,
    "monthly_summary": MONTHLY_SUMMARY_COLUMNS,
    "test_results": TEST_COLUMNS,
}


def export_reporting_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reporting views and the test table as headed CSV; one row per file with its data rows."""
    results = checkpointed(results_frame(spark, tables_dir))
    frames = {
        "results_enriched": reporting.results_enriched(results, sites_frame(spark, tables_dir)),
        "monthly_summary": reporting.monthly_summary_view(summaries.agg_month(results)),
        "test_results": summaries.seasonal_test(results),
    }
    folder = new_version_path(dataset_path(spark, tables_dir, "exports"))
    written = write_tables(spark, frames, EXPORT_COLUMNS, ",", folder)
    return spark.createDataFrame(list(written.items()), "export string, n_rows long")


# Types of the output columns that are not text.
COLUMN_TYPES = {
    "double": ("lat", "lon", "value_raw", "rl_raw", "value_for_stats", "value_std", "nd_frac", "mean_value",
               "median_value", "ci_low", "ci_high", "effect", "p_value"),
    "int": ("n", "n_sites", "n_a", "n_b"),
    "date": ("sample_date", "month_start"),
    "boolean": ("is_nondetect",),
}
TYPE_OF = {column: kind for kind, columns in COLUMN_TYPES.items() for column in columns}


def current_version(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Folder of the last completely written ``outputs``, ``exports`` or ``refresh`` of an input folder."""
    folder = latest_version_path(spark, dataset_path(spark, tables_dir, kind))
    if folder is None:
        raise FileNotFoundError(f"no complete version of {kind} for {tables_dir}")
    return folder


def _read_typed(spark: SparkSession, folder: str, sep: str, tables: dict) -> dict[str, DataFrame]:
    return {
        name: read_delimited(spark, f"{folder}/{name}", sep, list(columns)).select(
            *[F.col(c).cast(TYPE_OF.get(c, "string")).alias(c) for c in columns]
        )
        for name, columns in tables.items()
    }


def current_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four output tables as last published, typed."""
    return _read_typed(spark, current_version(spark, tables_dir, "outputs"), TAB, OUTPUT_COLUMNS)


def current_exports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The reporting exports as last published, typed."""
    return _read_typed(spark, current_version(spark, tables_dir, "exports"), ",", EXPORT_COLUMNS)


def current_typed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The key-checked tables of the last complete refresh."""
    folder = current_version(spark, tables_dir, "refresh")
    return {name: read_parquet_table(spark, f"{folder}/tables/{name}") for name in loading.LAYOUTS}


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: position, type, rows and nulls, counted in one pass."""
    described = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col(field.name).isNull(), 1)).alias("n_null"),
        )
        for position, field in enumerate(table.schema.fields, 1)
    ]
    return table.agg(F.array(*described).alias("_columns")).select(
        F.lit(name).alias("tbl"), F.inline("_columns")
    )


def published_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the output tables, then read the current version back and describe its columns."""
    write_output_tables(spark, tables_dir)
    profiles = [describe_columns(name, table) for name, table in current_outputs(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, profiles)
