"""Export-repair jobs over headerless export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnos.operators import repair
from limnos.plans.catalog import dataset_path, export_lines
from limnos.session import checkpointed
from limnos.sources.tables import mark_complete, new_version_path
from limnos.sources.text import write_delimited


def split_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-aware fields of every export line with its file's delimiter."""
    return repair.split_export_lines(export_lines(spark, tables_dir))


def repair_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files that cannot be repaired, with their first bad line."""
    return repair.repair_export_rejects(export_lines(spark, tables_dir))


def repair_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair all export files, write them as headed comma-separated text and return the repaired rows.

    Each layout becomes one headed table in a new version folder, beside ``rejected``, the report of
    the files left out.
    """
    lines = export_lines(spark, tables_dir)
    repaired = checkpointed(repair.repair_exports(lines))
    folder = new_version_path(dataset_path(spark, tables_dir, "repaired"))
    for layout in repair.EXPORT_HEADERS:
        write_delimited(repair.apply_headers(repaired, layout), f"{folder}/{layout}", ",")
    repair.repair_export_rejects(lines).write.parquet(f"{folder}/rejected")
    mark_complete(spark, folder)
    return repaired
