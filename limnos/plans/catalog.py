"""Where the input tables are and where a dataset's written tables go.

Input tables are Parquet datasets named ``<table>.parquet`` inside a tables
folder given by the caller. Written tables of one input folder go to their
own folder under the session's output root, so jobs over different inputs
never mix.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from limnos.session import output_root

RAW_RESULTS = "wq_results_raw"
RAW_SITES = "wq_sites_raw"
STAGED_LINES = "staged_lines"
EXPORT_LINES = "export_lines"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, RAW_RESULTS)


def raw_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, RAW_SITES)


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, STAGED_LINES)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, EXPORT_LINES)


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder of one input folder: ``<output root>/datasets/<name>-<hash>``."""
    norm = tables_dir.rstrip("/")
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{output_root(spark).rstrip('/')}/datasets/{posixpath.basename(norm) or 'root'}-{tag}"


def dataset_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return "/".join([dataset_root(spark, tables_dir), *parts])
