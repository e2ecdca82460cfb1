"""Versioned tables: replace a table whole without ever deleting files.

A table lives in a folder of version folders ``v=<time>-<id>``. Publishing
writes a new version next to the old ones; readers take the newest version
that carries the committer's ``_SUCCESS`` marker. Replacement is therefore
atomic for readers (a job that stops midway leaves the previous version
current), re-running a job simply publishes again, and no earlier file is
removed. Retention of old versions is left to the storage's lifecycle rules.

Folders are listed through the Hadoop FileSystem API of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Committed version folder names of a table, oldest first."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = complete_versions(spark, table_path)
    return f"{table_path.rstrip('/')}/{versions[-1]}" if versions else None


def publish_parquet(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the table's new current version and return it read back."""
    target = f"{table_path.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def read_parquet_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a table written by :func:`publish_parquet`."""
    current = latest_version_path(spark, table_path)
    if current is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(current)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker that makes a version folder current."""
    fs, p = _fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)
    fs.create(marker, False).close()


def new_version_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/{new_version_name()}"
