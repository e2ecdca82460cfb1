"""Session helpers: a configured SparkSession and the shared folders jobs write to.

Jobs read their locations from the session so that, on a cluster, everything
lands in shared storage:

* ``spark.checkpoint.dir`` - reliable checkpoints and streaming state;
* ``spark.limnos.output.dir`` - written tables and exports; when unset, a
  ``limnos`` folder inside ``spark.sql.warehouse.dir``.

A checkpoint folder is only chosen here when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.limnos.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "limnos", **conf) -> SparkSession:
    """A SparkSession with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``limnos.output.dir``, else ``<warehouse>/limnos``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "limnos")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; chosen under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = _join(output_root(spark), "_checkpoints")
        sc.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder under the output root for one run of ``kind``."""
    return _join(output_root(spark), kind, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the session's checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the inputs) and, unlike ``Dataset.checkpoint``, computes the
    plan only once. Each call writes a new folder of its own.
    """
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), "limnos-frames", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
