"""Structured Streaming versions of the build: results ingest, monthly counts, orphans, site master.

Inputs are streams of raw export rows, typically a file source over a landing
folder that receives each pull's files (:func:`landing_stream`). No watermark
is set: a sample may be years older than its pull, and no row is ever dropped
as late. Progress and state live in the query's checkpoint location, so a
stopped and restarted query neither loses nor repeats rows.

Each stateful job keeps its running aggregate in the state store and, per
micro-batch, writes the changed keys to a log of changes
(:mod:`limnos.streaming.snapshots`); the ``*_from_snapshot`` readers turn its
current rows into the same columns as the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from limnos.operators import cleaning, sites
from limnos.operators.summaries import CELL, dated
from limnos.sources.raw import read_raw_sites
from limnos.sources.tables import _fs
from limnos.streaming.snapshots import FILES_PER_CORE, read_snapshot, upsert_batch

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CELL_SITE_KEYS = (*CELL, "site_id")

# Size of the files that one micro-batch reads.
BATCH_BYTES = 512 * 1024**2


def landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None, bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Raw export rows as a stream of the Parquet files landing under ``folder`` (any depth).

    ``bytes_per_trigger`` bounds a micro-batch, so a large backlog (a restart
    after a long stop) is worked off in several batches of bounded size, and
    thousands of small files in a few. ``files_per_trigger`` bounds the number of
    files instead. The folder is created when it does not exist yet.
    """
    fs, path = _fs(spark, folder)
    fs.mkdirs(path)
    bound = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option(*bound)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _start_with_few_states(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a new query with at most as many partitions of state as its batches have tasks.

    Every batch opens and commits each partition of the state, which for one small row a site takes longer than
    the rows themselves. A restarted query keeps the number that its checkpoint records.
    """
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), FILES_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def _upsert_into(snapshot_path: str, keys: tuple[str, ...]):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, snapshot_path, keys)

    return upsert


# Results ingest ---------------------------------------------------------------


def start_results_ingest(raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving raw result rows into the results table (append, exactly once).

    The cleaning is row-wise, so each micro-batch is appended as it arrives;
    the file sink's commit log makes the output exactly-once across restarts.
    """
    results = cleaning.build_results(raw_stream)
    writer = results.writeStream.format("parquet").outputMode("append").option("path", table_path)
    return _start(writer, checkpoint, available_now)


def read_results_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested results table: only files recorded in the sink's commit log."""
    return spark.read.parquet(table_path)


# Monthly counts -----------------------------------------------------------------


def cell_site_counts(raw: DataFrame) -> DataFrame:
    """Per (cell, site): rows, rows with a value and non-detects; batch or streaming input.

    This is the state an exact distinct-site count needs: one row per site
    and cell, bounded by the sites and months, not by the rows.
    """
    return dated(cleaning.build_results(raw)).groupBy(*CELL_SITE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value_std").alias("values"),
        F.sum(F.col("is_nondetect").cast("long")).alias("nondetects"),
    )


def start_monthly_counts(raw_stream: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-(cell, site) running counts in the state store and upsert them into a snapshot."""
    writer = cell_site_counts(raw_stream).writeStream.outputMode("update").foreachBatch(
        _upsert_into(snapshot_path, CELL_SITE_KEYS)
    )
    return _start(writer, checkpoint, available_now)


def monthly_counts_from_snapshot(spark: SparkSession, snapshot_path: str, raw_schema: StructType) -> DataFrame:
    """Current monthly counts (n, n_sites, nd_frac per cell) from the running snapshot."""
    empty = cell_site_counts(spark.createDataFrame([], raw_schema))
    snap = read_snapshot(spark, snapshot_path, empty, CELL_SITE_KEYS)
    return snap.groupBy(*CELL).agg(
        F.sum("values").cast("int").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_sites"),
        (F.sum("nondetects") / F.sum("rows")).cast("double").alias("nd_frac"),
    )


# Orphan results ---------------------------------------------------------------


def site_result_state(raw_results: DataFrame, raw_sites: DataFrame) -> DataFrame:
    """Per site id: cleaned result rows so far and whether a site record has arrived."""
    results = cleaning.build_results(raw_results).select(
        "site_id", F.lit(1).cast("long").alias("r"), F.lit(False).alias("s")
    )
    site_rows = read_raw_sites(raw_sites).filter(F.col("site_id").isNotNull()).select(
        "site_id", F.lit(0).cast("long").alias("r"), F.lit(True).alias("s")
    )
    return results.unionByName(site_rows).groupBy("site_id").agg(F.sum("r").alias("n"), F.max("s").alias("known"))


def start_orphan_counts(
    raw_results_stream: DataFrame, raw_sites_stream: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Track per site id its result rows and whether a site record has arrived, from both streams."""
    state = site_result_state(raw_results_stream, raw_sites_stream)
    writer = state.writeStream.outputMode("update").foreachBatch(_upsert_into(snapshot_path, ("site_id",)))
    return _start_with_few_states(state.sparkSession, lambda: _start(writer, checkpoint, available_now))


def orphan_counts_from_snapshot(spark: SparkSession, snapshot_path: str, results_schema: StructType, sites_schema: StructType) -> DataFrame:
    """Site ids with results but no site record so far, with their result counts."""
    empty = site_result_state(spark.createDataFrame([], results_schema), spark.createDataFrame([], sites_schema))
    snap = read_snapshot(spark, snapshot_path, empty, ("site_id",))
    return snap.filter(~F.col("known") & (F.col("n") > 0)).select("site_id", F.col("n").cast("long"))


# Site master --------------------------------------------------------------------


def first_site_state(raw_sites: DataFrame) -> DataFrame:
    """Per site id the first record by (analyte, source file, line); batch or streaming input."""
    read = read_raw_sites(raw_sites).filter(F.col("site_id").isNotNull())
    payload = tuple(c for c in read.columns if c != "site_id")
    return read.groupBy("site_id").agg(F.min(sites.keep_order_struct(read, payload)).alias("first"))


def start_site_master(raw_sites_stream: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first record per site id as files stream in; a record that sorts earlier replaces it."""
    writer = first_site_state(raw_sites_stream).writeStream.outputMode("update").foreachBatch(
        _upsert_into(snapshot_path, ("site_id",))
    )
    return _start(writer, checkpoint, available_now)


def site_master_from_snapshot(spark: SparkSession, snapshot_path: str, sites_schema: StructType) -> DataFrame:
    """The site master (eight columns) from the running first-record snapshot."""
    empty = first_site_state(spark.createDataFrame([], sites_schema))
    snap = read_snapshot(spark, snapshot_path, empty, ("site_id",))
    return sites.site_master_columns(snap.select("site_id", "first.*"))
