"""Take new pulls into published tables, renewing only the months that they touch.

Two tables are published in a folder: the merged results, one row per result id, and the monthly
summary. Both are logs of changes (:mod:`limnos.streaming.snapshots`), so what a pull doesn't touch
stays as it is on disk. The results are laid out by month, so renewing a month reads that month.

The monthly summary is written first and the results last. If a run stops in between, the next
one finds the same differences, as the published results still lack the pull, and writes the same
months again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.parsing import month_start
from limnos.operators import summaries
from limnos.operators.changes import pulled_versions
from limnos.operators.cleaning import RESULT_COLUMNS
from limnos.plans.catalog import raw_results
from limnos.session import checkpointed, new_run_dir
from limnos.streaming.snapshots import next_batch_id, read_snapshot, upsert_batch

RESULT_KEY = ("month_start", "result_id")
MONTHLY_KEY = (*summaries.CELL, "metric")
MONTHLY_SCHEMA = (
    "chemical string, water_type string, month_start date, n int, n_sites int, nd_frac double, mean_value double, "
    "median_value double, ci_low double, ci_high double, metric string, removed boolean"
)
RESULTS_SCHEMA = (
    "month_start date, result_id string, retrieved_at timestamp, content struct<site_id: string, sample_date: date, "
    "chemical: string, unit_raw: string, value_raw: double, rl_raw: double, detect_condition: string, "
    "activity_media: string, activity_media_sub: string, location_type: string, is_nondetect: boolean, "
    "value_for_stats: double, water_type: string, value_std: double, std_unit: string>, removed boolean"
)


def _published(spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]) -> DataFrame:
    """Current rows of a published table; ``removed`` marks those that are no longer in it."""
    rows = read_snapshot(spark, path, spark.createDataFrame([], schema), keys)
    return rows.withColumn("month_start", F.col("month_start").cast("date")).filter(~F.col("removed"))


def published_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The published monthly summary."""
    return _published(spark, f"{folder}/monthly", MONTHLY_SCHEMA, MONTHLY_KEY).drop("removed")


def _published_contents(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, f"{folder}/results", RESULTS_SCHEMA, RESULT_KEY)


def published_results(spark: SparkSession, folder: str) -> DataFrame:
    """The published results, one row per result id, with the time of retrieval."""
    return _published_contents(spark, folder).select("result_id", "content.*", "retrieved_at")


def take_pull(spark: SparkSession, pull: DataFrame, folder: str) -> list:
    """Upsert the raw rows of ``pull`` into the tables published in ``folder``; the months that it touches.

    ``pull`` must be newer than all pulls taken before, or the last one again. A month is touched if a result
    dated in it is added, removed or changed; a later time of retrieval alone is no change.
    """
    new = checkpointed(
        pulled_versions(pull).select("result_id", "retrieved_at", "content", month_start("content.sample_date").alias("month"))
    )
    results = _published_contents(spark, folder)
    old = results.join(new.select("result_id"), "result_id", "left_semi").select(
        "result_id", F.col("month_start").alias("old_month"), F.col("content").alias("old_content"), F.col("retrieved_at").alias("old_time")
    )
    merged = checkpointed(new.join(old, "result_id", "left"))
    changed = merged.filter(~F.col("content").eqNullSafe(F.col("old_content")))
    # There are only so many months in a calendar.
    months = changed.select(F.explode(F.array("month", "old_month")).alias("month")).distinct()
    touched = [row.month for row in months.filter("month IS NOT NULL").collect()]
    if touched:
        kept = results.filter(F.col("month_start").isin(touched)).join(new.select("result_id"), "result_id", "left_anti")
        added = new.filter(F.col("content").isNotNull() & F.col("month").isin(touched))
        current = kept.select("result_id", "content").unionByName(added.select("result_id", "content"))
        monthly = checkpointed(summaries.agg_month(checkpointed(current.select("result_id", "content.*").select(*RESULT_COLUMNS))))
        before = published_monthly(spark, folder).filter(F.col("month_start").isin(touched))
        gone = before.join(monthly, list(MONTHLY_KEY), "left_anti").withColumn("removed", F.lit(True))
        updates = monthly.withColumn("removed", F.lit(False)).unionByName(gone)
        upsert_batch(updates, next_batch_id(spark, f"{folder}/monthly"), f"{folder}/monthly", MONTHLY_KEY)

    renewed = F.col("content").isNotNull() & ~F.col("retrieved_at").eqNullSafe(F.col("old_time"))
    left = F.col("old_content").isNotNull() & (F.col("content").isNull() | ~F.col("month").eqNullSafe(F.col("old_month")))

    def rows(chosen: Column, month: str, content: str, removed: bool) -> DataFrame:
        return merged.filter(chosen).select(
            F.col(month).alias("month_start"), "result_id", "retrieved_at", F.col(content).alias("content"), F.lit(removed).alias("removed")
        )

    updates = rows(renewed, "month", "content", False).unionByName(rows(left, "old_month", "old_content", True))
    updates = checkpointed(updates)
    if not updates.isEmpty():
        upsert_batch(updates, next_batch_id(spark, f"{folder}/results"), f"{folder}/results", RESULT_KEY, ("month_start",))
    return touched


def refresh_new_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the older pulls in a new folder, take in the newest one, and return the monthly summary.

    ``refreshed`` tells whether the newest pull touched the row's month.
    """
    raw = raw_results(spark, tables_dir)
    folder = new_run_dir(spark, "published")
    newest = F.lit(raw.agg(F.max("retrieved_at")).first()[0])
    take_pull(spark, raw.filter(F.col("retrieved_at") < newest), folder)
    touched = take_pull(spark, raw.filter(F.col("retrieved_at") == newest), folder)
    return published_monthly(spark, folder).withColumn("refreshed", F.col("month_start").isin(touched))
