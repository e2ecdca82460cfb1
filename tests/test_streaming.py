"""Streaming jobs end with exactly the batch result, whatever the arrival order and restarts.

Each test lands the input rows in waves under a fresh landing folder, runs the
streaming job once per wave from the same checkpoint (a stop and a restart),
then once more with nothing new, and compares the output with the batch job.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.operators import cleaning, sites, summaries
from limnos.sources.raw import read_raw_sites
from limnos.streaming import jobs
from limnos.streaming.snapshots import BASE, FILES_PER_CORE, read_snapshot, upsert_batch
from tests.compare import assert_same_rows
from tests.conftest import tables


def _read(spark, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables("odd"), f"{name}.parquet"))


def _run(start, inputs: list[tuple[str, list[DataFrame]]]) -> None:
    """Land wave i of every input, then (re)start the query and wait until it is idle."""
    waves = max(len(w) for _, w in inputs)
    for i in range(waves + 1):
        for landing, parts in inputs:
            if i < len(parts):
                parts[i].repartition(3).write.parquet(f"{landing}/wave-{i}")
        start().awaitTermination()


def _newest_pulls_first(raw: DataFrame) -> list[DataFrame]:
    newest = raw.agg(F.max("batch_id")).first()[0]
    return [raw.filter(F.col("batch_id") == newest), raw.filter(F.col("batch_id") != newest)]


@pytest.fixture
def run_dir(work_dir):
    return os.path.join(work_dir, "streams", uuid.uuid4().hex)


def test_results_ingest_restart_neither_loses_nor_repeats(spark, run_dir):
    raw = _read(spark, "wq_results_raw")
    stream = jobs.landing_stream(spark, f"{run_dir}/landing", raw.schema, files_per_trigger=2)
    _run(
        lambda: jobs.start_results_ingest(stream, f"{run_dir}/table", f"{run_dir}/ckpt"),
        [(f"{run_dir}/landing", _newest_pulls_first(raw))],
    )
    got = jobs.read_results_table(spark, f"{run_dir}/table").toPandas()
    want = cleaning.build_results(raw).toPandas()
    assert len(got) == len(want)
    assert_same_rows(got, want, list(want.columns))


def test_monthly_counts_late_rows_update_their_month(spark, run_dir):
    raw = _read(spark, "wq_results_raw")
    stream = jobs.landing_stream(spark, f"{run_dir}/landing", raw.schema, files_per_trigger=2)
    _run(
        lambda: jobs.start_monthly_counts(stream, f"{run_dir}/snap", f"{run_dir}/ckpt"),
        [(f"{run_dir}/landing", _newest_pulls_first(raw))],
    )
    got = jobs.monthly_counts_from_snapshot(spark, f"{run_dir}/snap", raw.schema).toPandas()
    want = summaries.monthly_counts(cleaning.build_results(raw)).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_site_master_earlier_record_arriving_later_replaces_kept_one(spark, run_dir):
    raw = _read(spark, "wq_sites_raw")
    # 'ortho' records sort after 'nitrate' ones, so landing them first makes
    # every later nitrate record of the same site replace the kept one.
    waves = [raw.filter(F.col("analyte") != "nitrate"), raw.filter(F.col("analyte") == "nitrate")]
    stream = jobs.landing_stream(spark, f"{run_dir}/landing", raw.schema, files_per_trigger=2)
    _run(
        lambda: jobs.start_site_master(stream, f"{run_dir}/snap", f"{run_dir}/ckpt"),
        [(f"{run_dir}/landing", waves)],
    )
    got = jobs.site_master_from_snapshot(spark, f"{run_dir}/snap", raw.schema).toPandas()
    want = sites.build_sites(read_raw_sites(raw)).toPandas()
    assert not got.site_id.duplicated().any()
    assert_same_rows(got, want, list(want.columns))


def test_orphans_disappear_when_their_site_arrives(spark, run_dir):
    raw_results = _read(spark, "wq_results_raw")
    raw_sites = _read(spark, "wq_sites_raw")
    results_stream = jobs.landing_stream(spark, f"{run_dir}/results", raw_results.schema, files_per_trigger=2)
    sites_stream = jobs.landing_stream(spark, f"{run_dir}/sites", raw_sites.schema, files_per_trigger=2)

    def start():
        return jobs.start_orphan_counts(results_stream, sites_stream, f"{run_dir}/snap", f"{run_dir}/ckpt")

    # All results arrive first with no sites; then the sites arrive.
    empty_sites = raw_sites.limit(0)
    _run(start, [(f"{run_dir}/results", [raw_results, raw_results.limit(0)]), (f"{run_dir}/sites", [empty_sites, raw_sites])])
    got = jobs.orphan_counts_from_snapshot(spark, f"{run_dir}/snap", raw_results.schema, raw_sites.schema).toPandas()
    results = cleaning.build_results(raw_results)
    known = sites.build_sites(read_raw_sites(raw_sites)).select("site_id")
    want = results.join(known, "site_id", "left_anti").groupBy("site_id").agg(F.count(F.lit(1)).alias("n")).toPandas()
    assert_same_rows(got, want, ["site_id", "n"])


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(root, f)) for root, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_a_batch_writes_only_its_changes(spark, run_dir):
    first = spark.range(200_000).selectExpr("id AS k", "hash(id) AS v").coalesce(1)
    upsert_batch(first, 0, run_dir, ["k"])
    whole = _bytes(run_dir)
    for batch in range(1, 6):
        upsert_batch(spark.createDataFrame([(batch, -1), (-batch, -1), (None, batch)], "k long, v int").coalesce(1), batch, run_dir, ["k"])
    assert _bytes(run_dir) < 1.1 * whole
    current = read_snapshot(spark, run_dir, first, ["k"])
    assert current.count() == 200_006
    assert current.where("k BETWEEN 1 AND 5 OR k < 0").agg({"v": "sum"}).first()[0] == -10
    assert current.where("k IS NULL").first().v == 5


def test_a_replayed_batch_counts_once_and_the_log_is_compacted(spark, run_dir):
    def batch(*rows):
        return spark.createDataFrame(rows, "k string, v int").coalesce(1)

    upsert_batch(batch(("a", 1), ("b", 1)), 0, run_dir, ["k"])
    upsert_batch(batch(("a", 2), ("c", 2)), 1, run_dir, ["k"])
    upsert_batch(batch(("a", 2), ("c", 2)), 1, run_dir, ["k"])
    upsert_batch(batch(("b", 3),), 2, run_dir, ["k"])
    assert sorted(map(tuple, read_snapshot(spark, run_dir, batch(("x", 0)), ["k"]).collect())) == [("a", 2), ("b", 3), ("c", 2)]
    assert any(f"-{BASE}-" in name for name in os.listdir(run_dir))


def test_many_small_files_are_read_in_one_batch(spark, run_dir):
    sites_raw = _read(spark, "wq_sites_raw").limit(150)
    sites_raw.repartition(150).write.parquet(f"{run_dir}/landing")
    stream = jobs.landing_stream(spark, f"{run_dir}/landing", sites_raw.schema)
    query = jobs.start_site_master(stream, f"{run_dir}/snap", f"{run_dir}/ckpt")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [150]


def test_a_batch_is_written_to_few_files(spark, tmp_path):
    rows = spark.range(400).select("id", (F.col("id") % 3).alias("month"), F.lit("x").alias("text")).repartition(100)
    most = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    upsert_batch(rows, 0, f"{tmp_path}/plain", ("id",))
    assert len(list((tmp_path / "plain").rglob("*.parquet"))) <= most < 100
    upsert_batch(rows, 0, f"{tmp_path}/laid", ("month", "id"), ("month",))
    assert len(list((tmp_path / "laid").rglob("*.parquet"))) == 3
    for name, keys in (("plain", ("id",)), ("laid", ("month", "id"))):
        assert read_snapshot(spark, f"{tmp_path}/{name}", rows, keys).count() == 400


def test_orphan_counts_keep_their_state_in_few_partitions(spark, run_dir):
    results, site_rows = _read(spark, "wq_results_raw"), _read(spark, "wq_sites_raw")
    streams = [jobs.landing_stream(spark, f"{run_dir}/{name}", rows.schema) for name, rows in (("r", results), ("s", site_rows))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _run(
            lambda: jobs.start_orphan_counts(*streams, f"{run_dir}/snap", f"{run_dir}/ckpt"),
            [(f"{run_dir}/r", [results]), (f"{run_dir}/s", [site_rows])],
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{run_dir}/ckpt/state/0") if name.isdigit()]
    assert len(partitions) == FILES_PER_CORE * spark.sparkContext.defaultParallelism
