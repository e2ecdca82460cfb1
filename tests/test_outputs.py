"""Approximate summaries, the monthly view, and the text exports' exact round trip."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.operators import loading, summaries
from limnos.plans import outputs, reporting, stats
from limnos.plans.build import results_frame
from limnos.plans.catalog import dataset_path
from limnos.sources.tables import latest_version_path, read_parquet_table
from limnos.sources.text import python_float_text, read_delimited, write_delimited
from tests.conftest import tables

CELL = ["chemical", "water_type", "month_start"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_approx_within_rank_window(spark, folder):
    got = stats.monthly_median_approx(spark, tables(folder)).toPandas()
    vals = summaries.dated(results_frame(spark, tables(folder))).filter("value_std IS NOT NULL")
    pdf = vals.select(*CELL, "value_std").toPandas()
    groups = {k: np.sort(g.value_std.to_numpy()) for k, g in pdf.groupby(CELL)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        v = groups[(row.chemical, row.water_type, row.month_start)]
        n = len(v)
        assert row.n == n
        k = math.ceil(0.01 * n)
        lo = max(1, (n + 1) // 2 - k)
        hi = min(n, math.ceil((n + 1) / 2) + k)
        assert v[lo - 1] <= row.median_approx <= v[hi - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sites_approx_within_five_percent(spark, folder):
    got = stats.monthly_distinct_sites_approx(spark, tables(folder)).toPandas()
    exact = stats.monthly_counts(spark, tables(folder)).toPandas()
    merged = pd.merge(got, exact, on=CELL)
    assert len(merged) == len(got) == len(exact)
    assert ((merged.n_sites_approx - merged.n_sites).abs() <= np.ceil(0.05 * merged.n_sites)).all()


def test_monthly_summary_view_is_agg_month_reordered(spark):
    view = reporting.monthly_summary_view(spark, tables("sf0.001"))
    assert view.columns == [
        "chemical", "water_type", "month_start", "metric", "n", "n_sites", "nd_frac",
        "mean_value", "median_value", "ci_low", "ci_high",
    ]
    agg = stats.agg_month_bootstrap(spark, tables("sf0.001"))
    assert view.exceptAll(agg.select(*view.columns)).count() == 0
    assert agg.select(*view.columns).exceptAll(view).count() == 0


def test_python_float_text_matches_repr(spark):
    # Random bits cover all exponents, subnormals, infinities and NaN.
    random_bits = np.random.default_rng(5).integers(0, 1 << 64, 1_000_000, dtype=np.uint64).view(np.float64)
    listed = [0.0, -0.0, 1.0, 0.1, 1e-05, 0.0001, 1e16, 1e15, 123456789012345.6, 12340000.0, 5e-324, 1.7976931348623157e308]
    values = np.concatenate([listed, random_bits])
    frame = pd.DataFrame({"i": np.arange(len(values)), "v": values})
    text = spark.createDataFrame(frame).select("i", python_float_text(F.col("v")).alias("t")).toPandas().sort_values("i").t
    assert all(t == repr(v) for t, v in zip(text, values.tolist()) if v == v)
    assert spark.range(1).select(python_float_text(F.lit(None).cast("double"))).first()[0] is None


def test_writing_returns_the_number_of_rows(spark, work_dir):
    rows = spark.range(1000).selectExpr("id", "id / 3 AS third", "'two\nlines' AS text").repartition(7)
    for n, frame in ((1000, rows), (0, rows.where("id < 0")), (0, spark.createDataFrame([], rows.schema))):
        assert write_delimited(frame, os.path.join(work_dir, "counted", uuid.uuid4().hex), ",") == n


def test_current_files_read_back_as_the_published_tables(spark):
    counts = {r.tbl: (r.n, r.path) for r in outputs.write_outputs_tsv(spark, tables("sf0.001")).collect()}
    results = results_frame(spark, tables("sf0.001"))
    current = outputs.current_outputs(spark, tables("sf0.001"))
    assert {name: table.count() for name, table in current.items()} == {name: n for name, (n, _) in counts.items()}
    assert current["results"].exceptAll(results).isEmpty() and results.exceptAll(current["results"]).isEmpty()
    exported = {r.export: r.n_rows for r in outputs.export_reporting_csv(spark, tables("sf0.001")).collect()}
    assert exported == {name: table.count() for name, table in outputs.current_exports(spark, tables("sf0.001")).items()}


def test_a_repeated_key_is_refused_and_reported_in_full(spark):
    rows = spark.createDataFrame([(f"k{i % 30}", "w", "t") for i in range(60)], "chemical string, water_type string, test_name string")
    folder = f"made-up-{uuid.uuid4().hex}"
    with pytest.raises(loading.DuplicateKeyError, match="test_results"):
        stats.publish_keyed(spark, folder, loading.TEST_RESULTS, rows)
    assert read_parquet_table(spark, dataset_path(spark, folder, "reports", "test_results_repeated_keys")).count() == 30
    assert latest_version_path(spark, dataset_path(spark, folder, "tables", "test_results")) is None


def test_delimited_text_round_trip_is_exact(spark, work_dir):
    # Made-up values chosen to hit the quoting rules: delimiters, quotes,
    # line breaks, leading spaces, empty text and nulls.
    texts = ["plain", "tab\there", 'quote " inside', "line\nbreak", "crlf\r\nend", " lead", "trail ", "", None, "a,b", '""']
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()),
        T.StructField("b", T.BooleanType()), T.StructField("day", T.DateType()), T.StructField("k", T.LongType()),
    ])
    import datetime as dt
    rows = [
        (t, [1e-05, None, 0.3, -2.5e20, 12340000.0][i % 5], [True, False, None][i % 3],
         [dt.date(2020, 1, 31), None][i % 2], i)
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, schema)
    for sep in ("\t", ","):
        path = os.path.join(work_dir, "roundtrip", uuid.uuid4().hex)
        write_delimited(df.repartition(3), path, sep)
        back = read_delimited(spark, path, sep, df.columns).toPandas().sort_values("k", key=lambda s: s.astype(int))
        want = df.toPandas().sort_values("k")
        assert len(back) == len(want)
        for (_, g), (_, w) in zip(back.iterrows(), want.iterrows()):
            assert (g.s if g.s is not None else None) == w.s or (w.s == "" and g.s in ("", None))
            assert (None if g.d is None else float(g.d)) == (None if pd.isna(w.d) else w.d)
            assert g.b == (None if w.b is None else str(bool(w.b)))
            assert g.day == (None if w.day is None else w.day.isoformat())


def test_build_outputs_counts_match_the_queries(spark):
    got = {r.tbl: r.n for r in outputs.build_outputs(spark, tables("sf0.001")).collect()}
    results = results_frame(spark, tables("sf0.001"))
    assert got["results"] == results.count()
    assert got["agg_month"] == summaries.agg_month(results).count()
    assert got["test_results"] == summaries.seasonal_test(results).count()
    assert set(got) == {"sites", "results", "agg_month", "test_results"}


def test_refresh_all_loads_keyed_tables_and_is_repeatable(spark):
    first = {r.tbl: r.n for r in outputs.refresh_all(spark, tables("sf0.001")).collect()}
    second = {r.tbl: r.n for r in outputs.refresh_all(spark, tables("sf0.001")).collect()}
    assert first == second
    assert set(first) == {"sites", "results", "agg_month", "test_results"}
    assert first["agg_month"] == stats.agg_month_bootstrap(spark, tables("sf0.001")).count()
    assert spark.table("monthly_summary").count() == first["agg_month"]
