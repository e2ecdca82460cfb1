"""Trends, pull-month vintages, repaired exports and published tables against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from limnos.operators import repair, trends
from limnos.operators.medians import exact_medians
from limnos.plans import exports, outputs, stats
from limnos.plans.build import results_frame
from limnos.plans.catalog import dataset_path
from limnos.plans.reporting import enriched_frame
from limnos.sources.tables import new_version_path
from limnos.sources.text import read_delimited
from tests.conftest import tables


def test_exact_medians_of_ties_signs_and_nulls(spark):
    groups = {
        "odd": [3.0, -1.0, 2.0], "even": [1.0, 1.0, 4.0, 9.0], "signs": [-5.0, -4.0, 0.0, 1e-9], None: [7.0],
        "far": [1e-300, 1e300],
    }
    rows = [(k, v, 1) for k, vs in groups.items() for v in vs] + [("odd", None, 5), ("empty", None, 1)]
    got = exact_medians(spark.createDataFrame(rows, "k string, value_std double, _n long"), ["k"])
    assert {r.k: r.median_value for r in got.collect()} == {k: float(np.median(v)) for k, v in groups.items()}


def test_trend_of_a_site_by_all_pairs(spark):
    values = {1: [1.0, 2.0, 2.0, 5.0], 7: [4.0, 3.0], 9: [8.0]}
    rows = [
        ("s", "nitrate", "surface_water", dt.date(2016 + i, month, 3), v, False)
        for month, series in values.items() for i, v in enumerate(series)
    ] + [("once", "nitrate", "surface_water", dt.date(2016, 1, 1), 1.0, False)]
    schema = "site_id string, chemical string, water_type string, sample_date date, value_std double, is_nondetect boolean"
    (row,) = trends.site_trend_test(spark.createDataFrame(rows, schema)).collect()
    slopes = [(b - a) / (j - i) for s in values.values() for (i, a), (j, b) in combinations(enumerate(s), 2)]
    variance = (4 * 3 * 13 - 2 * 1 * 9) / 18 + 2 * 1 * 9 / 18
    assert (row.n, row.s) == (7, 4)
    assert row.z == pytest.approx(3 / math.sqrt(variance))
    assert row.p_value == pytest.approx(math.erfc(row.z / math.sqrt(2)), abs=1e-6)
    assert row.slope == pytest.approx(np.median(slopes))


def test_last_vintage_equals_the_monthly_summary(spark):
    cell = ["chemical", "water_type", "month_start"]
    vintages = stats.monthly_summary_vintages(spark, tables("odd")).toPandas().sort_values([*cell, "retrieved_month"])
    last = vintages.groupby(cell).tail(1)
    now = stats.monthly_point_estimates(spark, tables("odd")).toPandas()
    merged = now.merge(last, on=cell, suffixes=("", "_last"))
    assert len(merged) == len(now) == (last.n > 0).sum()
    for column in ("n", "n_sites", "nd_frac", "mean_value", "median_value"):
        assert np.allclose(merged[column], merged[f"{column}_last"])
    assert (vintages.groupby(cell)[["n", "n_sites"]].diff().fillna(0) >= 0).all().all()


def test_repair_restores_names_and_leaves_out_bad_files(spark):
    width = len(repair.EXPORT_HEADERS["results_enriched"])
    good = ["r1", "s1", "Lake", " north end"] + ["x"] * (width - 3)
    rows = [
        ("a", 1, "results_enriched", ",", ",".join(good)),
        ("a", 2, "results_enriched", ",", " , ,"),
        ("b", 1, "test_results", ",", ",".join("123456789")),
        ("b", 2, "test_results", ",", "short,line"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, layout string, delimiter string, line string")
    (row,) = repair.repair_exports(lines).collect()
    assert (row.file_path, row.line_no, row.fields[2], len(row.fields)) == ("a", 1, "Lake, north end", width)
    assert row.header[2] == "site_name"


def test_repaired_files_are_written_under_their_header(spark):
    repaired = exports.repair_exports(spark, tables("odd"))
    folder = outputs.current_version(spark, tables("odd"), "repaired")
    for layout, header in repair.EXPORT_HEADERS.items():
        written = read_delimited(spark, f"{folder}/{layout}", ",", list(header))
        assert written.count() == repaired.filter(repaired.layout == layout).count()
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert repaired.join(rejected, "file_path").count() == 0


def test_profile_reads_the_last_complete_version(spark):
    profile = outputs.published_table_profile(spark, tables("sf0.001")).toPandas()
    results = results_frame(spark, tables("sf0.001"))
    mine = profile[profile.tbl == "results"].sort_values("position")
    assert list(zip(mine.column_name, mine.data_type)) == results.dtypes
    assert set(mine.n_rows) == {results.count()}
    unfinished = new_version_path(dataset_path(spark, tables("sf0.001"), "outputs"))
    results.limit(0).write.parquet(f"{unfinished}/results")
    assert outputs.current_version(spark, tables("sf0.001"), "outputs") != unfinished


def test_county_effects_equal_those_of_the_enriched_rows(spark):
    tested = stats.seasonal_test_by_county(spark, tables("odd")).toPandas()
    d = enriched_frame(spark, tables("odd")).filter("value_std IS NOT NULL AND sample_date IS NOT NULL").toPandas()
    month = d.sample_date.map(lambda day: day.month)
    keys = ["chemical", "water_type", "county_fips5"]
    summer, winter = (d[month.isin(m)].groupby(keys, dropna=False).value_std for m in ((6, 7, 8), (12, 1, 2)))
    want = (summer.mean() - winter.mean()).dropna().rename("want").reset_index()
    merged = tested.merge(want, on=keys)
    assert len(merged) == len(tested) == len(want)
    assert tested.county_fips5.isna().any()
    assert np.allclose(merged.effect, merged.want)
    assert (merged.ci_low <= merged.ci_high).all() and merged.p_value.between(0, 2).all()
