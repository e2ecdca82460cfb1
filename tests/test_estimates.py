"""Censored statistics, rollups, suspect values and stations against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from limnos.operators.censored import monthly_censored_summary
from limnos.operators.stations import EARTH_RADIUS, neighbouring_cubes, station_crosswalk
from limnos.plans import build, quality, reporting, stats
from tests.conftest import tables

CELL = ["chemical", "water_type", "month_start"]


def reference_estimate(values: list[tuple[float, bool]]) -> tuple[float | None, float | None]:
    """Mean and median of the Kaplan-Meier estimate of (value or limit, detected)."""
    if not any(detected for _, detected in values):
        return None, None
    least = min(x for x, _ in values)
    detected = sorted({x for x, found in values if found or x == least})

    def share(x: float, also: bool = False) -> float:
        """Share up to ``x``; with ``also``, the share below it."""
        product = 1.0
        for d in detected:
            if d > x or (also and d == x):
                product *= 1 - sum(v == d and (f or d == least) for v, f in values) / sum(v <= d for v, _ in values)
        return product

    mean = sum((share(d) - share(d, also=True)) * d for d in detected)
    middle = [min(d for d in detected if share(d) >= 0.5 - 1e-9), min(d for d in detected if share(d) > 0.5 + 1e-9)]
    return mean, sum(middle) / 2


def check_estimates(found: pd.DataFrame, rows: pd.DataFrame) -> None:
    rows = rows[rows.value_std.notna() & rows.sample_date.notna()].copy()
    rows["month_start"] = pd.to_datetime(rows.sample_date).dt.to_period("M").dt.start_time.dt.date
    limited = rows.is_nondetect & rows.rl_raw.notna()
    rows["x"], rows["found"] = np.where(limited, rows.rl_raw, rows.value_std), ~limited
    groups = dict(iter(rows.groupby(CELL)))
    assert len(found) == len(groups)
    for row in found.itertuples():
        group = groups[(row.chemical, row.water_type, row.month_start)]
        mean, median = reference_estimate(list(zip(group.x, group.found)))
        assert (row.n, row.n_censored) == (len(group), (~group.found).sum())
        if mean is None:
            assert pd.isna(row.mean_km) and pd.isna(row.median_km)
        else:
            assert row.mean_km == pytest.approx(mean) and row.median_km == pytest.approx(median)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_censored_summary_equals_brute_force(spark, folder):
    check_estimates(stats.monthly_censored_summary(spark, tables(folder)).toPandas(), build.results_frame(spark, tables(folder)).toPandas())


def test_censored_summary_with_several_limits_and_ties(spark):
    rng = np.random.default_rng(8)
    rows = []
    for month, (n, censored) in enumerate([(40, 0.4), (41, 0.4), (30, 0.95), (12, 1.0), (50, 0.0), (2, 0.5), (400, 0.6)], 1):
        for _ in range(n):
            limited = bool(rng.random() < censored)
            limit = float(rng.choice([0.5, 1.0, 2.0, 5.0]))
            value = limit / 2 if limited else float(rng.integers(1, 60)) / 10
            rows.append(("nitrate", "groundwater", dt.date(2020, month, 3), limited, limit if limited or rng.random() < 0.5 else None, value))
    results = spark.createDataFrame(
        rows, "chemical string, water_type string, sample_date date, is_nondetect boolean, rl_raw double, value_std double"
    )
    check_estimates(monthly_censored_summary(results).toPandas(), results.toPandas())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollups_stay_within_their_errors(spark, folder):
    rows = reporting.enriched_frame(spark, tables(folder)).toPandas()
    rows = rows[rows.sample_date.notna()].copy()
    rows["year"] = pd.to_datetime(rows.sample_date).dt.year
    found = stats.dashboard_rollups(spark, tables(folder)).toPandas()
    expected = 0
    for level, keys in {"county_year": ["county_fips5", "year"], "county": ["county_fips5"], "year": ["year"], "total": []}.items():
        mine = found[found.level == level]
        at_level = {tuple(None if pd.isna(k) else k for k in key): row for *key, row in zip(*[mine[c] for c in ["chemical", "water_type", *keys]], mine.itertuples())}
        for key, group in rows.groupby(["chemical", "water_type", *keys], dropna=False):
            values = np.sort(group.value_std.dropna())
            n = len(values)
            if not n:
                continue
            expected += 1
            row = at_level[tuple(None if pd.isna(k) else k for k in key)]
            sites, k = group.site_id.nunique(), math.ceil(0.01 * n)
            assert row.n == n and row.mean_value == pytest.approx(values.mean())
            assert abs(row.n_sites_approx - sites) <= math.ceil(0.05 * sites)
            assert values[max(1, (n + 1) // 2 - k) - 1] <= row.median_approx <= values[min(n, math.ceil((n + 1) / 2) + k) - 1]
    assert len(found) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suspect_values_equal_brute_force(spark, folder):
    rows = build.results_frame(spark, tables(folder)).toPandas()
    rows = rows[(rows.value_std > 0) & ~rows.is_nondetect].copy()
    rows["log"] = np.log(rows.value_std)
    usual = rows.groupby(["site_id", "chemical"]).log.transform("median")
    spread = (rows.log - usual).abs().groupby([rows.site_id, rows.chemical]).transform("median")
    rows["score"] = 0.6745 * (rows.log - usual) / spread.where(spread > 0)
    rows["usual_value"] = np.exp(usual)
    columns = ["result_id", "value_std", "usual_value", "score"]
    want = rows[rows.score.abs() > 3.5][columns].sort_values(columns).reset_index(drop=True)
    found = quality.suspect_values(spark, tables(folder)).toPandas()[columns].sort_values(columns).reset_index(drop=True)
    assert len(want) > 0
    pd.testing.assert_frame_equal(found, want, check_dtype=False)


def reference_stations(sites: pd.DataFrame, distance: float) -> dict[str, str]:
    valid = sites[sites.lat.between(-90, 90) & sites.lon.between(-180, 180)]
    lat, lon = np.radians(valid.lat.to_numpy()), np.radians(valid.lon.to_numpy())
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1))) <= distance
    ids = valid.site_id.to_numpy()
    station = dict(zip(sites.site_id, sites.site_id))
    waiting = set(range(len(ids)))
    while waiting:
        group, reached = [], [waiting.pop()]
        while reached:
            one = reached.pop()
            group.append(ids[one])
            found = waiting & set(np.flatnonzero(near[one]).tolist())
            waiting -= found
            reached.extend(found)
        station.update(dict.fromkeys(group, min(group)))
    return station


def check_stations(found: pd.DataFrame, sites: pd.DataFrame, distance: float) -> None:
    expected = reference_stations(sites, distance)
    assert dict(zip(found.site_id, found.station_id)) == expected and len(found) == len(sites)
    sizes = pd.Series(expected).value_counts()
    assert (found.n_site_ids == found.station_id.map(sizes)).all()


@pytest.mark.parametrize("distance", [250.0, 20_000.0])
def test_stations_equal_all_pairs(spark, distance):
    sites = build.sites_frame(spark, tables("sf0.01"))
    check_stations(station_crosswalk(sites, distance).toPandas(), sites.toPandas(), distance)


def test_stations_in_odd_places(spark):
    rng = np.random.default_rng(4)
    rows = [(f"line {i:03}", 47.0 + i * 0.002, -122.0) for i in range(60)]
    rows += [(f"same {i}", 10.0, 20.0) for i in range(300)]
    rows += [("date line west", 5.0, -179.9999), ("date line east", 5.0, 179.9999), ("pole a", 90.0, 0.0), ("pole b", 89.9999, 180.0)]
    rows += [("no lat", None, 1.0), ("no lat either", None, 1.0), ("far north", 90.5, 1.0), ("far east", 1.0, 180.5), ("Ä", 10.0, 20.0)]
    rows += [(f"cloud {i}", 30 + float(rng.normal()) * 0.01, 30 + float(rng.normal()) * 0.01) for i in range(300)]
    sites = spark.createDataFrame(rows, "site_id string, lat double, lon double")
    check_stations(station_crosswalk(sites).toPandas(), sites.toPandas(), 250.0)
    assert station_crosswalk(sites.limit(0)).isEmpty()


def test_places_around_cubes_are_not_broadcast(spark):
    cubes = spark.range(500).selectExpr("concat('s', id) AS first", "id AS _cx", "0L AS _cy", "0L AS _cz")
    pairs = neighbouring_cubes(cubes)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    # In a row of 500 cubes, 499 have a next one and 498 one after that.
    assert pairs.count() == pairs.distinct().count() == 997
