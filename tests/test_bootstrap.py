"""Bootstrap intervals against a brute-force bootstrap with an independent random stream.

The Spark jobs draw with a keyed hash; here numpy draws many more replicates
per cell with its own generator, which approximates the exact replicate
distribution. Each bound must lie inside the percentile window the interval
promises (2.5th percentile within the 1.5th-3.5th, 97.5th within the
96.5th-98.5th), and the p-value within 0.07 of the brute-force one.
"""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from limnos.operators import summaries
from limnos.plans import stats
from limnos.plans.build import results_frame
from tests.conftest import tables

REFERENCE_REPLICATES = 20000
EPS = 1e-9


def _window(reps: np.ndarray, lo: float, hi: float) -> tuple[float, float]:
    return float(np.quantile(reps, lo)), float(np.quantile(reps, hi))


def _site_counts(draws: np.ndarray, s: int) -> np.ndarray:
    """Times each site is drawn in each replicate: shape (replicates, sites)."""
    rows = np.repeat(np.arange(draws.shape[0]), draws.shape[1])
    return np.bincount(rows * s + draws.ravel(), minlength=draws.shape[0] * s).reshape(draws.shape[0], s)


def _cluster_reps(values_by_site: list[np.ndarray], rng, metric: str) -> np.ndarray:
    """Replicates of the pooled mean or median, a site's values repeated once per draw."""
    s = len(values_by_site)
    counts = _site_counts(rng.integers(0, s, size=(REFERENCE_REPLICATES, s)), s)
    if metric == "mean":
        sums = np.array([v.sum() for v in values_by_site])
        sizes = np.array([len(v) for v in values_by_site])
        return (counts * sums).sum(axis=1) / (counts * sizes).sum(axis=1)
    vals = np.concatenate(values_by_site)
    site_of = np.concatenate([np.full(len(v), i) for i, v in enumerate(values_by_site)])
    order = np.argsort(vals, kind="stable")
    vals, site_of = vals[order], site_of[order]
    cum = counts[:, site_of].cumsum(axis=1)
    total = cum[:, -1]
    lower = (cum > ((total - 1) // 2)[:, None]).argmax(axis=1)
    upper = (cum > (total // 2)[:, None]).argmax(axis=1)
    return (vals[lower] + vals[upper]) / 2


@pytest.fixture(scope="module")
def cell_sites(spark):
    d = summaries.dated(results_frame(spark, tables("sf0.001"))).filter("value_std IS NOT NULL")
    pdf = d.select("chemical", "water_type", "month_start", "site_id", "value_std").toPandas()
    out = {}
    for key, g in pdf.groupby(["chemical", "water_type", "month_start"]):
        out[key] = [grp.value_std.to_numpy() for _, grp in g.groupby("site_id")]
    return out


def test_agg_month_intervals_inside_percentile_windows(spark, cell_sites):
    got = stats.agg_month_bootstrap(spark, tables("sf0.001")).toPandas()
    assert not got.duplicated(["chemical", "water_type", "month_start", "metric"]).any()
    assert set(got.metric) == {"mean", "median"}
    assert len(got) == 2 * len(cell_sites)
    rng = np.random.default_rng(2024)
    misses = []
    for row in got.itertuples():
        sites = cell_sites[(row.chemical, row.water_type, row.month_start)]
        point = row.mean_value if row.metric == "mean" else row.median_value
        if len(sites) == 1:
            assert row.ci_low == pytest.approx(point) and row.ci_high == pytest.approx(point)
            continue
        reps = _cluster_reps(sites, rng, row.metric)
        lo = _window(reps, 0.015, 0.035)
        hi = _window(reps, 0.965, 0.985)
        if not (lo[0] - EPS <= row.ci_low <= lo[1] + EPS and hi[0] - EPS <= row.ci_high <= hi[1] + EPS):
            misses.append((row.chemical, row.water_type, row.month_start, row.metric, row.ci_low, lo, row.ci_high, hi))
    # B = 2000 replicates estimate each percentile with Monte Carlo error, so a
    # small share of bounds may land just outside the window, mostly where the
    # replicate distribution is very discrete (few sites, one outlier).
    checks = 2 * sum(1 for r in got.itertuples() if len(cell_sites[(r.chemical, r.water_type, r.month_start)]) > 1)
    assert len(misses) <= max(1, 0.01 * checks), misses


def _distinct_mean_reps(values_by_site: list[np.ndarray], rng, multiplicity: bool) -> np.ndarray:
    s = len(values_by_site)
    sums = np.array([v.sum() for v in values_by_site])
    counts = np.array([len(v) for v in values_by_site])
    draws = rng.integers(0, s, size=(REFERENCE_REPLICATES, s))
    if multiplicity:
        return sums[draws].sum(axis=1) / counts[draws].sum(axis=1)
    hit = np.zeros((REFERENCE_REPLICATES, s), dtype=bool)
    np.put_along_axis(hit, draws, True, axis=1)
    return (hit * sums).sum(axis=1) / (hit * counts).sum(axis=1)


@pytest.mark.parametrize("multiplicity", [False, True])
def test_seasonal_test_against_brute_force(spark, multiplicity):
    results = results_frame(spark, tables("sf0.001"))
    got = summaries.seasonal_test(results, multiplicity=multiplicity).toPandas()
    vals = summaries.seasonal_values(results).select("chemical", "water_type", "site_id", "season", "value_std").toPandas()
    effects = summaries.seasonal_effect(results).toPandas()
    assert len(got) == len(effects)
    assert not got.duplicated(["chemical", "water_type", "test_name"]).any()
    rng = np.random.default_rng(11)
    for row in got.itertuples():
        g = vals[(vals.chemical == row.chemical) & (vals.water_type == row.water_type)]
        arms = {
            season: [grp.value_std.to_numpy() for _, grp in g[g.season == season].groupby("site_id")]
            for season in ("summer", "winter")
        }
        reps = _distinct_mean_reps(arms["summer"], rng, multiplicity) - _distinct_mean_reps(
            arms["winter"], rng, multiplicity
        )
        lo = _window(reps, 0.015, 0.035)
        hi = _window(reps, 0.965, 0.985)
        assert lo[0] - EPS <= row.ci_low <= lo[1] + EPS
        assert hi[0] - EPS <= row.ci_high <= hi[1] + EPS
        p = 2 * min(np.mean(reps <= 0), np.mean(reps >= 0))
        assert abs(row.p_value - p) <= 0.07
        assert row.test_name == "summer_vs_winter_mean"


def test_mean_and_median_interval_jobs_agree_with_agg_month(spark):
    agg = stats.agg_month_bootstrap(spark, tables("sf0.001")).toPandas()
    keys = ["chemical", "water_type", "month_start"]
    for job, metric, value in (
        (stats.monthly_mean_interval, "mean", "mean_value"),
        (stats.monthly_median_interval, "median", "median_value"),
    ):
        got = job(spark, tables("sf0.001")).toPandas()
        want = agg[agg.metric == metric][[*keys, "n", value, "ci_low", "ci_high"]]
        merged = pd.merge(got, want, on=keys, suffixes=("", "_agg"))
        assert len(merged) == len(got) == len(want)
        for c in ("n", value, "ci_low", "ci_high"):
            assert np.allclose(merged[c].astype(float), merged[f"{c}_agg"].astype(float), equal_nan=True)
