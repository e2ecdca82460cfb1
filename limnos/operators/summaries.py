"""Monthly, seasonal and per-site summaries of the standardized results.

A *cell* is ``(chemical, water_type, month_start)``. Counts are computed from a
per-(group, site) reduction, so distinct sites are counted without a
``count(DISTINCT)`` expansion and a hot site is combined map-side. Medians are
exact and taken over samples rather than site means (``operators.medians``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.joins import join_null_safe
from limnos.functions.parsing import month_start, season_label, sql_season
from limnos.operators import bootstrap as bs
from limnos.operators.cleaning import RESULT_CTES
from limnos.operators.medians import exact_medians
from limnos.session import checkpointed

CELL = ("chemical", "water_type", "month_start")
SEASONAL_GROUP = ("chemical", "water_type")
TEST_NAME = "summer_vs_winter_mean"

AGG_MONTH_COLUMNS = (
    "chemical",
    "water_type",
    "month_start",
    "n",
    "n_sites",
    "nd_frac",
    "mean_value",
    "median_value",
    "ci_low",
    "ci_high",
    "metric",
)
TEST_COLUMNS = ("chemical", "water_type", "test_name", "n_a", "n_b", "effect", "ci_low", "ci_high", "p_value")


def dated(results: DataFrame) -> DataFrame:
    """Rows with a sample date, with their ``month_start``."""
    return results.filter(F.col("sample_date").isNotNull()).withColumn("month_start", month_start("sample_date"))


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (group, site, value) with its rows ``_n`` and non-detects ``_nd``.

    Counts, means and medians all follow from this table, so it is written once.
    """
    counts = df.groupBy(*keys, "site_id", "value_std").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("is_nondetect").cast("int")).alias("_nd")
    )
    return checkpointed(counts)


def group_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group with values: ``n``, ``n_sites``, ``nd_frac``, ``mean_value`` and exact ``median_value``.

    ``n`` counts non-null values; ``n_sites`` and ``nd_frac`` take all rows of the group.
    """
    counts = value_counts(df, keys)
    valued = F.when(F.col("value_std").isNotNull(), F.col("_n"))
    per_site = counts.groupBy(*keys, "site_id").agg(
        F.sum("_n").alias("_rows"),
        F.coalesce(F.sum(valued), F.lit(0)).alias("_values"),
        F.sum("_nd").alias("_nd"),
        F.sum(F.col("value_std") * F.col("_n")).alias("_sum"),
    )
    totals = per_site.groupBy(*keys).agg(
        F.sum("_values").alias("n"),
        F.count(F.lit(1)).alias("n_sites"),
        (F.sum("_nd") / F.sum("_rows")).cast("double").alias("nd_frac"),
        F.sum("_sum").alias("_sum"),
    )
    means = totals.filter(F.col("n") > 0).withColumn("mean_value", F.col("_sum") / F.col("n")).drop("_sum")
    return join_null_safe(means, exact_medians(counts, keys), keys)


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: ``n`` (non-null values), ``n_sites`` (all rows) and ``nd_frac`` (all rows)."""
    per_site = df.groupBy(*keys, "site_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("value_std").alias("_values"),
        F.sum(F.col("is_nondetect").cast("int")).alias("_nd"),
    )
    return per_site.groupBy(*keys).agg(
        F.sum("_values").alias("n"),
        F.count(F.lit(1)).alias("n_sites"),
        (F.sum("_nd") / F.sum("_rows")).alias("nd_frac"),
    )


def monthly_counts(results: DataFrame) -> DataFrame:
    """Per cell: samples with a value, distinct sites and non-detect share. Null dates form no cell."""
    counts = group_counts(dated(results), CELL)
    return counts.select(
        *CELL, F.col("n").cast("int"), F.col("n_sites").cast("int"), F.col("nd_frac").cast("double")
    )


def cell_values(results: DataFrame) -> DataFrame:
    """The columns the monthly statistics read, for dated rows, written once as a checkpoint.

    The bootstrap reads its input several times (sizes, ranks, draws); reading
    a checkpoint keeps it from re-parsing the raw rows each time.
    """
    cols = [*CELL, "site_id", "value_std", "is_nondetect"]
    return checkpointed(dated(results).select(*cols))


def point_estimate_rows(d: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Counts, mean and median per group with values, from dated rows."""
    return group_summary(d, keys).select(
        *keys, F.col("n").cast("int"), F.col("n_sites").cast("int"), "nd_frac", "mean_value", "median_value"
    )


def monthly_point_estimates(results: DataFrame) -> DataFrame:
    """Monthly counts of cells with ``n > 0`` and their mean and median."""
    return point_estimate_rows(dated(results))


def monthly_mean_interval(results: DataFrame, replicates: int = bs.DEFAULT_REPLICATES, seed: int = bs.DEFAULT_SEED) -> DataFrame:
    """Per cell with values: n, mean and the site-cluster bootstrap interval of the mean."""
    d = cell_values(results)
    est = point_estimate_rows(d)
    ci = bs.cluster_mean_interval(d, CELL, replicates=replicates, seed=seed)
    return est.join(ci, list(CELL)).select(*CELL, "n", "mean_value", "ci_low", "ci_high")


def monthly_median_interval(results: DataFrame, replicates: int = bs.DEFAULT_REPLICATES, seed: int = bs.DEFAULT_SEED) -> DataFrame:
    """Per cell with values: n, median and the site-cluster bootstrap interval of the median."""
    d = cell_values(results)
    est = point_estimate_rows(d)
    ci = bs.cluster_median_interval(d, CELL, replicates=replicates, seed=seed)
    return est.join(ci, list(CELL)).select(*CELL, "n", "median_value", "ci_low", "ci_high")


def agg_month(results: DataFrame, replicates: int = bs.DEFAULT_REPLICATES, seed: int = bs.DEFAULT_SEED) -> DataFrame:
    """The monthly summary table: two rows per cell (metric ``mean`` and ``median``)."""
    d = cell_values(results)
    est = point_estimate_rows(d)
    mean_ci = bs.cluster_mean_interval(d, CELL, replicates=replicates, seed=seed)
    median_ci = bs.cluster_median_interval(d, CELL, replicates=replicates, seed=seed)
    mean_rows = est.join(mean_ci, list(CELL)).select(
        *CELL, "n", "n_sites", "nd_frac", "mean_value",
        F.lit(None).cast("double").alias("median_value"), "ci_low", "ci_high", F.lit("mean").alias("metric"),
    )
    median_rows = est.join(median_ci, list(CELL)).select(
        *CELL, "n", "n_sites", "nd_frac", F.lit(None).cast("double").alias("mean_value"),
        "median_value", "ci_low", "ci_high", F.lit("median").alias("metric"),
    )
    return mean_rows.unionByName(median_rows).select(*AGG_MONTH_COLUMNS)


def seasonal_values(results: DataFrame) -> DataFrame:
    """Dated rows with a value and their season (``summer``, ``winter`` or ``other``)."""
    return (
        results.filter(F.col("sample_date").isNotNull() & F.col("value_std").isNotNull())
        .withColumn("season", season_label("sample_date"))
    )


def seasonal_effect(results: DataFrame) -> DataFrame:
    """Per (chemical, water_type) with both seasons: summer and winter counts and mean difference."""
    return seasonal_effect_rows(seasonal_values(results))


def seasonal_effect_rows(s: DataFrame, keys: Sequence[str] = SEASONAL_GROUP) -> DataFrame:
    """Seasonal effect from dated, valued rows that carry their ``season``."""
    summer = F.col("season") == "summer"
    winter = F.col("season") == "winter"
    return (
        s.groupBy(*keys)
        .agg(
            F.count(F.when(summer, F.lit(1))).cast("int").alias("n_a"),
            F.count(F.when(winter, F.lit(1))).cast("int").alias("n_b"),
            (F.avg(F.when(summer, F.col("value_std"))) - F.avg(F.when(winter, F.col("value_std")))).alias("effect"),
        )
        .filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
    )


def seasonal_test(
    results: DataFrame,
    replicates: int = bs.DEFAULT_REPLICATES,
    seed: int = bs.DEFAULT_SEED,
    multiplicity: bool = False,
    keys: Sequence[str] = SEASONAL_GROUP,
) -> DataFrame:
    """Summer-versus-winter test per group: effect, bootstrap interval and two-sided p-value.

    ``multiplicity=False`` counts a site drawn twice once per replicate;
    ``True`` gives the ordinary cluster bootstrap.
    """
    s = checkpointed(seasonal_values(results).select(*keys, "site_id", "season", "value_std"))
    test = bs.two_arm_difference_test(
        s, keys, "season", "summer", "winter", replicates=replicates, seed=seed, multiplicity=multiplicity
    )
    return join_null_safe(seasonal_effect_rows(s, keys), test, keys).select(
        *keys, F.lit(TEST_NAME).alias("test_name"), "n_a", "n_b", "effect", "ci_low", "ci_high", "p_value"
    )


def seasonal_sample_counts(results: DataFrame) -> DataFrame:
    """Per (chemical, water_type, season): rows, values and sites with values."""
    d = results.filter(F.col("sample_date").isNotNull()).withColumn("season", season_label("sample_date"))
    per_site = d.groupBy("chemical", "water_type", "season", "site_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value_std").alias("_values")
    )
    return per_site.groupBy("chemical", "water_type", "season").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_values").cast("bigint").alias("n"),
        F.count(F.when(F.col("_values") > 0, F.lit(1))).cast("bigint").alias("n_sites"),
    )


def site_monthly_summary(results: DataFrame) -> DataFrame:
    """Per (site, chemical, month) with values: n, non-detect share, mean and median."""
    keys = ("site_id", "chemical", "month_start")
    counts = checkpointed(
        dated(results).groupBy(*keys, "value_std").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("is_nondetect").cast("int")).alias("_nd")
        )
    )
    n = F.sum(F.when(F.col("value_std").isNotNull(), F.col("_n")))
    totals = counts.groupBy(*keys).agg(
        n.cast("int").alias("n"),
        (F.sum("_nd") / F.sum("_n")).cast("double").alias("nd_frac"),
        (F.sum(F.col("value_std") * F.col("_n")) / n).alias("mean_value"),
    )
    return join_null_safe(totals.filter(F.col("n") > 0), exact_medians(counts, keys), keys)


def annual_summary(results: DataFrame) -> DataFrame:
    """Per (chemical, water_type, year) with values: counts, mean and median over the year's samples."""
    d = results.filter(F.col("sample_date").isNotNull()).withColumn("year", F.year("sample_date"))
    return point_estimate_rows(d, (*SEASONAL_GROUP, "year"))


def site_exceedance_counts(results: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Per (site, chemical): samples with a value, and those above the chemical's threshold.

    ``thresholds`` are in the unit of ``value_std``; a value equal to the threshold does not exceed it.
    Chemicals without a threshold have no rows.
    """
    limits = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    valued = results.filter(F.col("value_std").isNotNull()).withColumn("threshold", limits[F.col("chemical")])
    return (
        valued.filter(F.col("threshold").isNotNull())
        .groupBy("site_id", "chemical", "threshold")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("value_std") > F.col("threshold"), 1)).alias("n_exceeding"),
        )
    )


def area_monthly_summary(enriched: DataFrame, area: str) -> DataFrame:
    """Per (chemical, water_type, area, month) with values: n, n_sites, mean and median.

    ``area`` is a site attribute of the enriched view (``county_fips5``,
    ``huc8``); results of unknown sites form the null-area group.
    """
    keys = ("chemical", "water_type", area, "month_start")
    return group_summary(dated(enriched), keys).select(
        *keys, F.col("n").cast("bigint"), F.col("n_sites").cast("bigint"), "mean_value", "median_value"
    )


def monthly_median_approx(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cell with values: n and an approximate median (``percentile_approx``).

    With ``accuracy`` 10000 the rank error is at most n/10000, inside the
    one-percent rank band the dashboards accept.
    """
    d = dated(results).filter(F.col("value_std").isNotNull())
    return d.groupBy(*CELL).agg(
        F.count("value_std").cast("int").alias("n"),
        F.percentile_approx("value_std", 0.5, accuracy).alias("median_approx"),
    )


def monthly_distinct_sites_approx(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cell (including cells without values): HyperLogLog++ estimate of distinct sites."""
    d = dated(results)
    return d.groupBy(*CELL).agg(F.approx_count_distinct("site_id", rsd).cast("bigint").alias("n_sites_approx"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the deterministic summaries, over the raw views.

_MONTH = "CAST(date_trunc('month', sample_date) AS DATE)"

MONTHLY_COUNTS_SQL = RESULT_CTES + f"""SELECT chemical, water_type, {_MONTH} AS month_start,
  CAST(count(value_std) AS INTEGER) AS n, CAST(count(DISTINCT site_id) AS INTEGER) AS n_sites,
  avg(CAST(is_nondetect AS DOUBLE)) AS nd_frac
FROM results WHERE sample_date IS NOT NULL
GROUP BY ALL"""

MONTHLY_POINT_ESTIMATES_SQL = RESULT_CTES + f"""SELECT chemical, water_type, {_MONTH} AS month_start,
  CAST(count(value_std) AS INTEGER) AS n, CAST(count(DISTINCT site_id) AS INTEGER) AS n_sites,
  avg(CAST(is_nondetect AS DOUBLE)) AS nd_frac,
  avg(value_std) AS mean_value, CAST(median(value_std) AS DOUBLE) AS median_value
FROM results WHERE sample_date IS NOT NULL
GROUP BY ALL HAVING count(value_std) > 0"""

SEASONAL_EFFECT_SQL = RESULT_CTES + f"""SELECT chemical, water_type,
  CAST(count(*) FILTER (WHERE season = 'summer') AS INTEGER) AS n_a,
  CAST(count(*) FILTER (WHERE season = 'winter') AS INTEGER) AS n_b,
  avg(value_std) FILTER (WHERE season = 'summer') - avg(value_std) FILTER (WHERE season = 'winter') AS effect
FROM (SELECT *, {sql_season("sample_date")} AS season FROM results
      WHERE sample_date IS NOT NULL AND value_std IS NOT NULL)
GROUP BY ALL
HAVING count(*) FILTER (WHERE season = 'summer') > 0 AND count(*) FILTER (WHERE season = 'winter') > 0"""

SEASONAL_SAMPLE_COUNTS_SQL = RESULT_CTES + f"""SELECT chemical, water_type, season,
  count(*) AS n_rows, count(value_std) AS n, count(DISTINCT site_id) FILTER (WHERE value_std IS NOT NULL) AS n_sites
FROM (SELECT *, {sql_season("sample_date")} AS season FROM results WHERE sample_date IS NOT NULL)
GROUP BY ALL"""

SITE_MONTHLY_SUMMARY_SQL = RESULT_CTES + f"""SELECT site_id, chemical, {_MONTH} AS month_start,
  CAST(count(value_std) AS INTEGER) AS n, avg(CAST(is_nondetect AS DOUBLE)) AS nd_frac,
  avg(value_std) AS mean_value, CAST(median(value_std) AS DOUBLE) AS median_value
FROM results WHERE sample_date IS NOT NULL
GROUP BY ALL HAVING count(value_std) > 0"""

ANNUAL_SUMMARY_SQL = RESULT_CTES + """SELECT chemical, water_type, CAST(year(sample_date) AS INTEGER) AS year,
  CAST(count(value_std) AS INTEGER) AS n, CAST(count(DISTINCT site_id) AS INTEGER) AS n_sites,
  avg(CAST(is_nondetect AS INTEGER)) AS nd_frac, avg(value_std) AS mean_value,
  CAST(median(value_std) AS DOUBLE) AS median_value
FROM results WHERE sample_date IS NOT NULL GROUP BY ALL HAVING count(value_std) > 0"""

SITE_EXCEEDANCE_COUNTS_SQL = RESULT_CTES + """SELECT site_id, chemical,
  CAST(CASE chemical WHEN 'nitrate' THEN 10 ELSE 0.1 END AS DOUBLE) AS threshold, count(*) AS n,
  count(*) FILTER (value_std > CASE chemical WHEN 'nitrate' THEN 10 ELSE 0.1 END) AS n_exceeding
FROM results WHERE value_std IS NOT NULL GROUP BY ALL"""
