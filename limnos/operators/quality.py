"""Data-quality reports and audits over raw rows, the results table and the site master.

Each report is a grouped aggregate or an anti/left join, so it runs as
ordinary Spark shuffles: partial aggregation absorbs hot keys (a station with
a large share of the rows), and AQE splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import (
    SQL_LOOSE_DATE,
    SQL_MISSING,
    SQL_NUMBER,
    loose_date,
    missing_to_null,
    sql_apply,
    to_number,
    unit_key,
)
from limnos.operators.cleaning import (
    NITRATE_AS_NO3_FACTOR,
    PHOSPHATE_AS_PO4_FACTOR,
    RESULT_COLUMNS,
    RESULT_CTES,
    SQL_ALTERNATE_BASIS,
    drop_reasons,
    is_alternate_basis,
)
from limnos.operators.sites import READ_SITES_SQL_CTE, SITES_SQL_CTE

# Raw columns that say where and when a row was delivered, not what it holds.
DELIVERY_COLUMNS = ("source_file", "line_no", "batch_id", "retrieved_at")


def orphan_results(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Results whose site id matches no site of the master (exact, case-sensitive)."""
    return results.join(sites.select("site_id"), "site_id", "left_anti").select(*RESULT_COLUMNS)


def orphan_site_counts(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Per unknown site id: its number of result rows."""
    return orphan_results(results, sites).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))


def qa_orphan_sites(results: DataFrame, sites: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` unknown sites with the most results, most first (a top-k report)."""
    return orphan_site_counts(results, sites).orderBy(F.desc("n"), F.asc("site_id")).limit(k)


def qa_duplicate_result_ids(results: DataFrame) -> DataFrame:
    """Result ids occurring in two or more rows, with their row counts."""
    return results.groupBy("result_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def qa_date_coverage(results: DataFrame) -> DataFrame:
    """Earliest and latest sample date and the number of results (null dates counted)."""
    return results.agg(
        F.min("sample_date").alias("min_date"),
        F.max("sample_date").alias("max_date"),
        F.count(F.lit(1)).alias("n_results"),
    )


def chemical_date_coverage(results: DataFrame) -> DataFrame:
    """Per analyte: earliest and latest sample date and the number of results."""
    return results.groupBy("chemical").agg(
        F.min("sample_date").alias("min_date"),
        F.max("sample_date").alias("max_date"),
        F.count(F.lit(1)).alias("n_results"),
    )


def site_date_coverage(results: DataFrame) -> DataFrame:
    """Per site: first and last sample date, rows and dated rows."""
    return results.groupBy("site_id").agg(
        F.min("sample_date").alias("first_date"),
        F.max("sample_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_results"),
        F.count("sample_date").alias("n_dated"),
    )


def qa_unit_counts(results: DataFrame) -> DataFrame:
    """Results per analyte and standard unit, by analyte then count descending."""
    return (
        results.groupBy("chemical", "std_unit")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("chemical", F.desc("n"), "std_unit")
    )


def qa_nondetect_rate(results: DataFrame) -> DataFrame:
    """Non-detect share and row count per analyte and water type, by count descending."""
    return (
        results.groupBy("chemical", "water_type")
        .agg(F.avg(F.col("is_nondetect").cast("double")).alias("nd_frac_calc"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "chemical", "water_type")
    )


def qa_nondetect_counts(results: DataFrame) -> DataFrame:
    """Rows per analyte and non-detect flag, by analyte then flag."""
    return (
        results.groupBy("chemical", "is_nondetect")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("chemical", "is_nondetect")
    )


def nondetect_value_overrides(results: DataFrame) -> DataFrame:
    """Non-detects whose reported value was replaced by half the reporting limit."""
    return results.filter(
        F.col("is_nondetect") & F.col("value_raw").isNotNull() & F.col("rl_raw").isNotNull()
    ).select("result_id", "site_id", "chemical", "sample_date", "value_raw", "rl_raw", "value_for_stats")


def unparsed_measure_values(read: DataFrame) -> DataFrame:
    """Present measurement texts that are not numbers, with counts per analyte."""
    bad = F.col("value_text").isNotNull() & to_number("value_text").isNull()
    return read.filter(bad).groupBy("chemical", "value_text").agg(F.count(F.lit(1)).alias("n"))


def unparsed_sample_dates(read: DataFrame) -> DataFrame:
    """Present sample-date texts that are not accepted as dates, with counts."""
    bad = F.col("sample_date_text").isNotNull() & loose_date("sample_date_text").isNull()
    return read.filter(bad).groupBy("sample_date_text").agg(F.count(F.lit(1)).alias("n"))


def water_type_counts(tidy: DataFrame) -> DataFrame:
    """Rows and distinct sites per analyte and water type, ``unknown`` included."""
    per_site = tidy.groupBy("chemical", "water_type", "site_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy("chemical", "water_type").agg(
        F.sum("_n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_sites")
    )


def unit_standardization_audit(results: DataFrame) -> DataFrame:
    """Per analyte and normalized unit: rows, rows with a value, rows with a standardized value."""
    return (
        results.withColumn("unit_key", unit_key("unit_raw"))
        .groupBy("chemical", "unit_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("value_for_stats").alias("n_with_value"),
            F.count("value_std").alias("n_standardized"),
        )
    )


def dropped_results_audit(raw: DataFrame) -> DataFrame:
    """Raw rows per analyte and the first cleaning rule that drops them (or ``kept``)."""
    return drop_reasons(raw).groupBy("chemical", "reason").agg(F.count(F.lit(1)).alias("n"))


def alternate_basis_rows(tidy: DataFrame, results: DataFrame) -> DataFrame:
    """Rows dropped as NO3/PO4-basis duplicates, their N/P-basis value and whether a twin remains."""
    dropped = tidy.filter((F.col("water_type") != "unknown") & is_alternate_basis())
    factor = F.when(F.col("chemical") == "nitrate", F.lit(NITRATE_AS_NO3_FACTOR)).when(
        F.col("chemical") == "ortho", F.lit(PHOSPHATE_AS_PO4_FACTOR)
    )
    twins = (
        results.filter(F.col("sample_date").isNotNull())
        .select("chemical", "site_id", "sample_date")
        .distinct()
        .withColumn("_twin", F.lit(True))
    )
    return (
        dropped.join(twins, ["chemical", "site_id", "sample_date"], "left")
        .select(
            "result_id",
            "site_id",
            "sample_date",
            "chemical",
            "unit_raw",
            "value_raw",
            (F.col("value_raw") / factor).alias("value_basis"),
            F.coalesce(F.col("_twin"), F.lit(False)).alias("has_twin"),
        )
    )


def result_revisions(raw: DataFrame) -> DataFrame:
    """Result ids delivered with differing content, with row, version and retrieval counts."""
    rid = missing_to_null(F.col("result_identifier"))
    content = [c for c in raw.columns if c not in DELIVERY_COLUMNS]
    versions = (
        raw.filter(rid.isNotNull())
        .groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("retrieved_at").alias("_first"),
            F.max("retrieved_at").alias("_last"),
        )
    )
    return (
        versions.groupBy(F.col("result_identifier").alias("result_id"))
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_retrieved"),
            F.max("_last").alias("last_retrieved"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (null equal to null) with two or more copies."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("source_file", "line_no", "copies")
    )


def retrieval_lag_summary(raw: DataFrame) -> DataFrame:
    """Per analyte and pull month: rows, dated rows and the sampling-to-retrieval delay in days."""
    sample_date = loose_date(missing_to_null(F.col("activity_start_date")))
    lag = F.datediff(F.to_date("retrieved_at"), sample_date)
    return (
        raw.select(
            F.col("analyte").alias("chemical"),
            F.trunc(F.to_date("retrieved_at"), "month").alias("retrieved_month"),
            lag.alias("_lag"),
        )
        .groupBy("chemical", "retrieved_month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("_lag").alias("n_dated"),
            F.max("_lag").cast("int").alias("max_lag_days"),
            F.median("_lag").cast("double").alias("median_lag_days"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reports, over the raw views.

RESULTS_AND_SITES_CTES = (
    RESULT_CTES.rstrip() + ",\n" + READ_SITES_SQL_CTE + ",\n" + SITES_SQL_CTE + "\n"
)
_ORPHANS = "SELECT r.* FROM results r WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = r.site_id)"

ORPHAN_RESULTS_SQL = RESULTS_AND_SITES_CTES + f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({_ORPHANS})"
QA_ORPHAN_SITES_SQL = RESULTS_AND_SITES_CTES + f"SELECT site_id, count(*) AS n FROM ({_ORPHANS}) GROUP BY site_id ORDER BY n DESC, site_id LIMIT 50"
QA_DUPLICATE_RESULT_IDS_SQL = RESULT_CTES + "SELECT result_id, count(*) AS n FROM results GROUP BY result_id HAVING count(*) > 1"
QA_DATE_COVERAGE_SQL = RESULT_CTES + "SELECT min(sample_date) AS min_date, max(sample_date) AS max_date, count(*) AS n_results FROM results"
CHEMICAL_DATE_COVERAGE_SQL = RESULT_CTES + (
    "SELECT chemical, min(sample_date) AS min_date, max(sample_date) AS max_date, count(*) AS n_results FROM results GROUP BY chemical"
)
SITE_DATE_COVERAGE_SQL = RESULT_CTES + (
    "SELECT site_id, min(sample_date) AS first_date, max(sample_date) AS last_date, count(*) AS n_results, "
    "count(sample_date) AS n_dated FROM results GROUP BY site_id"
)
QA_UNIT_COUNTS_SQL = RESULT_CTES + "SELECT chemical, std_unit, count(*) AS n FROM results GROUP BY ALL ORDER BY chemical, n DESC"
QA_NONDETECT_RATE_SQL = RESULT_CTES + (
    "SELECT chemical, water_type, avg(CAST(is_nondetect AS DOUBLE)) AS nd_frac_calc, count(*) AS n "
    "FROM results GROUP BY ALL ORDER BY n DESC"
)
QA_NONDETECT_COUNTS_SQL = RESULT_CTES + (
    "SELECT chemical, is_nondetect, count(*) AS n FROM results GROUP BY ALL ORDER BY chemical, is_nondetect"
)
NONDETECT_VALUE_OVERRIDES_SQL = RESULT_CTES + (
    "SELECT result_id, site_id, chemical, sample_date, value_raw, rl_raw, value_for_stats FROM results "
    "WHERE is_nondetect AND value_raw IS NOT NULL AND rl_raw IS NOT NULL"
)
UNPARSED_MEASURE_VALUES_SQL = RESULT_CTES + (
    f"SELECT chemical, value_text, count(*) AS n FROM read_results "
    f"WHERE value_text IS NOT NULL AND ({sql_apply(SQL_NUMBER, 'value_text')}) IS NULL GROUP BY ALL"
)
UNPARSED_SAMPLE_DATES_SQL = RESULT_CTES + (
    f"SELECT sample_date_text, count(*) AS n FROM read_results "
    f"WHERE sample_date_text IS NOT NULL AND ({sql_apply(SQL_LOOSE_DATE, 'sample_date_text')}) IS NULL GROUP BY ALL"
)
WATER_TYPE_COUNTS_SQL = RESULT_CTES + (
    "SELECT chemical, water_type, count(*) AS n, count(DISTINCT site_id) AS n_sites FROM tidy_results GROUP BY ALL"
)
UNIT_STANDARDIZATION_AUDIT_SQL = RESULT_CTES + (
    "SELECT chemical, unit_key, count(*) AS n, count(value_for_stats) AS n_with_value, "
    "count(value_std) AS n_standardized FROM results GROUP BY ALL"
)
DROPPED_RESULTS_AUDIT_SQL = RESULT_CTES + f"""SELECT chemical, reason, count(*) AS n FROM (
  SELECT chemical, CASE WHEN result_id IS NULL OR site_id IS NULL THEN 'missing_id'
    WHEN water_type = 'unknown' THEN 'unknown_water_type'
    WHEN {SQL_ALTERNATE_BASIS} THEN 'alternate_basis' ELSE 'kept' END AS reason
  FROM classified_results) GROUP BY ALL"""
ALTERNATE_BASIS_ROWS_SQL = RESULT_CTES + f"""SELECT t.result_id, t.site_id, t.sample_date, t.chemical, t.unit_raw, t.value_raw,
  t.value_raw / CASE t.chemical WHEN 'nitrate' THEN {NITRATE_AS_NO3_FACTOR!r} WHEN 'ortho' THEN {PHOSPHATE_AS_PO4_FACTOR!r} END AS value_basis,
  EXISTS (SELECT 1 FROM results r WHERE r.chemical = t.chemical AND r.site_id = t.site_id AND r.sample_date = t.sample_date) AS has_twin
FROM tidy_results t
WHERE t.water_type <> 'unknown' AND ({SQL_ALTERNATE_BASIS.replace("chemical", "t.chemical").replace("unit_key", "t.unit_key")})"""
EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT source_file, line_no, count(*) AS copies FROM wq_results_raw GROUP BY ALL HAVING count(*) >= 2"
)
RETRIEVAL_LAG_SUMMARY_SQL = f"""SELECT chemical, retrieved_month, count(*) AS n_rows, count(lag) AS n_dated,
  CAST(max(lag) AS INTEGER) AS max_lag_days, CAST(median(lag) AS DOUBLE) AS median_lag_days
FROM (SELECT analyte AS chemical, CAST(date_trunc('month', retrieved_at) AS DATE) AS retrieved_month,
  datediff('day', {sql_apply(SQL_LOOSE_DATE, sql_apply(SQL_MISSING, 'activity_start_date'))}, CAST(retrieved_at AS DATE)) AS lag
  FROM wq_results_raw)
GROUP BY ALL"""

# Raw columns that carry a result's content (all but the delivery columns).
RAW_RESULT_CONTENT_COLUMNS = (
    "result_identifier", "analyte", "organization_identifier", "monitoring_location_identifier",
    "monitoring_location_type_name", "activity_start_date", "activity_start_time", "activity_media_name",
    "activity_media_subdivision_name", "characteristic_name", "result_measure_value", "result_measure_unit_code",
    "result_detection_condition_text", "detection_limit_value", "detection_limit_unit", "result_comment_text",
    "provider_name",
)
RESULT_REVISIONS_SQL = f"""SELECT result_identifier AS result_id, sum(n) AS n_rows, count(*) AS n_versions,
  min(first_at) AS first_retrieved, max(last_at) AS last_retrieved
FROM (SELECT {", ".join(RAW_RESULT_CONTENT_COLUMNS)}, count(*) AS n, min(retrieved_at) AS first_at, max(retrieved_at) AS last_at
      FROM wq_results_raw WHERE {sql_apply(SQL_MISSING, "result_identifier")} IS NOT NULL
      GROUP BY {", ".join(RAW_RESULT_CONTENT_COLUMNS)})
GROUP BY result_identifier HAVING count(*) >= 2"""
