"""Cleaning of result rows: parse, flag, classify and standardize.

The functions are ``DataFrame -> DataFrame`` steps that compose with
``df.transform``. They are narrow transformations (no shuffle), so Catalyst
fuses them into the scan's codegen stage and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import (
    SQL_LOOSE_DATE,
    SQL_MISSING,
    SQL_NUMBER,
    SQL_UNIT_KEY,
    loose_date,
    missing_to_null,
    sql_apply,
    sql_water_type,
    to_number,
    unit_key,
    water_type,
)
from limnos.sources.raw import read_raw_results

TIDY_COLUMNS = (
    "result_id",
    "site_id",
    "sample_date",
    "chemical",
    "unit_raw",
    "value_raw",
    "rl_raw",
    "detect_condition",
    "activity_media",
    "activity_media_sub",
    "location_type",
    "is_nondetect",
    "value_for_stats",
    "water_type",
)
RESULT_COLUMNS = TIDY_COLUMNS + ("value_std", "std_unit")

# Unit rules per analyte, first match wins: a unit-key substring and the
# divisor that brings the value to the standard basis. The alternate basis
# (nitrate as NO3, phosphate as PO4) is the first rule of each analyte.
NITRATE_AS_NO3_FACTOR = 4.4268
PHOSPHATE_AS_PO4_FACTOR = 3.066
UNIT_RULES = {
    "nitrate": (("asno3", NITRATE_AS_NO3_FACTOR), ("asn", 1.0)),
    "ortho": (("aspo4", PHOSPHATE_AS_PO4_FACTOR), ("asp", 1.0)),
}
STANDARD_UNITS = {"nitrate": "mg/L as N", "ortho": "mg/L as P"}
ALTERNATE_BASIS_KEYS = {"nitrate": "asno3", "ortho": "aspo4"}

NONDETECT_TEXT = "not detected"


def parse_results(read: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flagged and classified rows of :func:`read_raw_results` output, no drop.

    Columns named in ``keep`` are carried through after the parsed ones.
    """
    value_raw = to_number("value_text")
    rl_raw = to_number("rl_text")
    nondetect = F.lower(F.coalesce(F.col("detect_condition"), F.lit(""))).contains(NONDETECT_TEXT)
    return (
        read.select(
            "result_id",
            "site_id",
            loose_date("sample_date_text").alias("sample_date"),
            "chemical",
            "unit_raw",
            value_raw.alias("value_raw"),
            rl_raw.alias("rl_raw"),
            "detect_condition",
            "activity_media",
            "activity_media_sub",
            "location_type",
            nondetect.alias("is_nondetect"),
            *keep,
        )
        .withColumn(
            "value_for_stats",
            F.when(F.col("is_nondetect") & F.col("rl_raw").isNotNull(), F.col("rl_raw") / 2.0).otherwise(
                F.col("value_raw")
            ),
        )
        .withColumn("water_type", water_type("activity_media_sub", "location_type", "activity_media"))
        .select(*TIDY_COLUMNS, *keep)
    )


def tidy_results(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed result rows that have both a result id and a site id; repeats stay."""
    parsed = parse_results(read_raw_results(raw, keep), keep)
    return parsed.filter(F.col("result_id").isNotNull() & F.col("site_id").isNotNull())


def is_alternate_basis(chemical="chemical", unit="unit_raw"):
    """True for rows expressed on the alternate basis (nitrate as NO3, phosphate as PO4)."""
    key = unit_key(unit)
    cond = F.lit(False)
    for chem, needle in ALTERNATE_BASIS_KEYS.items():
        cond = cond | ((F.col(chemical) == chem) & key.contains(needle))
    return cond


def standardize_units(df: DataFrame) -> DataFrame:
    """Add ``value_std`` (value on the N or P basis) and ``std_unit`` per analyte."""
    key = unit_key("unit_raw")
    value = F.col("value_for_stats")
    std = None
    for chem, rules in UNIT_RULES.items():
        chem_expr = None
        for needle, factor in rules:
            v = value if factor == 1.0 else value / F.lit(factor)
            chem_expr = F.when(key.contains(needle), v) if chem_expr is None else chem_expr.when(key.contains(needle), v)
        cond = F.col("chemical") == chem
        std = F.when(cond, chem_expr) if std is None else std.when(cond, chem_expr)
    unit = None
    for chem, label in STANDARD_UNITS.items():
        cond = F.col("chemical") == chem
        unit = F.when(cond, F.lit(label)) if unit is None else unit.when(cond, F.lit(label))
    return df.withColumn("value_std", std.cast("double")).withColumn("std_unit", unit)


def standardize(tidy: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Known water type, alternate basis removed, values standardized: the results table."""
    return (
        tidy.filter(F.col("water_type") != "unknown")
        .filter(~is_alternate_basis())
        .transform(standardize_units)
        .select(*RESULT_COLUMNS, *keep)
    )


def build_results(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The standardized results table (16 columns) from raw result rows, with the raw columns in ``keep``."""
    return standardize(tidy_results(raw, keep), keep)


def latest_result_versions(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One raw row per non-missing result id: latest ``retrieved_at``, then source file, then line.

    With ``per``, one row for each result id and value of these columns.

    Uses a ``max(struct)`` aggregate rather than a window, so a result id that
    repeats many times is combined map-side and never lands whole in one task.
    """
    rid = missing_to_null(F.col("result_identifier"))
    order = ["retrieved_at", "source_file", "line_no"]
    payload = [c for c in raw.columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("best")
    return (
        raw.filter(rid.isNotNull())
        .groupBy(rid.alias("_rid"), *[F.col(c).alias(f"_per_{c}") for c in per])
        .agg(best)
        .select(*[F.col(f"best.{c}").alias(c) for c in raw.columns])
    )


def merge_results_latest(raw: DataFrame) -> DataFrame:
    """Results table built from each result id's latest version, with its ``retrieved_at``.

    A result whose latest version fails a cleaning rule is absent even when an
    older version would pass. The output is keyed by ``result_id``.
    """
    return build_results(latest_result_versions(raw), keep=("retrieved_at",))


def drop_reasons(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row with the first cleaning rule that drops it, or ``kept``."""
    parsed = parse_results(read_raw_results(raw, keep), keep)
    reason = (
        F.when(F.col("result_id").isNull() | F.col("site_id").isNull(), F.lit("missing_id"))
        .when(F.col("water_type") == "unknown", F.lit("unknown_water_type"))
        .when(is_alternate_basis(), F.lit("alternate_basis"))
        .otherwise(F.lit("kept"))
    )
    return parsed.withColumn("reason", reason)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the cleaning rules, over a view ``wq_results_raw``.
# ``RESULT_CTES`` defines read_results, parsed_results, tidy_results and
# results; query SQL elsewhere appends its SELECT to it.


def _m(col: str) -> str:
    return sql_apply(SQL_MISSING, col)


_READ_COLS = ",\n    ".join(
    [
        f"{_m('result_identifier')} AS result_id",
        f"{_m('monitoring_location_identifier')} AS site_id",
        f"{_m('activity_start_date')} AS sample_date_text",
        "analyte AS chemical",
        f"{_m('result_measure_unit_code')} AS unit_raw",
        f"{_m('result_measure_value')} AS value_text",
        f"{_m('detection_limit_value')} AS rl_text",
        f"{_m('result_detection_condition_text')} AS detect_condition",
        f"{_m('activity_media_name')} AS activity_media",
        f"{_m('activity_media_subdivision_name')} AS activity_media_sub",
        f"{_m('monitoring_location_type_name')} AS location_type",
        "source_file",
        "line_no",
    ]
)

READ_RESULTS_SQL_CTE = f"read_results AS (\n  SELECT\n    {_READ_COLS}\n  FROM wq_results_raw\n)"

PARSE_RESULTS_SQL_CTE = f"""parsed_results AS (
  SELECT result_id, site_id, {sql_apply(SQL_LOOSE_DATE, "sample_date_text")} AS sample_date, chemical, unit_raw,
    {sql_apply(SQL_NUMBER, "value_text")} AS value_raw, {sql_apply(SQL_NUMBER, "rl_text")} AS rl_raw,
    detect_condition, activity_media, activity_media_sub, location_type,
    contains(lower(coalesce(detect_condition, '')), '{NONDETECT_TEXT}') AS is_nondetect
  FROM read_results
),
classified_results AS (
  SELECT *,
    CASE WHEN is_nondetect AND rl_raw IS NOT NULL THEN rl_raw / 2.0 ELSE value_raw END AS value_for_stats,
    {sql_water_type("activity_media_sub", "location_type", "activity_media")} AS water_type,
    {sql_apply(SQL_UNIT_KEY, "unit_raw")} AS unit_key
  FROM parsed_results
)"""

SQL_ALTERNATE_BASIS = " OR ".join(
    f"(chemical = '{chem}' AND contains(unit_key, '{needle}'))" for chem, needle in ALTERNATE_BASIS_KEYS.items()
)


def _sql_value_std() -> str:
    parts = []
    for chem, rules in UNIT_RULES.items():
        inner = " ".join(
            f"WHEN contains(unit_key, '{needle}') THEN value_for_stats" + ("" if f == 1.0 else f" / {f!r}")
            for needle, f in rules
        )
        parts.append(f"WHEN chemical = '{chem}' THEN CASE {inner} END")
    return "CASE " + " ".join(parts) + " END"


def _sql_std_unit() -> str:
    return "CASE " + " ".join(f"WHEN chemical = '{c}' THEN '{u}'" for c, u in STANDARD_UNITS.items()) + " END"


RESULT_CTES = f"""WITH {READ_RESULTS_SQL_CTE},
{PARSE_RESULTS_SQL_CTE},
tidy_results AS (
  SELECT * FROM classified_results WHERE result_id IS NOT NULL AND site_id IS NOT NULL
),
results AS (
  SELECT {", ".join(TIDY_COLUMNS)},
    CAST({_sql_value_std()} AS DOUBLE) AS value_std, {_sql_std_unit()} AS std_unit, unit_key
  FROM tidy_results
  WHERE water_type <> 'unknown' AND NOT ({SQL_ALTERNATE_BASIS})
)
"""

READ_RAW_RESULTS_SQL = f"WITH {READ_RESULTS_SQL_CTE}\nSELECT * FROM read_results"
TIDY_RESULTS_SQL = RESULT_CTES + f"SELECT {', '.join(TIDY_COLUMNS)} FROM tidy_results"
BUILD_RESULTS_SQL = RESULT_CTES + f"SELECT {', '.join(RESULT_COLUMNS)} FROM results"
MERGE_RESULTS_LATEST_SQL = BUILD_RESULTS_SQL.replace(
    "FROM wq_results_raw",
    "FROM (SELECT * FROM wq_results_raw WHERE " + _m("result_identifier") + " IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY result_identifier "
    "ORDER BY retrieved_at DESC, source_file DESC, line_no DESC) = 1)",
).replace("    source_file,\n    line_no\n", "    source_file,\n    line_no,\n    retrieved_at\n").replace(
    "    detect_condition, activity_media, activity_media_sub, location_type,\n",
    "    detect_condition, activity_media, activity_media_sub, location_type, retrieved_at,\n",
).replace(
    f"SELECT {', '.join(RESULT_COLUMNS)} FROM results", f"SELECT {', '.join(RESULT_COLUMNS)}, retrieved_at FROM results"
).replace(
    f"  SELECT {', '.join(TIDY_COLUMNS)},\n    CAST(", f"  SELECT {', '.join(TIDY_COLUMNS)}, retrieved_at,\n    CAST("
)
