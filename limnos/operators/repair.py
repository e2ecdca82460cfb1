"""Repair of hand-made headerless exports: split, skip blanks, fold overflow, check width.

Exports of the reporting views come back without a header and sometimes with
unquoted delimiters inside site names. Each physical line is split with its
file's own delimiter; lines whose fields are all blank are skipped; in a
``results_enriched`` export, surplus fields are folded back into
``site_name``. A file with any line of another width is rejected whole and
reported; the others are named by their layout's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.functions.fields import delimiter_char, split_fields, sql_split_fields

# Column names of each export layout, in file order.
EXPORT_HEADERS = {
    "results_enriched": (
        "result_id", "site_id", "site_name", "lat", "lon", "huc8", "state_fips", "county_fips5",
        "provider", "sample_date", "chemical", "water_type", "location_type", "activity_media",
        "activity_media_sub", "is_nondetect", "value_for_stats", "value_std", "std_unit", "rl_raw",
        "detect_condition",
    ),
    "monthly_summary": (
        "chemical", "water_type", "month_start", "metric", "n", "n_sites", "nd_frac", "mean_value",
        "median_value", "ci_low", "ci_high",
    ),
    "test_results": ("chemical", "water_type", "test_name", "n_a", "n_b", "effect", "ci_low", "ci_high", "p_value"),
}

# Layout whose surplus fields are folded into one field, and that field's index.
OVERFLOW_LAYOUT = "results_enriched"
OVERFLOW_INDEX = 2
OVERFLOW_JOINER = ","


def expected_width(layout: Column) -> Column:
    expr = None
    for name, cols in EXPORT_HEADERS.items():
        expr = F.when(layout == name, F.lit(len(cols))) if expr is None else expr.when(layout == name, F.lit(len(cols)))
    return expr


def export_fields() -> Column:
    """Fields of an export line with its file's delimiter; an empty line gives no fields."""
    return F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(
        split_fields("line", delimiter_char("delimiter"))
    )


def split_export_lines(lines: DataFrame) -> DataFrame:
    """Fields of every export line (``file_path``, ``line_no``, ``fields``)."""
    return lines.select("file_path", "line_no", export_fields().alias("fields"))


def is_blank_row(fields: Column) -> Column:
    """True when there are no fields or every field is empty or white space, Unicode's included."""
    return ~F.exists(fields, lambda x: x.rlike(r"(?U)[^\s\x1c-\x1f]"))


def fold_overflow(fields: Column, width: Column, index: int = OVERFLOW_INDEX, joiner: str = OVERFLOW_JOINER) -> Column:
    """Join the fields from ``index`` on so that exactly ``width`` remain."""
    extra = F.size(fields) - width
    head = F.slice(fields, 1, index)
    merged = F.array_join(F.slice(fields, index + 1, extra + 1), joiner)
    tail = F.slice(fields, index + 2 + extra, width - index - 1)
    return F.when(extra > 0, F.concat(head, F.array(merged), tail)).otherwise(fields)


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Non-blank export lines with overflow folded, their width and the expected width."""
    split = lines.select("file_path", "line_no", "layout", export_fields().alias("fields"))
    width = expected_width(F.col("layout"))
    fields = F.when(F.col("layout") == OVERFLOW_LAYOUT, fold_overflow(F.col("fields"), width)).otherwise(
        F.col("fields")
    )
    return (
        split.filter(~is_blank_row(F.col("fields")))
        .select("file_path", "line_no", "layout", fields.alias("fields"), width.alias("expected"))
        .withColumn("n_fields", F.size("fields"))
    )


def repair_export_rejects(lines: DataFrame) -> DataFrame:
    """Per rejected file: its first bad line, that line's width, the expected width and first fields."""
    bad = repaired_lines(lines).filter(F.col("n_fields") != F.col("expected"))
    first = bad.groupBy("file_path").agg(
        F.min(F.struct("line_no", "n_fields", "expected", "fields")).alias("b")
    )
    return first.select(
        "file_path",
        F.col("b.line_no").alias("line_no"),
        F.col("b.n_fields").cast("int").alias("n_fields"),
        F.col("b.expected").cast("int").alias("expected"),
        F.slice(F.col("b.fields"), 1, 6).alias("first_fields"),
    )


def repair_exports(lines: DataFrame) -> DataFrame:
    """Repaired rows of every file that can be repaired, with their layout's ``header``."""
    rep = repaired_lines(lines)
    rejected = rep.filter(F.col("n_fields") != F.col("expected")).select("file_path").distinct()
    headers = F.create_map(
        *[x for name, cols in EXPORT_HEADERS.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    )
    return rep.join(rejected, "file_path", "left_anti").select(
        "file_path", "line_no", "layout", headers[F.col("layout")].alias("header"), "fields"
    )


def apply_headers(repaired: DataFrame, layout: str) -> DataFrame:
    """The repaired rows of one layout as named text columns."""
    cols = EXPORT_HEADERS[layout]
    return repaired.filter(F.col("layout") == layout).select(
        *[F.col("fields")[i].alias(c) for i, c in enumerate(cols)]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the repair reports, over a view ``export_lines``.

_SQL_FIELDS = (
    "CASE WHEN line = '' THEN []::VARCHAR[] "
    "WHEN delimiter = ',' THEN " + sql_split_fields("line", "','", ",") + " "
    "WHEN delimiter = ';' THEN " + sql_split_fields("line", "';'", ";") + " "
    "WHEN delimiter = '\\t' OR delimiter = chr(9) THEN " + sql_split_fields("line", "chr(9)", "\\t") + " END"
)
_SQL_WIDTH = "CASE " + " ".join(f"WHEN layout = '{n}' THEN {len(c)}" for n, c in EXPORT_HEADERS.items()) + " END"

SPLIT_EXPORT_LINES_SQL = f"SELECT file_path, line_no, {_SQL_FIELDS} AS fields FROM export_lines"

REPAIR_EXPORT_REJECTS_SQL = f"""WITH s AS (
  SELECT file_path, line_no, layout, {_SQL_FIELDS} AS fields, {_SQL_WIDTH} AS expected FROM export_lines
), nb AS (
  SELECT * FROM s WHERE len(list_filter(fields, lambda x: regexp_matches(x, '\\S'))) > 0
), folded AS (
  SELECT file_path, line_no, expected,
    CASE WHEN layout = '{OVERFLOW_LAYOUT}' AND len(fields) > expected
      THEN list_concat(fields[1:{OVERFLOW_INDEX}],
                       [array_to_string(fields[{OVERFLOW_INDEX + 1}:{OVERFLOW_INDEX + 1} + len(fields) - expected], '{OVERFLOW_JOINER}')],
                       fields[{OVERFLOW_INDEX + 2} + len(fields) - expected:])
      ELSE fields END AS fields
  FROM nb
), bad AS (
  SELECT *, len(fields) AS n_fields FROM folded WHERE len(fields) <> expected
)
SELECT file_path, line_no, CAST(n_fields AS INTEGER) AS n_fields, CAST(expected AS INTEGER) AS expected,
  fields[1:6] AS first_fields
FROM bad QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1"""
