"""Typed loads of staged tab-separated files, with primary-key checks.

A staging run (``run_id``) holds up to four files (sites, results, agg_month,
test_results). Each staged line is split into fields by position; lines of
the wrong width or with a blank required field are dropped (and reported by
:func:`rejected_rows`); the remaining text is cast leniently. A primary key
that repeats within a run rejects that run's whole table, like a key
constraint on a bulk insert. Runs are independent of each other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.functions.fields import TAB, split_fields, sql_split_fields
from limnos.functions.parsing import (
    SQL_BLANK,
    SQL_BLANK_TO_NULL,
    SQL_FLAG,
    SQL_INT,
    SQL_NUMBER,
    SQL_PADDED_DATE,
    SQL_SCRUB_NUMBER,
    blank_to_null,
    is_blank,
    padded_date,
    parse_flag,
    scrub_na_number,
    sql_apply,
    to_int,
    to_number,
)
from limnos.session import checkpointed
from limnos.sources.tables import publish_parquet


class DuplicateKeyError(ValueError):
    """A primary key repeats, so the table load is rejected."""


def _f(i: int) -> Column:
    return F.col("fields")[i]


def _as_given(c: Column) -> Column:
    return c


@dataclass(frozen=True)
class StagedLayout:
    """Field layout and typing rules of one staged table."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    casts: dict

    @property
    def width(self) -> int:
        return len(self.columns)

    def typed_columns(self) -> list[Column]:
        out = []
        for i, c in enumerate(self.columns):
            rule = self.casts.get(c, blank_to_null)
            out.append(rule(_f(i)).alias(c))
        return out

    def field(self, name: str) -> Column:
        return _f(self.columns.index(name))


SITES = StagedLayout(
    name="sites",
    columns=("site_id", "site_name", "lat", "lon", "huc8", "state_fips", "county_fips5", "provider"),
    key=("site_id",),
    required=("site_id",),
    casts={"site_id": _as_given, "site_name": _as_given, "lat": to_number, "lon": to_number},
)

RESULTS = StagedLayout(
    name="results",
    columns=(
        "result_id", "site_id", "sample_date", "chemical", "unit_raw", "value_raw", "rl_raw",
        "detect_condition", "activity_media", "activity_media_sub", "location_type", "is_nondetect",
        "value_for_stats", "water_type", "value_std", "std_unit",
    ),
    key=("result_id",),
    required=("result_id", "site_id"),
    casts={
        "result_id": _as_given,
        "site_id": _as_given,
        "sample_date": padded_date,
        "value_raw": to_number,
        "rl_raw": to_number,
        "is_nondetect": parse_flag,
        "value_for_stats": scrub_na_number,
        "value_std": scrub_na_number,
    },
)

AGG_MONTH = StagedLayout(
    name="agg_month",
    columns=(
        "chemical", "water_type", "month_start", "n", "n_sites", "nd_frac", "mean_value",
        "median_value", "ci_low", "ci_high", "metric",
    ),
    key=("chemical", "water_type", "month_start", "metric"),
    required=("chemical", "water_type", "metric"),
    casts={
        "chemical": _as_given,
        "water_type": _as_given,
        "metric": _as_given,
        "month_start": padded_date,
        "n": to_int,
        "n_sites": to_int,
        "nd_frac": to_number,
        "mean_value": to_number,
        "median_value": to_number,
        "ci_low": to_number,
        "ci_high": to_number,
    },
)

TEST_RESULTS = StagedLayout(
    name="test_results",
    columns=("chemical", "water_type", "test_name", "n_a", "n_b", "effect", "ci_low", "ci_high", "p_value"),
    key=("chemical", "water_type", "test_name"),
    required=("chemical", "water_type", "test_name"),
    casts={
        "chemical": _as_given,
        "water_type": _as_given,
        "test_name": _as_given,
        "n_a": to_int,
        "n_b": to_int,
        "effect": to_number,
        "ci_low": to_number,
        "ci_high": to_number,
        "p_value": to_number,
    },
)

LAYOUTS = {layout.name: layout for layout in (SITES, RESULTS, AGG_MONTH, TEST_RESULTS)}

# Output column order of each typed table (agg_month puts metric after month_start).
TYPED_ORDER = {
    "sites": SITES.columns,
    "results": RESULTS.columns,
    "agg_month": ("chemical", "water_type", "month_start", "metric", "n", "n_sites", "nd_frac",
                  "mean_value", "median_value", "ci_low", "ci_high"),
    "test_results": TEST_RESULTS.columns,
}


def split_staged_lines(staged: DataFrame) -> DataFrame:
    """Fields of every staged line after each file's first line (tab-separated, quote-aware)."""
    return staged.filter(F.col("line_no") >= 2).select(
        "run_id", "table_name", "line_no", split_fields("line", TAB).alias("fields")
    )


def _drop_reason(layout: StagedLayout) -> Column:
    blank = F.lit(False)
    for c in layout.required:
        blank = blank | is_blank(layout.field(c))
    reason = F.when(F.size("fields") != layout.width, F.lit("width")).when(blank, F.lit("blank_key"))
    if layout is AGG_MONTH:
        reason = reason.when(padded_date(layout.field("month_start")).isNull(), F.lit("bad_month"))
    return reason


def candidate_rows(split: DataFrame, layout: StagedLayout) -> DataFrame:
    """Typed rows of one table that pass its width and drop rules, before the key check."""
    rows = split.filter(F.col("table_name") == layout.name).filter(_drop_reason(layout).isNull())
    return rows.select("run_id", "line_no", *layout.typed_columns())


def key_text(layout: StagedLayout) -> Column:
    """The key fields joined by ``|``, dates written ``yyyy-MM-dd``."""
    parts = []
    for c in layout.key:
        col = F.col(c)
        parts.append(F.date_format(col, "yyyy-MM-dd") if c == "month_start" else col)
    return F.concat_ws("|", *parts)


def duplicate_keys(rows: DataFrame, layout: StagedLayout) -> DataFrame:
    """Per run: keys of ``layout`` that occur in two or more of the loadable ``rows``."""
    return (
        rows.groupBy("run_id", *layout.key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select("run_id", F.lit(layout.name).alias("table_name"), key_text(layout).alias("key_text"), "n")
    )


def load_rows(rows: DataFrame, layout: StagedLayout) -> DataFrame:
    """The typed table of every run whose keys are unique; a repeated key rejects the run's table.

    The rejected runs are written first: Spark then knows how few they are, and
    doesn't shuffle the rows by run to leave them out.
    """
    rejected_runs = checkpointed(duplicate_keys(rows, layout).select("run_id").distinct())
    return rows.join(rejected_runs, "run_id", "left_anti").select("run_id", *TYPED_ORDER[layout.name])


def load_table(split: DataFrame, layout: StagedLayout) -> DataFrame:
    """:func:`load_rows` over split lines, which are parsed once."""
    return load_rows(checkpointed(candidate_rows(split, layout)), layout)


def _by_table(value: Callable[[StagedLayout], Column]) -> Column:
    """``value`` of the layout that a staged line belongs to; null for an unknown table."""
    return F.coalesce(*[F.when(F.col("table_name") == layout.name, value(layout)) for layout in LAYOUTS.values()])


def _key_fields(layout: StagedLayout) -> Column:
    """The key fields of a loadable line as an array of texts, dates written ``yyyy-MM-dd``."""
    return F.array(
        *[F.date_format(padded_date(layout.field(c)), "yyyy-MM-dd") if c == "month_start" else layout.field(c) for c in layout.key]
    )


def _key_counts(split: DataFrame) -> DataFrame:
    """Loadable rows per run, table and primary key, in one pass over all tables."""
    return (
        split.where(F.col("table_name").isin(*LAYOUTS) & _by_table(_drop_reason).isNull())
        .groupBy("run_id", "table_name", _by_table(_key_fields).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def all_duplicate_keys(split: DataFrame) -> DataFrame:
    """Repeated primary keys of every table of every run."""
    return _key_counts(split).where("n >= 2").select("run_id", "table_name", F.array_join("key", "|").alias("key_text"), "n")


def rejected_rows(split: DataFrame) -> DataFrame:
    """Staged lines the typed load drops, with the first reason (width, blank_key, bad_month)."""
    return split.select("run_id", "table_name", "line_no", _by_table(_drop_reason).alias("reason")).where("reason IS NOT NULL")


def load_row_counts(staged: DataFrame) -> DataFrame:
    """Rows per run and typed table after the load; 0 for a rejected or absent table.

    Header lines are counted apart, so that a run without any other line is listed too.
    """
    loadable = (F.col("line_no") >= 2) & _by_table(_drop_reason).isNull()
    per_key = (
        staged.select("run_id", "table_name", "line_no", split_fields("line", TAB).alias("fields"))
        .select("run_id", "table_name", F.when(loadable, _by_table(_key_fields)).alias("key"))
        .groupBy("run_id", "table_name", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_table = per_key.groupBy("run_id", "table_name").agg(
        F.when(F.max(F.when(F.col("key").isNotNull(), F.col("n"))) == 1, F.count("key")).otherwise(0).alias("n")
    )
    tables = [
        F.struct(F.lit(name).alias("tbl"), F.coalesce(F.max(F.when(F.col("table_name") == name, F.col("n"))), F.lit(0)).alias("n"))
        for name in LAYOUTS
    ]
    return per_table.groupBy("run_id").agg(F.array(*tables).alias("tables")).select("run_id", F.inline("tables"))


def require_unique_key(df: DataFrame, key: tuple[str, ...], table: str, report: str) -> None:
    """Raise :class:`DuplicateKeyError` when ``key`` repeats in ``df`` (an explicit action).

    All repeated keys are then written with their counts to ``report``, a new version of that table.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    first = repeated.first()
    if first:
        publish_parquet(repeated, report)
        shown = "|".join(str(first[k]) for k in key)
        raise DuplicateKeyError(f"{table}: primary key ({', '.join(key)}) repeats, such as {shown}; all are listed in {report}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the typed loads, over a view ``staged_lines``.

_SQL_RULES = {
    _as_given: "{x}",
    blank_to_null: SQL_BLANK_TO_NULL,
    to_number: SQL_NUMBER,
    to_int: SQL_INT,
    padded_date: SQL_PADDED_DATE,
    parse_flag: SQL_FLAG,
    scrub_na_number: SQL_SCRUB_NUMBER,
}

SPLIT_STAGED_SQL_CTE = (
    "split AS (SELECT run_id, table_name, line_no, "
    + sql_split_fields("line", "chr(9)", "\\t")
    + " AS fields FROM staged_lines WHERE line_no >= 2)"
)


def _sql_field(layout: StagedLayout, name: str) -> str:
    return f"fields[{layout.columns.index(name) + 1}]"


def _sql_reason(layout: StagedLayout) -> str:
    blank = " OR ".join(sql_apply(SQL_BLANK, _sql_field(layout, c)) for c in layout.required)
    out = f"CASE WHEN len(fields) <> {layout.width} THEN 'width' WHEN {blank} THEN 'blank_key'"
    if layout is AGG_MONTH:
        out += f" WHEN ({sql_apply(SQL_PADDED_DATE, _sql_field(layout, 'month_start'))}) IS NULL THEN 'bad_month'"
    return out + " END"


def _sql_candidates(layout: StagedLayout) -> str:
    cols = ", ".join(
        sql_apply(_SQL_RULES[layout.casts.get(c, blank_to_null)], _sql_field(layout, c)) + f" AS {c}"
        for c in layout.columns
    )
    return (
        f"cand_{layout.name} AS (SELECT run_id, line_no, {cols} FROM split "
        f"WHERE table_name = '{layout.name}' AND ({_sql_reason(layout)}) IS NULL)"
    )


def _sql_dups(layout: StagedLayout) -> str:
    key = ", ".join(layout.key)
    text = " || '|' || ".join(
        f"strftime({c}, '%Y-%m-%d')" if c == "month_start" else c for c in layout.key
    )
    return (
        f"dups_{layout.name} AS (SELECT run_id, '{layout.name}' AS table_name, {text} AS key_text, count(*) AS n "
        f"FROM cand_{layout.name} GROUP BY run_id, {key} HAVING count(*) >= 2)"
    )


def _sql_loaded(layout: StagedLayout) -> str:
    return (
        f"loaded_{layout.name} AS (SELECT run_id, {', '.join(TYPED_ORDER[layout.name])} FROM cand_{layout.name} "
        f"WHERE run_id NOT IN (SELECT run_id FROM dups_{layout.name}))"
    )


STAGED_CTES = "WITH " + ",\n".join(
    [SPLIT_STAGED_SQL_CTE]
    + [part for layout in LAYOUTS.values() for part in (_sql_candidates(layout), _sql_dups(layout), _sql_loaded(layout))]
) + "\n"

SPLIT_STAGED_LINES_SQL = f"WITH {SPLIT_STAGED_SQL_CTE}\nSELECT * FROM split"
LOAD_STAGED_SITES_SQL = STAGED_CTES + "SELECT * FROM loaded_sites"
LOAD_STAGED_RESULTS_SQL = STAGED_CTES + "SELECT * FROM loaded_results"
LOAD_STAGED_AGG_MONTH_SQL = STAGED_CTES + "SELECT * FROM loaded_agg_month"
LOAD_STAGED_TEST_RESULTS_SQL = STAGED_CTES + "SELECT * FROM loaded_test_results"
STAGED_DUPLICATE_KEYS_SQL = STAGED_CTES + " UNION ALL ".join(f"SELECT * FROM dups_{n}" for n in LAYOUTS)
STAGED_REJECTED_ROWS_SQL = STAGED_CTES + " UNION ALL ".join(
    f"SELECT run_id, table_name, line_no, {_sql_reason(layout)} AS reason FROM split "
    f"WHERE table_name = '{layout.name}' AND ({_sql_reason(layout)}) IS NOT NULL"
    for layout in LAYOUTS.values()
)
LOAD_ROW_COUNTS_SQL = STAGED_CTES + (
    "SELECT r.run_id, t.tbl, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT run_id FROM staged_lines) r "
    "CROSS JOIN (VALUES " + ", ".join(f"('{n}')" for n in LAYOUTS) + ") t(tbl) "
    "LEFT JOIN (" + " UNION ALL ".join(
        f"SELECT run_id, '{n}' AS tbl, count(*) AS n FROM loaded_{n} GROUP BY run_id" for n in LAYOUTS
    ) + ") c ON c.run_id = r.run_id AND c.tbl = t.tbl"
)
