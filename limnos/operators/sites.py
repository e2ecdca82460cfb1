"""The site master: one record per site id, first delivery wins.

Site files repeat sites across analytes and pulls. The master keeps, for each
site id, the first record in (analyte, source file, line) order, whole: later
records never fill its nulls. The choice is a ``min(struct)`` aggregate, which
combines map-side, so a site delivered very many times is never gathered into
one task, and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import SQL_MISSING, SQL_NUMBER, county_fips5, sql_apply, sql_zero_fill, to_number
from limnos.sources.raw import SITE_COLUMNS as RAW_SITE_COLUMNS

SITE_COLUMNS = ("site_id", "site_name", "lat", "lon", "huc8", "state_fips", "county_fips5", "provider")

# Analytes in the order their site files are read; other analytes follow, by name.
ANALYTE_ORDER = ("nitrate", "ortho")

# Raw site attributes that make up a site's delivered version.
VERSION_COLUMNS = ("site_name", "lat_text", "lon_text", "huc8", "state_code", "county_code", "provider")


def analyte_rank(c: Column | str = "analyte") -> Column:
    """Position of the analyte in the reading order (unknown analytes last)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, name in enumerate(ANALYTE_ORDER):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(len(ANALYTE_ORDER)))


def keep_order_struct(df: DataFrame, payload: tuple[str, ...]) -> Column:
    """Struct ordered by (analyte rank, analyte, source file, line) followed by ``payload``."""
    return F.struct(
        analyte_rank("analyte").alias("_rank"),
        F.col("analyte").alias("_analyte"),
        F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
        *[F.col(c) for c in payload],
    )


def first_site_records(read_sites: DataFrame) -> DataFrame:
    """The first raw record of every non-null site id, with its lineage columns."""
    payload = tuple(c for c in read_sites.columns if c != "site_id")
    first = F.min(keep_order_struct(read_sites, payload)).alias("first")
    return (
        read_sites.filter(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(first)
        .select("site_id", *[F.col(f"first.{c}").alias(c) for c in payload])
    )


def site_master_columns(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw site records to the eight master columns with parsed coordinates, and those in ``keep``."""
    return records.select(
        "site_id",
        "site_name",
        to_number("lat_text").alias("lat"),
        to_number("lon_text").alias("lon"),
        "huc8",
        F.col("state_code").alias("state_fips"),
        county_fips5("state_code", "county_code").alias("county_fips5"),
        "provider",
        *keep,
    )


def build_sites(read_sites: DataFrame) -> DataFrame:
    """Site master from :func:`limnos.sources.raw.read_raw_sites` rows; keyed by ``site_id``."""
    return site_master_columns(first_site_records(read_sites))


def site_duplicates(read_sites: DataFrame) -> DataFrame:
    """Sites delivered two or more times, their distinct versions and the kept record."""
    rows = read_sites.filter(F.col("site_id").isNotNull())
    # Versions are reduced per (site, version texts) first, then counted per
    # site; grouping treats null as equal to null.
    per_version = rows.groupBy("site_id", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min(keep_order_struct(rows, ())).alias("_first")
    )
    return (
        per_version.groupBy("site_id")
        .agg(
            F.sum("_n").alias("n_records"),
            F.count(F.lit(1)).alias("n_variants"),
            F.min("_first").alias("_first"),
        )
        .filter(F.col("n_records") >= 2)
        .select(
            "site_id",
            F.col("n_records").cast("bigint"),
            F.col("n_variants").cast("bigint"),
            F.col("_first._source_file").alias("kept_source_file"),
            F.col("_first._line_no").alias("kept_line_no"),
        )
    )


def sites_missing_coordinates(sites: DataFrame) -> DataFrame:
    """Master sites whose latitude or longitude is missing or unparsable."""
    return sites.filter(F.col("lat").isNull() | F.col("lon").isNull()).select("site_id", "site_name", "lat", "lon")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``wq_sites_raw``: ``SITE_CTES`` defines
# read_sites and sites; query SQL elsewhere appends its SELECT to it.

_SITE_READ = ",\n    ".join(
    [sql_apply(SQL_MISSING, raw) + f" AS {short}" for short, raw in RAW_SITE_COLUMNS]
    + ["analyte", "source_file", "line_no"]
)
_SQL_RANK = "CASE " + " ".join(f"WHEN analyte = '{a}' THEN {i}" for i, a in enumerate(ANALYTE_ORDER)) + (
    f" ELSE {len(ANALYTE_ORDER)} END"
)

READ_SITES_SQL_CTE = f"read_sites AS (\n  SELECT\n    {_SITE_READ}\n  FROM wq_sites_raw\n)"

SITES_SQL_CTE = f"""site_first AS (
  SELECT * FROM read_sites WHERE site_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY {_SQL_RANK}, analyte, source_file, line_no) = 1
),
sites AS (
  SELECT site_id, site_name, {sql_apply(SQL_NUMBER, "lat_text")} AS lat, {sql_apply(SQL_NUMBER, "lon_text")} AS lon,
    huc8, state_code AS state_fips, {sql_zero_fill("state_code", 2)} || {sql_zero_fill("county_code", 3)} AS county_fips5,
    provider, source_file, line_no
  FROM site_first
)"""

SITE_CTES = f"WITH {READ_SITES_SQL_CTE},\n{SITES_SQL_CTE}\n"

READ_RAW_SITES_SQL = f"WITH {READ_SITES_SQL_CTE}\nSELECT * FROM read_sites"
BUILD_SITES_SQL = SITE_CTES + f"SELECT {', '.join(SITE_COLUMNS)} FROM sites"
SITES_MISSING_COORDINATES_SQL = SITE_CTES + "SELECT site_id, site_name, lat, lon FROM sites WHERE lat IS NULL OR lon IS NULL"
SITE_DUPLICATES_SQL = SITE_CTES + f"""SELECT r.site_id, count(*) AS n_records,
  count(DISTINCT ({", ".join(f"coalesce(r.{c}, chr(0) || 'null')" for c in VERSION_COLUMNS)}, {", ".join(f"r.{c} IS NULL" for c in VERSION_COLUMNS)})) AS n_variants,
  any_value(f.source_file) AS kept_source_file, any_value(f.line_no) AS kept_line_no
FROM read_sites r JOIN site_first f USING (site_id)
WHERE r.site_id IS NOT NULL
GROUP BY r.site_id HAVING count(*) >= 2"""
