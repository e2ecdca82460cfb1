"""Column expressions that turn raw export text into typed values.

Every function takes and returns a :class:`pyspark.sql.Column`, so the rules
stay inside whole-stage codegen and compose with ``select``/``withColumn``.
All parsing is lenient: text that does not follow a rule becomes null
instead of raising, which keeps jobs alive under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that portal exports use for "no value" (the default NA strings of the
# pandas CSV reader). Matching is exact and case-sensitive; nothing is trimmed.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# White space allowed around a numeral: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"
_WS = r"[ \t\n\r\f\x0B]"

# A decimal numeral: optional sign, digits with at most one point, optional
# exponent, surrounding white space allowed.
DECIMAL_PATTERN = rf"^{_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*\z"

# An integer: optional sign and digits, surrounding white space allowed.
INTEGER_PATTERN = rf"^{_WS}*[+-]?[0-9]+{_WS}*\z"

# A calendar date written year-month-day with unpadded month and day allowed.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A padded yyyy-MM-dd date, optionally followed by a space and a time of day.
PADDED_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)

# Texts that mean "true" in a staged non-detect flag (after trim and lower).
TRUE_FLAG_TOKENS = ("1", "true", "t", "yes", "y", "nd", "nondetect", "non-detect")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens=NA_TOKENS) -> Column:
    """Null when the text is null or exactly one of ``tokens``; else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def to_number(c: Column | str) -> Column:
    """Double from a decimal numeral, else null (``<0.01``, ``1,000``, ``ND``)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.btrim(c, F.lit(WHITESPACE)).try_cast("double"))


def to_int(c: Column | str) -> Column:
    """32-bit integer from an optionally signed digit run, else null (``12.0`` is null)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.btrim(c, F.lit(WHITESPACE)).try_cast("int"))


def loose_date(c: Column | str) -> Column:
    """Date from ``yyyy-M-d`` text forming a real date, else null."""
    c = _col(c)
    return F.when(c.rlike(LOOSE_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def padded_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, optionally with a time of day, else null."""
    c = _col(c)
    return F.when(
        c.rlike(PADDED_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-space text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^ *\z")


def blank_to_null(c: Column | str) -> Column:
    """Null when the text is empty or only spaces; else unchanged."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def parse_flag(c: Column | str) -> Column:
    """Boolean from a staged flag: trimmed, lower-cased text in the true list; never null."""
    c = _col(c)
    return F.lower(F.trim(F.coalesce(c, F.lit("")))).isin(*TRUE_FLAG_TOKENS)


def scrub_na_number(c: Column | str) -> Column:
    """Lower-case, delete every ``nan`` then every ``na``, read as a number.

    So ``1na2`` gives 12, ``NaN`` gives null and ``2.5E-2`` gives 0.025.
    """
    c = _col(c)
    scrubbed = F.replace(F.replace(F.lower(c), F.lit("nan"), F.lit("")), F.lit("na"), F.lit(""))
    return to_number(blank_to_null(scrubbed))


def unit_key(c: Column | str) -> Column:
    """Normalized unit text: lower-cased, spaces removed, empty when null."""
    c = _col(c)
    return F.replace(F.lower(F.coalesce(c, F.lit(""))), F.lit(" "), F.lit(""))


def zero_fill(c: Column | str, width: int) -> Column:
    """Left-pad with ``0`` to ``width`` characters; null counts as empty; never truncates."""
    c = F.coalesce(_col(c), F.lit(""))
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def county_fips5(state: Column | str, county: Column | str) -> Column:
    """Five-digit county code: state padded to 2, county padded to 3, concatenated."""
    return F.concat(zero_fill(state, 2), zero_fill(county, 3))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


# Season of a month, years pooled: December to February is winter and June to
# August is summer; every other month is "other".
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)


def season_label(d: Column | str) -> Column:
    """``winter``, ``summer`` or ``other`` by calendar month; null date gives null."""
    m = F.month(_col(d))
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m.isin(*WINTER_MONTHS), F.lit("winter"))
        .when(m.isin(*SUMMER_MONTHS), F.lit("summer"))
        .otherwise(F.lit("other"))
    )


# Water-type keywords, matched as substrings of the lower-cased text, in order:
# the first class whose keyword appears wins.
WATER_TYPE_KEYWORDS = (
    ("groundwater", ("ground", "well", "spring", "aquifer")),
    ("surface_water", ("surface", "stream", "river", "lake", "reservoir", "wetland", "estuar")),
)


def water_type(*texts: Column | str, keywords=WATER_TYPE_KEYWORDS, default: str = "unknown") -> Column:
    """Classify by keywords found in the lower-cased texts joined by spaces (null as empty)."""
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(_col(t), F.lit("")) for t in texts]))
    expr = None
    for label, words in keywords:
        # One alternation per label keeps the joined text to one use per label:
        # the generated code stays small enough for the JIT when filters are
        # pushed down and the expression is inlined.
        cond = joined.rlike("|".join(_regex_literal(w) for w in words))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _regex_literal(word: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in word)


def sql_text_list(values) -> str:
    """A SQL list of string literals, for reference SQL over the same rules."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# The same rules as SQL expression templates (DuckDB dialect), used by the
# reference queries that tests compare the Spark jobs with. ``{x}`` is the
# column or expression to apply them to.
SQL_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SQL_MISSING = "CASE WHEN {x} IN (" + sql_text_list(NA_TOKENS) + ") THEN NULL ELSE {x} END"
SQL_NUMBER = (
    "CASE WHEN regexp_matches({x}, '" + DECIMAL_PATTERN + "') "
    "THEN TRY_CAST(trim({x}, " + SQL_WHITESPACE + ") AS DOUBLE) END"
)
SQL_INT = (
    "CASE WHEN regexp_matches({x}, '" + INTEGER_PATTERN + "') "
    "THEN TRY_CAST(trim({x}, " + SQL_WHITESPACE + ") AS INTEGER) END"
)
SQL_LOOSE_DATE = (
    "CASE WHEN regexp_matches({x}, '" + LOOSE_DATE_PATTERN + "') "
    "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
)
SQL_PADDED_DATE = (
    "CASE WHEN regexp_matches({x}, '" + PADDED_DATE_PATTERN + "') "
    "THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END"
)
SQL_UNIT_KEY = "replace(lower(coalesce({x}, '')), ' ', '')"
SQL_BLANK = "({x} IS NULL OR regexp_matches({x}, '^ *\\z'))"
SQL_BLANK_TO_NULL = "CASE WHEN " + SQL_BLANK + " THEN NULL ELSE {x} END"
SQL_FLAG = "lower(trim(coalesce({x}, ''))) IN (" + sql_text_list(TRUE_FLAG_TOKENS) + ")"
SQL_SCRUB_NUMBER = SQL_NUMBER.replace(
    "{x}", "CASE WHEN " + SQL_BLANK.replace("{x}", "replace(replace(lower({x}), 'nan', ''), 'na', '')")
    + " THEN NULL ELSE replace(replace(lower({x}), 'nan', ''), 'na', '') END"
)


def sql_apply(template: str, x: str) -> str:
    """Fill a SQL rule template with the column or expression ``x``."""
    return template.replace("{x}", x)


def sql_zero_fill(x: str, width: int) -> str:
    return f"lpad(coalesce({x}, ''), greatest(length(coalesce({x}, '')), {width})::INTEGER, '0')"


def sql_season(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN month({x}) IN ({', '.join(map(str, WINTER_MONTHS))}) THEN 'winter' "
        f"WHEN month({x}) IN ({', '.join(map(str, SUMMER_MONTHS))}) THEN 'summer' ELSE 'other' END"
    )


def sql_water_type(*texts: str) -> str:
    joined = "lower(" + " || ' ' || ".join(f"coalesce({t}, '')" for t in texts) + ")"
    whens = " ".join(
        f"WHEN regexp_matches({joined}, '{'|'.join(words)}') THEN '{label}'" for label, words in WATER_TYPE_KEYWORDS
    )
    return f"CASE {whens} ELSE 'unknown' END"
