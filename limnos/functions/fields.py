"""Quote-aware splitting of delimited text lines into arrays of fields.

A line splits at its delimiter. A field that starts with a double quote runs
to the next double quote that is not doubled; its value is the text inside,
with doubled quotes made single and delimiters kept, and any text after the
closing quote up to the next delimiter is appended. A double quote anywhere
else is an ordinary character, and spaces are kept.

The split is one ``regexp_extract_all`` over the line with the delimiter
appended (so every field ends with a delimiter) followed by a ``transform``
that unquotes, both JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# The two characters backslash and t, as users type a tab delimiter.
TYPED_TAB = "\\t"

# Possessive, as Java would recurse once for each character of a greedy group.
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'


def delimiter_char(typed: Column | str) -> Column:
    """The delimiter a user typed, with the two characters ``\\t`` meaning a tab."""
    typed = F.col(typed) if isinstance(typed, str) else typed
    return F.when(typed == F.lit(TYPED_TAB), F.lit(TAB)).otherwise(typed)


def _field_pattern(delim: Column) -> Column:
    """Pattern of one field and the delimiter after it, for a delimiter of any length."""
    quoted = F.concat(F.lit("\\Q"), delim, F.lit("\\E"))
    plain = F.concat(F.lit("(?:(?!"), quoted, F.lit(").)*+"))
    return F.concat(F.lit('(?s)((?:"(?:[^"]++|"")*+"'), plain, F.lit("|"), plain, F.lit("))"), quoted)


def _unquote(field: Column) -> Column:
    return F.when(
        field.rlike(_QUOTED_FIELD),
        F.concat(
            F.replace(F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, _QUOTED_FIELD, 2),
        ),
    ).otherwise(field)


def split_fields(line: Column | str, delim: str | Column) -> Column:
    """Array of fields of ``line``; an empty line gives one empty field.

    ``delim`` is a literal delimiter or a column holding each row's delimiter.
    """
    line = F.col(line) if isinstance(line, str) else line
    delim = F.lit(delim) if isinstance(delim, str) else delim
    return F.transform(F.regexp_extract_all(F.concat(line, delim), _field_pattern(delim), 1), _unquote)


def sql_split_fields(line: str, delim_sql_char: str, delim_class: str) -> str:
    """Reference SQL (DuckDB) of :func:`split_fields` for one single-character delimiter.

    ``delim_sql_char`` is a SQL expression of the delimiter and
    ``delim_class`` its regular-expression form (``,`` or ``\\t``).
    """
    pattern = f'((?:"(?:[^"]|"")*"[^{delim_class}]*|[^{delim_class}]*)){delim_class}'
    unquote = (
        "CASE WHEN regexp_matches(f, '^\"((?:[^\"]|\"\")*)\"(.*)$') "
        "THEN replace(regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"(.*)$', 1), '\"\"', '\"') "
        "|| regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"(.*)$', 2) ELSE f END"
    )
    return (
        f"list_transform(regexp_extract_all({line} || {delim_sql_char}, '{pattern}', 1), lambda f: {unquote})"
    )
