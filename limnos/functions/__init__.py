"""Scalar column functions: parsing, codes, units, seasons and keyed draws."""

from limnos.functions.parsing import (
    NA_TOKENS,
    blank_to_null,
    county_fips5,
    is_blank,
    loose_date,
    missing_to_null,
    month_start,
    padded_date,
    parse_flag,
    scrub_na_number,
    season_label,
    to_int,
    to_number,
    unit_key,
    water_type,
    zero_fill,
)

__all__ = [
    "NA_TOKENS",
    "blank_to_null",
    "county_fips5",
    "is_blank",
    "loose_date",
    "missing_to_null",
    "month_start",
    "padded_date",
    "parse_flag",
    "scrub_na_number",
    "season_label",
    "to_int",
    "to_number",
    "unit_key",
    "water_type",
    "zero_fill",
]
