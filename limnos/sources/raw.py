"""Raw portal exports: result and site rows as text, with short column names.

The raw tables hold one row per line of an export file, every measurement
still text. These readers pick the columns the jobs use by name, turn the
portal's missing-value tokens into nulls and give the columns short names.
Nothing is inferred: a text stays byte for byte unless it is a missing token.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.parsing import missing_to_null


class MissingColumnError(ValueError):
    """A required raw column is absent from the input schema."""


# Short name -> raw column name, for result exports, in output order.
RESULT_COLUMNS = (
    ("result_id", "result_identifier"),
    ("site_id", "monitoring_location_identifier"),
    ("sample_date_text", "activity_start_date"),
    ("chemical", "analyte"),
    ("unit_raw", "result_measure_unit_code"),
    ("value_text", "result_measure_value"),
    ("rl_text", "detection_limit_value"),
    ("detect_condition", "result_detection_condition_text"),
    ("activity_media", "activity_media_name"),
    ("activity_media_sub", "activity_media_subdivision_name"),
    ("location_type", "monitoring_location_type_name"),
)
RESULT_REQUIRED = (
    "result_identifier",
    "monitoring_location_identifier",
    "activity_start_date",
    "result_measure_value",
    "detection_limit_value",
)

# Short name -> raw column name, for site exports, in output order.
SITE_COLUMNS = (
    ("site_id", "monitoring_location_identifier"),
    ("site_name", "monitoring_location_name"),
    ("lat_text", "latitude_measure"),
    ("lon_text", "longitude_measure"),
    ("huc8", "huc_eight_digit_code"),
    ("state_code", "state_code"),
    ("county_code", "county_code"),
    ("provider", "provider_name"),
)
SITE_REQUIRED = (
    "monitoring_location_identifier",
    "latitude_measure",
    "longitude_measure",
    "state_code",
    "county_code",
)

# File bookkeeping columns every raw row carries.
LINEAGE_COLUMNS = ("source_file", "line_no")

# Portal CSV header -> raw column name, for reading export files directly.
PORTAL_HEADERS = {
    "ResultIdentifier": "result_identifier",
    "MonitoringLocationIdentifier": "monitoring_location_identifier",
    "ActivityStartDate": "activity_start_date",
    "ActivityStartTime/Time": "activity_start_time",
    "ResultMeasure/MeasureUnitCode": "result_measure_unit_code",
    "ResultMeasureValue": "result_measure_value",
    "DetectionQuantitationLimitMeasure/MeasureValue": "detection_limit_value",
    "DetectionQuantitationLimitMeasure/MeasureUnitCode": "detection_limit_unit",
    "ResultDetectionConditionText": "result_detection_condition_text",
    "ActivityMediaName": "activity_media_name",
    "ActivityMediaSubdivisionName": "activity_media_subdivision_name",
    "MonitoringLocationTypeName": "monitoring_location_type_name",
    "OrganizationIdentifier": "organization_identifier",
    "CharacteristicName": "characteristic_name",
    "ResultCommentText": "result_comment_text",
    "ProviderName": "provider_name",
    "MonitoringLocationName": "monitoring_location_name",
    "LatitudeMeasure": "latitude_measure",
    "LongitudeMeasure": "longitude_measure",
    "HorizontalCoordinateReferenceSystemDatumName": "horizontal_datum",
    "HUCEightDigitCode": "huc_eight_digit_code",
    "StateCode": "state_code",
    "CountyCode": "county_code",
}


def require_columns(columns: Iterable[str], required: Sequence[str], what: str) -> None:
    """Raise :class:`MissingColumnError` if ``columns`` lacks a required one."""
    present = set(columns)
    absent = [c for c in required if c not in present]
    if absent:
        raise MissingColumnError(f"{what}: required column(s) absent: {', '.join(absent)}")


def _text_or_null(df: DataFrame, raw: str):
    if raw in df.columns:
        return missing_to_null(F.col(raw).cast("string"))
    return F.lit(None).cast("string")


def read_raw_results(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result export rows with short names and missing tokens as nulls.

    One row per input row; repeated rows stay. Fails when a required column is
    absent; an absent optional column reads as null. Raw columns named in
    ``keep`` are carried through unchanged at the end.
    """
    require_columns(raw.columns, RESULT_REQUIRED + ("analyte",) + LINEAGE_COLUMNS, "result export")
    cols = [_text_or_null(raw, src).alias(dst) for dst, src in RESULT_COLUMNS if dst != "chemical"]
    cols.insert(3, F.col("analyte").cast("string").alias("chemical"))
    cols += [F.col("source_file").cast("string"), F.col("line_no").cast("bigint")]
    cols += [F.col(k) for k in keep]
    return raw.select(*cols)


def read_raw_sites(*sources: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Site export rows from one or more sources, with short names.

    Sources are combined by column name. A required column must be present in
    at least one source; where a source lacks a column it reads as null. Raw columns
    named in ``keep`` are carried through unchanged at the end.
    """
    if not sources:
        raise ValueError("read_raw_sites needs at least one source")
    seen: set[str] = set()
    for s in sources:
        seen.update(s.columns)
    require_columns(seen, SITE_REQUIRED + ("analyte",) + LINEAGE_COLUMNS, "site export")
    parts = []
    for s in sources:
        cols = [_text_or_null(s, src).alias(dst) for dst, src in SITE_COLUMNS]
        cols += [
            F.col("analyte").cast("string") if "analyte" in s.columns else F.lit(None).cast("string").alias("analyte"),
            F.col("source_file").cast("string"),
            F.col("line_no").cast("bigint"),
            *keep,
        ]
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
