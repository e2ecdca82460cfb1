"""Delimited text: portal CSV scans and headed TSV/CSV exports that round-trip.

Exports are written by Spark's CSV writer as a folder of part files, each
starting with the header line (Spark's reader skips every part's header).
Values are pre-formatted as text so the files read like the original
exports: null is empty, booleans are ``True``/``False``, dates ``yyyy-MM-dd``
and doubles in the shortest round-trip form with Python-style exponents
(``1e-05``, ``0.0001``, ``12340000.0``). A field holding the delimiter, a
double quote or a line break is quoted with inner quotes doubled, so reading
a file back with :func:`read_delimited` gives the same values.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.session import checkpointed
from limnos.sources.raw import PORTAL_HEADERS, MissingColumnError, require_columns

def python_float_text(c: Column) -> Column:
    """Text of a double as Python's ``repr`` writes it (``1e-05``, ``12340000.0``); null stays null.

    That is the shortest text that reads back as the same double, which the JVM's own text is not.
    Each different value of a batch is written once.
    """

    @F.arrow_udf("string")
    def shortest(values: pa.Array) -> pa.Array:
        different = values.dictionary_encode()
        texts = pa.array([repr(value) for value in different.dictionary.to_pylist()], pa.string())
        return pa.DictionaryArray.from_arrays(different.indices, texts).cast(pa.string())

    return shortest(c.cast("double"))


def export_text_columns(df: DataFrame) -> DataFrame:
    """Every column as export text (booleans ``True``/``False``, Python-style doubles)."""

    def text(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return python_float_text(c)
        if isinstance(field.dataType, T.BooleanType):
            return F.when(c, F.lit("True")).when(~c, F.lit("False"))
        if isinstance(field.dataType, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")

    return df.select(*[text(field).alias(field.name) for field in df.schema.fields])


WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, path: str, sep: str) -> int:
    """Write ``df`` as headed delimited text at a new ``path`` (fails if it exists); the number of rows written."""
    written = Observation()
    rows = export_text_columns(df).observe(written, F.count(F.lit(1)).alias("n"))
    rows.write.mode("errorifexists").options(**WRITE_OPTIONS).option("sep", sep).csv(path)
    return written.get.get("n", 0)


def read_delimited(spark: SparkSession, path: str, sep: str, columns: list[str]) -> DataFrame:
    """Read headed delimited text written by :func:`write_delimited`, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


PORTAL_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _portal_columns(first_line: str) -> list[str]:
    """Raw column names of a portal file's header line."""
    return [PORTAL_HEADERS.get(c, c) for c in next(csv.reader([first_line.strip("\ufeff")]), [])]


def _header_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file`` and first line ``header`` of every file that has a line, found in one scan."""
    lines = spark.read.text(paths).where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("id"))
    return checkpointed(lines.groupBy("file").agg(F.min_by("value", "id").alias("header")))


def _require_lines(spark: SparkSession, paths: list[str], headers: DataFrame) -> None:
    """Raise if a file isn't among ``headers`` because it has no line at all."""
    files = spark.read.text(paths).inputFiles()
    if not files:
        raise FileNotFoundError(f"no portal files in {', '.join(paths)}")
    if headers.count() < len(files):
        # The two lists write the slashes of local paths differently.
        name = lambda file: unquote(file).replace("file:///", "file:/")
        filled = {name(row.file) for row in headers.select("file").toLocalIterator()}
        empty = [file for file in map(name, files) if file not in filled]
        raise MissingColumnError(f"no header line in {', '.join(empty[:10])} ({len(empty)} files)")


def scan_portal_csv(spark: SparkSession, paths: list[str], analyte: str, required: Sequence[str]) -> DataFrame:
    """Rows of headed portal CSV exports as text, with raw column names, ``analyte``, ``source_file`` and ``line_no``.

    ``paths`` are files or folders of files. Columns are matched by name in each
    file, so files may order them differently, and a column that some file lacks is
    null in its rows. A file without one of the ``required`` columns, or without a
    header line, raises :class:`MissingColumnError` before any row is read.

    A first scan finds the header line of every file. A second one reads all rows by position, and the
    places of each file's columns are joined to them, so the number of jobs doesn't depend on the
    number of files. Quoted line breaks are kept, so a file is read by one task. ``line_no``
    increases in line order within a file, but it isn't the physical line number. Missing-value
    tokens are left as they are.
    """
    files = _header_lines(spark, paths)
    _require_lines(spark, paths, files)
    # Portal files have few different header lines, however many files there are.
    layouts = files.groupBy("header").agg(F.min("file").alias("file")).collect()
    columns = {layout.header: _portal_columns(layout.header) for layout in layouts}
    for layout in layouts:
        require_columns(columns[layout.header], required, unquote(layout.file))
    names = sorted({name for header in columns.values() for name in header} & set(PORTAL_HEADERS.values()))
    places = spark.createDataFrame(
        [(line, [header.index(n) if n in header else -1 for n in names]) for line, header in columns.items()],
        "header string, places array<int>",
    )
    fields = [f"field_{i}" for i in range(max(map(len, columns.values())))]
    rows = (
        spark.read.schema(", ".join(f"{f} string" for f in fields))
        .option("header", "true")
        .options(**PORTAL_OPTIONS)
        .csv(paths)
        .select(
            F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file"),
            F.input_file_name().alias("source_file"), F.monotonically_increasing_id().alias("line_no"),
        )
    )
    values = [F.when(F.col("places")[i] >= 0, F.get("fields", F.col("places")[i])).alias(n) for i, n in enumerate(names)]
    unlisted = F.raise_error(F.concat(F.lit("portal file added while reading: "), "source_file")).cast("array<int>")
    # The places are one short row a file, so the rows themselves stay where they are read.
    placed = rows.join(F.broadcast(files.join(places, "header")), "file", "left").withColumn("places", F.coalesce("places", unlisted))
    return placed.select(*values, F.lit(analyte).alias("analyte"), "source_file", "line_no")
