"""What each pull changes in the merged results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.operators.cleaning import RESULT_COLUMNS, drop_reasons, latest_result_versions, standardize_units
from limnos.sources import raw as raw_src

CONTENT_COLUMNS = tuple(c for c in RESULT_COLUMNS if c != "result_id")
# Raw columns that decide which version is the latest and what it holds.
VERSION_COLUMNS = ("retrieved_at", *raw_src.LINEAGE_COLUMNS, *[source for _, source in raw_src.RESULT_COLUMNS])


def pulled_versions(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The latest version of each result id, with its cleaned row as ``content``; null if a cleaning rule drops it.

    With ``per``, there is one version for each id and value of these columns.
    """
    # Long texts that no result holds, such as comments, would make up most of what is shuffled.
    read = raw.select(*[c for c in raw.columns if c in (*VERSION_COLUMNS, *per)])
    cleaned = standardize_units(drop_reasons(latest_result_versions(read, per), keep=("retrieved_at",)))
    return cleaned.select(
        "result_id", "retrieved_at", F.when(F.col("reason") == "kept", F.struct(*CONTENT_COLUMNS)).alias("content")
    )


def results_change_feed(raw: DataFrame) -> DataFrame:
    """Every insert, update and delete in the merged results table, by result id and time of retrieval.

    A pull decides about all ids that it holds, so the state after a pull is its own latest version
    of an id. A version that a cleaning rule drops takes the result out of the table.
    """
    in_time = Window.partitionBy("result_id").orderBy("retrieved_at")
    steps = pulled_versions(raw, per=("retrieved_at",)).withColumn("before", F.lag("content").over(in_time))
    kind = (
        F.when(F.col("before").isNull() & F.col("content").isNotNull(), "insert")
        .when(F.col("before").isNotNull() & F.col("content").isNull(), "delete")
        .when(~F.col("before").eqNullSafe(F.col("content")), "update")
    )
    changes = steps.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
    row = F.coalesce("content", "before")
    return changes.select(F.col("retrieved_at").alias("changed_at"), "change_type", "result_id", row.alias("row")).select(
        "changed_at", "change_type", "result_id", "row.*"
    )
