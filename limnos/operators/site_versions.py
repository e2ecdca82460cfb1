"""Every version of a site's record, and results with the version that was valid when they were retrieved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos.functions.joins import join_with_hot_keys
from limnos.operators.reporting import ENRICHED_COLUMNS
from limnos.operators.sites import SITE_COLUMNS, keep_order_struct, site_master_columns


def site_history(read_sites: DataFrame) -> DataFrame:
    """The versions of each site's master record, with the period ``valid_from`` to ``valid_to``.

    ``read_sites`` carries ``retrieved_at``. Of several records of a site in one pull the first counts, in
    the order of the site master. Pulls in a row that deliver the same content form one version;
    the newest version has no ``valid_to``.
    """
    payload = tuple(c for c in read_sites.columns if c not in ("site_id", "retrieved_at"))
    first = F.min(keep_order_struct(read_sites, payload)).alias("first")
    delivered = (
        read_sites.filter(F.col("site_id").isNotNull())
        .groupBy("site_id", "retrieved_at").agg(first)
        .select("site_id", "retrieved_at", *[F.col(f"first.{c}").alias(c) for c in payload])
    )
    records = site_master_columns(delivered, keep=("retrieved_at",))
    in_time = Window.partitionBy("site_id").orderBy("retrieved_at")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in SITE_COLUMNS])
    versions = records.withColumn("_same", same).filter(~F.col("_same"))
    return versions.select(
        *SITE_COLUMNS, F.col("retrieved_at").alias("valid_from"), F.lead("retrieved_at").over(in_time).alias("valid_to")
    )


def results_with_site_as_of(results: DataFrame, history: DataFrame) -> DataFrame:
    """Every result with the site version whose period holds its ``retrieved_at``; null site fields without one.

    A site has one version per pull at most, so few; stations with very many results are joined where
    their rows are read.
    """
    valid = (F.col("valid_from") <= F.col("retrieved_at")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("retrieved_at"))
    )
    joined = join_with_hot_keys(results, history, "site_id", "left", also=valid)
    return joined.select(*ENRICHED_COLUMNS, "retrieved_at", F.col("valid_from").alias("site_valid_from"))
