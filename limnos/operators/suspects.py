"""Results far from what their site usually shows, measured by robust scores of logarithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.joins import join_with_hot_keys
from limnos.operators.medians import exact_medians
from limnos.session import checkpointed

SITE_CHEMICAL = ("site_id", "chemical")
SUSPECT_SCORE = 3.5

# Makes the median deviation of normal data comparable to a standard deviation.
NORMAL_SCALE = 0.6745


def suspect_values(results: DataFrame, limit: float = SUSPECT_SCORE) -> DataFrame:
    """Detected values whose score exceeds ``limit``, with the site's usual value and the score.

    The score is the distance of the value's logarithm from the median logarithm of its site and
    analyte, in units of the median distance. A value in the wrong unit is off by a fixed factor, which
    logarithms turn into a fixed distance. Groups whose median distance is zero have no scores.
    """
    detected = F.col("value_std").isNotNull() & (F.col("value_std") > 0) & ~F.col("is_nondetect")
    columns = ["result_id", *SITE_CHEMICAL, "sample_date", "unit_raw", "value_std"]
    values = checkpointed(results.filter(detected).select(*columns, F.ln("value_std").alias("_log")))
    counts = checkpointed(values.groupBy(*SITE_CHEMICAL, "_log").agg(F.count(F.lit(1)).alias("_n")))
    usual = checkpointed(exact_medians(counts, SITE_CHEMICAL, "_log").withColumnRenamed("median_value", "_usual"))
    away = join_with_hot_keys(counts, usual, SITE_CHEMICAL).withColumn("_away", F.abs(F.col("_log") - F.col("_usual")))
    spread = exact_medians(away, SITE_CHEMICAL, "_away").filter("median_value > 0")
    scales = checkpointed(usual.join(spread, list(SITE_CHEMICAL)))
    score = NORMAL_SCALE * (F.col("_log") - F.col("_usual")) / F.col("median_value")
    scored = join_with_hot_keys(values, scales, SITE_CHEMICAL).withColumn("score", score)
    return scored.filter(F.abs("score") > limit).select(
        "result_id", "site_id", "sample_date", "chemical", "unit_raw", "value_std", F.exp("_usual").alias("usual_value"), "score"
    )
