"""Buckets of rows to be compared with each other, dealt to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.session import checkpointed


def deal_buckets(members: DataFrame, bucket: str, member: str, per_block: int, per_task: int) -> DataFrame:
    """Rows of ``members`` whose ``bucket`` another row shares, with the ``task`` and the ``part`` that they fall to.

    A part is a whole bucket, or two blocks of a bucket with more than ``per_block`` rows. Any
    two members of a bucket meet in at least one part, and a part lies in one task. Tasks have about
    ``per_task`` rows each. Rows without a bucket are left out.
    """
    blocks = F.ceil(F.count("*") / per_block)
    shared = members.groupBy(bucket).agg(F.count("*").alias("_members"), blocks.alias("_blocks")).where("_members > 1")
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    dealt = checkpointed(
        members.join(shared, bucket)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("part", F.xxhash64(bucket, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_members", "_blocks", "_own", "_other")
    )
    tasks = max(1, -(-dealt.count() // per_task))
    return dealt.withColumn("task", F.pmod(F.col("part"), F.lit(tasks)))
