"""Connected components of a graph given as pairs of ids, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.session import checkpointed


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Join every pair (a, b) with the smallest b of its a."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``pairs``.

    ``pairs`` has two id columns of one type. The result has ``id`` and
    ``component`` for each id that a pair of two different ids names. Pairs with
    a null are ignored.

    Each pass hangs the neighbours of every id on the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing moves. A pass only
    aggregates and joins, so no component has to fit in one task, and the number
    of passes grows with the logarithm of a component's diameter. Every pass is
    written to the checkpoint folder.
    """
    first, second = pairs.columns
    edges = checkpointed(
        pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where((F.col(first) != F.col(second)) & F.col(first).isNotNull() & F.col(second).isNotNull())
        .distinct()
    )
    known = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", F.col("b").alias("component")).distinct()
            )
        known = state
        both = edges.union(edges.select("b", "a"))
        larger = (
            _to_smallest(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        hung = _to_smallest(larger)
        edges = checkpointed(
            hung.select("a", F.col("least").alias("b"))
            .union(hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
