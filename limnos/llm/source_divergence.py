"""How differently the sources of a language use words.

Terms are runs of letters. A translate table turns a text into lower-case terms with
blanks between them in one pass; splitting and counting are then single calls. Each
language keeps the terms that enough of its documents hold. A source's smoothed shares
of these terms are compared with those of every other source, and with those of the
whole language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.session import checkpointed

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Occurrences added to each term, so that a term that a source lacks has a share too.
ADDED_COUNT = 5
#: Shares are whole numbers of this part of one.
SHARE_UNITS = 1_000_000_000

#: A-Z become a-z, other ASCII characters than letters become blanks, the rest stays.
LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
# Terms of single documents that a task holds before it adds them up.
_ENTRIES = 500_000
# Shares that a task compares at a time.
_CELLS = 4_000_000


def _added_up(groups: list[pa.Array], rows: list[int], terms: list[bytes], counts: list[int]) -> pa.RecordBatch:
    table = pa.table(
        {
            "lang": groups[0].take(pa.array(rows, pa.int64())),
            "source": groups[1].take(pa.array(rows, pa.int64())),
            "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n": pa.array(counts, pa.int64()),
        }
    )
    summed = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return pa.RecordBatch.from_arrays(
        [summed[name].combine_chunks() for name in ("lang", "source", "term", "n_sum", "n_count")],
        names=["lang", "source", "term", "n", "documents"],
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [batch.column(0), batch.column(1)]
        rows, terms, counts = [], [], []
        for row, text in enumerate(batch.column(2).cast(pa.binary())):
            frequencies = Counter(text.as_py().translate(LETTERS).split())
            terms.extend(frequencies.keys())
            counts.extend(frequencies.values())
            rows.extend([row] * len(frequencies))
            if len(terms) > _ENTRIES:
                yield _added_up(groups, rows, terms, counts)
                rows, terms, counts = [], [], []
        if terms:
            yield _added_up(groups, rows, terms, counts)


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, exact for any counts."""
    units = F.lit(SHARE_UNITS).cast("decimal(10,0)") * (n + ADDED_COUNT)
    return F.call_function("div", units, total + ADDED_COUNT * terms) + 1


def _distances(rows: pa.Table) -> pa.Table:
    """Sum of the share differences of each two sources, over the terms of one slot.

    A row without a term holds the share that its source gives to the terms it lacks.
    """
    source = rows["source"].combine_chunks().dictionary_encode()
    term = rows["term"].combine_chunks().dictionary_encode()
    names, row_source = source.dictionary, source.indices.to_numpy()
    row_term = term.indices.fill_null(-1).to_numpy()
    value = rows["share"].to_numpy()
    lacking = row_term < 0
    absent = np.zeros(len(names), dtype=np.int64)
    absent[row_source[lacking]] = value[lacking]
    shares = np.repeat(absent[:, None], len(term.dictionary), axis=1)
    shares[row_source[~lacking], row_term[~lacking]] = value[~lacking]
    distances = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table(
        {
            "lang": pa.repeat(rows["lang"][0], len(one)),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "value": pa.array(distances[one, other], pa.int64()),
        }
    )


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    Reads ``text``, ``lang`` and ``source`` of ``documents``; nulls are empty texts, and
    other columns don't matter. Repeated rows count each time. An empty table gives no rows.

    A language keeps the terms that at least ``least_documents`` of its documents hold. Part
    ``pair`` has a row for each source and each other source of the language, with the sum of
    the differences between their shares of all kept terms. Part ``term`` has the kept terms
    of which the source has a greater share than its language, ``top_terms`` at most. ``rank``
    counts from the greatest value, equal values in the order of the items. A source without
    terms takes part too; a language with a single source has no pairs.

    Counts are added up per document batch before the shuffle. Terms are dealt to tasks, each
    of which compares all sources over its own terms, so the work grows with the sources'
    terms and no task holds a whole language.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = checkpointed(
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    kept = checkpointed(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    occurring = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    totals = occurring.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = checkpointed(
        texts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )
    shares = checkpointed(
        occurring.join(sources, ["lang", "source"]).select(
            "lang", "source", "term",
            share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        )
    )

    slots = sources.groupBy("lang").agg(F.ceil(F.count("*") * F.max("terms") / _CELLS).alias("slots"))
    slots = slots.withColumn("slots", F.greatest("slots", F.lit(1)))
    absent = sources.join(slots, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"),
    )
    present = shares.join(slots, "lang").select(
        "lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.col("slots")).alias("slot")
    )
    pairs = (
        present.unionByName(absent)
        .groupBy("lang", "slot")
        .applyInArrow(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    marking = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marking)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between all sources of a corpus, by language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
