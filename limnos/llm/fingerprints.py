"""Classes of documents whose 64-bit fingerprints differ in few bits.

A bit of a fingerprint is set if most shingles of the text have it in their hash, so
similar texts get similar fingerprints. Two fingerprints that differ in at most 4 bits
share at least 4 of their 8 bytes, each in its place. Lists of fingerprints by the bytes in
three places retrieve candidates. Each pair's shared bytes are tallied; pairs with fewer than 4
go, and the differing bits of the others are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from limnos.functions.joins import join_with_hot_keys
from limnos.llm.buckets import deal_buckets
from limnos.functions.components import connected_components
from limnos.session import checkpointed

SHINGLE_WORDS = 4
HASH_SEED = 42
MOST_DIFFERING_BITS = 4
BYTES = 8
LEAST_SHARED_BYTES = BYTES - MOST_DIFFERING_BITS

#: A-Z become a-z; all other bytes stay.
LOWER_CASE = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))

# Fingerprints of a list that are compared in one go, and rows in a task.
_BLOCK = 4096
_TASK_ROWS = 500_000
# Lists up to this length are compared side by side, longer ones one by one.
_SHORT_LIST = 32
_HASHES = 1 << 17
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH_BITS = np.uint64(0x8080808080808080)


def byte_places() -> list[tuple[int, int, int]]:
    """Triples of byte places such that any four places contain one of them.

    The places form three groups. A triple lies in one group, or has two places in one group
    and the third in the next. That makes 20 triples, where all four-place lists would be 70.
    """
    group = [place % 3 for place in range(BYTES)]
    return [
        places
        for places in combinations(range(BYTES), 3)
        if sorted(group[place] for place in places) in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])
    ]


def fingerprint(text: bytes) -> int:
    """Fingerprint of a UTF-8 text; zero if it has no word."""
    words = text.translate(LOWER_CASE).split()
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, first, None) for first in range(width))))
    hashes = map(partial(xxh64_intdigest, seed=HASH_SEED), shingles)
    total = len(words) - width + 1
    set_bits = np.zeros(64, dtype=np.int64)
    for done in range(0, total, _HASHES):
        part = np.fromiter(islice(hashes, _HASHES), np.uint64, min(_HASHES, total - done))
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])


def linked(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Positions where two arrays of fingerprints differ in few enough bits."""
    differing = ones ^ others
    other_bytes = np.bitwise_count((((differing & _LOW_BITS) + _LOW_BITS) | differing) & _HIGH_BITS)
    enough = np.flatnonzero(BYTES - other_bytes >= LEAST_SHARED_BYTES)
    return enough[np.bitwise_count(differing[enough]) <= MOST_DIFFERING_BITS]


def spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all links of a list, but at most one for each fingerprint."""
    left = prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                found = linked(one, left)
                if len(found):
                    yield np.repeat(one, len(found)), left[found]
                    reached.append(left[found])
                    left = np.delete(left, found)


def _link(rows: pa.Table) -> pa.Table:
    """Links within the lists of a task."""
    part = rows["part"].to_numpy()
    order = np.argsort(part)
    part, prints = part[order], rows["fingerprint"].to_numpy()[order].view(np.uint64)
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    sizes = np.diff(edges)
    links = [(prints[:0], prints[:0])]
    for first, size in zip(edges[:-1][sizes > _SHORT_LIST], sizes[sizes > _SHORT_LIST]):
        links.extend(spanning_links(prints[first : first + size]))
    last = np.repeat(np.where(sizes > _SHORT_LIST, 0, edges[1:]), sizes)
    ones = np.arange(len(prints))
    for step in range(1, _SHORT_LIST):
        ones = ones[ones + step < last[ones]]
        found = ones[linked(prints[ones], prints[ones + step])]
        links.append((prints[found], prints[found + step]))
    one, other = (np.concatenate(side).view(np.int64) for side in zip(*links))
    return pa.table({"one": one, "other": other})


def _list_key(number: int, places: tuple[int, int, int]) -> Column:
    key = F.lit(number)
    for place in places:
        key = key * 256 + (F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(255)).cast("int")
    return key


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every row of ``documents`` (``doc_id`` integer, ``text``).

    The fingerprint has 16 hexadecimal digits. Documents whose fingerprints differ in at most 4 bits
    are linked, and ``component_id`` is the smallest doc_id that links lead to. Texts without a word,
    null texts too, have the fingerprint zero and are linked like any other. Classes belong to
    fingerprints, so rows that repeat a doc_id get the class of their own text, and a row without a
    doc_id gets the smallest id of its class, null if there is none. Other columns don't matter.

    Only different fingerprints are compared, so exact copies cost nothing. Lists longer than a
    block are dealt to several tasks by blocks. The near copies of one text can't make a list
    endless: only some 680,000 fingerprints lie within 4 bits of another.
    """
    signed = checkpointed(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_sign, "doc_id long, fingerprint long")
    )
    prints = checkpointed(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    keys = [_list_key(number, places) for number, places in enumerate(byte_places())]
    listed = deal_buckets(prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")), "key", "fingerprint", _BLOCK, _TASK_ROWS)
    links = listed.select("task", "part", "fingerprint").groupBy("task").applyInArrow(_link, "one long, other long")
    classes = connected_components(links).withColumnRenamed("id", "fingerprint")
    placed = prints.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = checkpointed(join_with_hot_keys(placed.select("fingerprint", "component"), least, "component"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return join_with_hot_keys(signed, placed, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and class of every document of a corpus."""
    return fingerprint_classes(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
