"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A document's set holds its distinct shingles, runs of some words. Each pseudorandom
permutation of the shingles gives two signature values, the smallest and the
largest shingle, so a signature needs half as many hash evaluations as with
minima alone. Bands of signature values retrieve candidates. Groups of
candidates are then compared on their full sets, so every link is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.functions.components import connected_components
from limnos.llm.words import hash_words, mix, split_words
from limnos.session import checkpointed

SIMILARITY_PERCENT = 80
#: Words in a run; shorter runs also link texts that share phrases rather than passages.
SHINGLE_WORDS = 5
BAND_ROWS = 6
BANDS = 36
BLOCK_SHINGLES = 1_000_000

_STEP = 4096
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run."""
    if not len(word_hashes):
        return word_hashes
    length = min(length, len(word_hashes))
    runs = np.zeros(len(word_hashes) - length + 1, dtype=np.uint64)
    for i in range(length):
        runs = mix(runs + np.uint64(i + 1)) + word_hashes[i : i + len(runs)]
    return np.unique(runs)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minima under all permutations, then maxima under the same permutations."""
    low = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_MULTIPLIERS), dtype=np.uint64)
    for i in range(0, len(shingles), _STEP):
        permuted = _MULTIPLIERS[:, None] * shingles[None, i : i + _STEP]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal bands of equal position have equal keys."""
    rows = mix(signature).reshape(BANDS, BAND_ROWS)
    return mix((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _document_sets(text: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for words in split_words(text):
        hashes = hash_words(words)
        for i in range(len(words.bounds) - 1):
            yield shingle_set(hashes[words.bounds[i] : words.bounds[i + 1]], shingle_words)


def _set_sum(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles)).view(np.int64)) if len(shingles) else 0


def _set_xor(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(shingles).view(np.int64)) if len(shingles) else 0


def _signer(shingle_words: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, set_sum, set_xor, bands = [], [], [], []
            for shingles in _document_sets(batch.column(1), shingle_words):
                size.append(len(shingles))
                set_sum.append(_set_sum(shingles))
                set_xor.append(_set_xor(shingles))
                bands.append(band_keys(min_max_signature(shingles)).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            lengths = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(size, pa.int64()),
                    pa.array(set_sum, pa.int64()),
                    pa.array(set_xor, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(values)),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_sum", "set_xor", "bands"],
            )

    return sign


def link_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set, the position of the first set that a chain of links leads to.

    Two sets are linked if their intersection has at least ``percent`` % of the size
    of their union. A breadth-first search compares each reached set with all sets
    not reached yet, in one pass over their elements.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(int(elements.max()) + 1, dtype=bool)
    label = np.full(len(sets), -1, dtype=np.int64)
    left = np.arange(len(sets))
    rest, rest_starts = elements, edges[:-1]
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root] = root
        reached = [root]
        while reached:
            current = reached.pop()
            own = elements[edges[current] : edges[current + 1]]
            waiting = label[left] < 0
            if waiting.sum() < 0.8 * len(left):
                rest = rest[np.repeat(waiting, sizes[left])]
                left = left[waiting]
                rest_starts = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
                waiting = np.ones(len(left), dtype=bool)
            if not len(left):
                break
            present[own] = True
            shared = np.add.reduceat(present[rest], rest_starts, dtype=np.int64)
            present[own] = False
            union = sizes[current] + sizes[left] - shared
            found = left[waiting & (100 * shared >= percent * union)]
            label[found] = root
            reached.extend(found.tolist())
    return label


def _linker(shingle_words: int) -> Callable:
    def link(group: pa.Table) -> pa.Table:
        text = group.column("text").combine_chunks()
        chunks = text.chunks if isinstance(text, pa.ChunkedArray) else [text]
        sets = [s for chunk in chunks for s in _document_sets(chunk, shingle_words)]
        # Rows that repeat the doc_id of a node with another text aren't the node.
        content = group.column("node").combine_chunks().field("content").to_pylist()
        own = [i for i, shingles in enumerate(sets) if _set_sum(shingles) ^ _set_xor(shingles) == content[i]]
        nodes = group.column("node").take(pa.array(own, pa.int64()))
        labels = link_sets([sets[i] for i in own])
        return pa.table({"node": nodes, "root": nodes.take(pa.array(labels))})

    return link


def _links(texts: DataFrame, dealt: DataFrame, shingle_words: int) -> DataFrame:
    """Links within the groups of ``dealt``, which has ``node`` and the columns that name a group."""
    names = [c for c in dealt.columns if c != "node"]
    return (
        texts.join(dealt.withColumn("doc_id", F.col("node.doc_id")), "doc_id")
        .select("node", "text", *names)
        .groupBy(*names)
        .applyInArrow(_linker(shingle_words), "node struct<doc_id: long, content: long>, root struct<doc_id: long, content: long>")
    )


def _blocks(shingles: str) -> Column:
    return F.ceil(F.col(shingles) / BLOCK_SHINGLES).cast("int")


def pointer_groups(listed: DataFrame) -> DataFrame:
    """Groups of nodes that point to the same first node; large ones fall into blocks that each get the first node.

    ``listed`` has ``band``, ``node``, ``least`` (the band's smallest node) and ``n_shingles``.
    """
    pointed = listed.groupBy("node", "n_shingles").agg(F.min("least").alias("first"))
    groups = pointed.groupBy("first").agg(F.sum("n_shingles").alias("shingles")).select("first", _blocks("shingles").alias("blocks"))
    others = pointed.where("node != first").join(groups, "first").select("node", "first", F.expr("pmod(xxhash64(node), blocks)").cast("int").alias("block"))
    return others.union(groups.select(F.col("first").alias("node"), "first", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")))


def open_groups(listed: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups in which the members of a band meet that are not of one class yet.

    The members of a band's largest class need not meet each other. The others are cut into
    blocks (i), all members into further ones (j), and each two of these blocks form a group.
    """
    placed = listed.join(classes, listed.node == classes.id, "left").select(
        "band", "node", "n_shingles", F.coalesce("component", "node").alias("class")
    )
    by_class = placed.groupBy("band", "class").agg(F.sum("n_shingles").alias("shingles"))
    bands = (
        by_class.groupBy("band")
        .agg(
            F.max(F.struct("shingles", "class")).alias("largest"),
            F.sum("shingles").alias("all_shingles"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
        .withColumn("other_shingles", F.col("all_shingles") - F.col("largest.shingles"))
        .select("band", F.col("largest.class").alias("largest"), _blocks("other_shingles").alias("rows"), _blocks("all_shingles").alias("columns"))
    )
    own_column = "transform(sequence(0, rows - 1), r -> struct(r AS i, own_j AS j))"
    own_row = "transform(sequence(0, columns - 1), c -> struct(own_i AS i, c AS j))"
    return (
        placed.join(bands, "band")
        .withColumn("own_i", F.expr("pmod(xxhash64(node), rows)").cast("int"))
        .withColumn("own_j", F.expr("pmod(xxhash64(node), columns)").cast("int"))
        .withColumn("group", F.explode(F.expr(f"IF(class = largest, {own_column}, array_union({own_column}, {own_row}))")))
        .select("node", "band", "group.i", "group.j")
    )


def _links_of_large_groups(texts: DataFrame, listed: DataFrame, shingle_words: int) -> DataFrame:
    """Links that connect all nodes of ``listed`` which are linked and share a band."""
    listed = checkpointed(listed)
    near = checkpointed(_links(texts, pointer_groups(listed), shingle_words))
    rest = open_groups(listed, connected_components(near))
    return near.union(_links(texts, rest, shingle_words))


def _classify(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The class of every row of ``documents``, with ``text_hash``, which tells apart rows that repeat a doc_id."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = checkpointed(
        texts.select("*", F.xxhash64("text")).mapInArrow(
            _signer(shingle_words), "doc_id long, text_hash long, n_shingles long, set_sum long, set_xor long, bands array<long>"
        )
    )
    content = ["n_shingles", "set_sum", "set_xor"]
    # A node is one content. Nodes sort by doc_id, and so do the classes that are named for their first node.
    node = F.struct(F.min("doc_id").alias("doc_id"), F.col("set_sum").bitwiseXOR(F.col("set_xor")).alias("content"))
    nodes = checkpointed(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*content)
        .agg(node.alias("node"), F.first("bands").alias("bands"))
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    listed = members.join(shared, "band").select("band", "node", "least")
    candidates = connected_components(listed.where("node != least").select("node", "least"))

    placed = candidates.join(nodes.select("node", "n_shingles"), candidates.id == nodes.node)
    sizes = placed.groupBy("component").agg(F.sum("n_shingles").alias("group_shingles"))
    placed = checkpointed(placed.join(sizes, "component").select("node", "n_shingles", "component", "group_shingles"))
    large = placed.where(F.col("group_shingles") > BLOCK_SHINGLES)
    links = _links(texts, placed.where(F.col("group_shingles") <= BLOCK_SHINGLES).select("node", "component"), shingle_words)
    if not large.isEmpty():
        links = links.union(_links_of_large_groups(texts, listed.join(large.select("node", "n_shingles"), "node"), shingle_words))
    linked = connected_components(links)
    classes = (
        nodes.join(linked, nodes.node == linked.id, "left")
        .select(*content, "node", F.coalesce("component", "node").alias("class"))
    )
    # The kept row has the text and the id of the class's first node.
    first = (F.col("class") == F.col("node")) & (F.col("doc_id") == F.col("class.doc_id"))
    return (
        signed.drop("bands")
        .join(classes, content, "left")
        .select(
            "doc_id", "text_hash", "n_shingles", F.coalesce("class.doc_id", "doc_id").alias("component_id"),
            F.when(F.col("class").isNull(), True).otherwise(F.coalesce(first, F.lit(False))).alias("kept"),
        )
    )


def near_duplicate_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Class of every row of ``documents`` (``doc_id`` integer, ``text``, other columns ignored).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per
    input row. Texts are compared without the case of A-Z, in words separated by
    ASCII white space. Documents whose sets of runs of ``shingle_words`` words share at
    least 80 % of their union are linked, and ``component_id`` is the smallest doc_id that links lead to.

    Null texts and texts without a word have an empty set and are a class of their
    own each. A row without a doc_id is never the kept one of a class with ids; in a
    class without any it has a null component and is kept. Classes belong to texts, so rows that
    repeat a doc_id with different texts each get the class of their own text.

    Exact copies are merged first. Each different set sends its band keys, and all
    sets of a band point to the smallest id in it. The components of these pointers
    are small groups that hold every link; each is compared on whole sets. In a group
    with more than BLOCK_SHINGLES shingles, each set is first compared with those that
    point to the same id. After that, only the members of a band that are not of one
    class yet still meet. So the work grows with the group, not with its square, be it a
    chain of chance candidates or many near copies of one text.
    """
    return _classify(documents, shingle_words).drop("text_hash")


def keep_one_of_each_class(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row for each near-duplicate class.

    Rows that repeat both doc_id and text count once; rows that repeat only the doc_id are
    judged by their texts. Rows without a doc_id stay.
    """
    removed = _classify(documents, shingle_words).where("NOT kept AND doc_id IS NOT NULL").select("doc_id", "text_hash").distinct()
    carried = documents.where("doc_id IS NOT NULL").select(
        F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )
    identified = carried.join(removed, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"])
    return identified.select(*[F.col(f"row.`{c}`") for c in documents.columns]).unionByName(documents.where("doc_id IS NULL"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of a corpus, by runs of two words."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), shingle_words=2)
