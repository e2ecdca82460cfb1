"""Benchmark passages in documents, found through shared character q-grams.

If an item of m characters occurs in a text with at most k edits, then at least
m - q + 1 - k q of its q-grams occur there too, on diagonals (text position less
item position) that differ by k at most. Overlapping bands of diagonals count
the shared q-grams. Bands that reach the bound are verified by an alignment that
stays inside the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
#: Share of an item's characters that may differ; under 1 / Q, so that the bound is above zero.
EDIT_SHARE = 0.05
#: Items are searched for in blocks of so many characters, each with a pass over the documents.
BLOCK_CHARS = 4_000_000
#: Q-grams in more items than this are left out where an item's other q-grams suffice.
COMMON_ITEMS = 20
#: Shared q-grams that are counted, and array elements that are aligned, at a time.
HITS = 2_000_000
CELLS = 4_000_000
#: Texts are searched in parts of so many characters.
PART_CHARS = 1 << 19

_FILTER_BITS = 24
_BASE = 0x9E3779B97F4A7C15


class Item(NamedTuple):
    item_id: int
    text: np.ndarray
    budget: int


class Index(NamedTuple):
    """Items of one block with the places of their q-grams, sorted by q-gram hash.

    ``least`` has the number of listed q-grams that a text with the item must share.
    """

    items: list[Item]
    least: np.ndarray
    present: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


class Leak(NamedTuple):
    row: int
    item: Item
    edits: int
    end: int


def code_points(text: str) -> np.ndarray:
    """Lower-cased characters as numbers, with each white-space control as a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    points[(points >= 9) & (points <= 13)] = 32
    return points


def q_gram_hashes(points: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each position on, where so many follow."""
    if len(points) < Q:
        return np.zeros(0, dtype=np.uint64)
    factors = [np.uint64(pow(_BASE, n, 1 << 64)) for n in (1, 2, 4)]
    one = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
    two = one[:-1] * factors[0] + one[1:]
    four = two[:-2] * factors[1] + two[2:]
    eight = four[:-4] * factors[2] + four[4:]
    twelve = eight[:-4] * factors[2] + four[8:]
    return twelve ^ (twelve >> np.uint64(29))


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index of items of Q characters or more.

    Items that begin or end alike share many q-grams. If an item's q-grams that few items have must
    be met even when all others are, only these are listed.
    """
    known = [Item(i, points, int(EDIT_SHARE * len(points))) for i, points in ((i, code_points(t)) for i, t in items)]
    hashes = [q_gram_hashes(item.text) for item in known]
    all_hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    item = np.repeat(np.arange(len(known)), sizes)
    place = np.arange(len(item)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    _, number, times = np.unique(all_hashes, return_inverse=True, return_counts=True)
    common = times[number] > COMMON_ITEMS
    least = sizes - Q * np.array([i.budget for i in known], dtype=np.int64)
    without_common = least - np.bincount(item[common], minlength=len(known))
    listed = ~common | (without_common < 1)[item]
    least = np.where(without_common < 1, least, without_common)

    order = np.flatnonzero(listed)[np.argsort(all_hashes[listed], kind="stable")]
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[all_hashes[order] >> np.uint64(64 - _FILTER_BITS)] = True
    return Index(known, least, present, all_hashes[order], np.stack([item, place], axis=1)[order])


def edits_in_bands(
    points: np.ndarray, bounds: np.ndarray, items: list[np.ndarray], first: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn some part of a text into an item, and where the part ends, for many pairs at once.

    Text n has the characters of ``points`` from bounds[n, 0] to bounds[n, 1]. Only alignments on the
    ``width[n]`` diagonals from ``first[n]`` on are considered.
    """
    lengths = np.array([len(item) for item in items])
    padded = np.zeros((len(items), lengths.max()), dtype=np.uint32)
    for n, item in enumerate(items):
        padded[n, : len(item)] = item
    steps = np.arange(width.max(), dtype=np.int32)
    source = first[:, None] + np.arange(len(steps) + padded.shape[1])
    inside = (source >= bounds[:, :1]) & (source < bounds[:, 1:])
    # No character has the number that stands for places outside of a text.
    window = np.where(inside, points[np.clip(source, 0, len(points) - 1)], np.uint32(0xFFFFFFFF))
    outside = np.where(steps < width[:, None], 0, 1 << 29).astype(np.int32)
    cost = outside.copy()
    for i in range(padded.shape[1]):
        straight = cost + (window[:, i : i + len(steps)] != padded[:, i : i + 1])
        straight[:, :-1] = np.minimum(straight[:, :-1], cost[:, 1:] + 1)
        aligned = np.minimum.accumulate(straight - steps, axis=1) + steps
        cost = np.where((i < lengths)[:, None], np.maximum(aligned, outside), cost)
    best = cost.argmin(axis=1)
    return cost[np.arange(len(items)), best], first + best + lengths


def _candidates(index: Index, hit: np.ndarray, at: np.ndarray, text: np.ndarray, low: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Texts, items and bands of diagonals that share enough q-grams, as three rows."""
    place = index.places[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(hit))]
    item, diagonal = place[:, 0], at[hit] - place[:, 1]
    band = diagonal // (np.array([i.budget for i in index.items])[item] + 1)
    lowest = band.min() - 1
    shape = (int(text[-1] - text[0]) + 1, len(index.items), int(band.max() - lowest) + 1)
    keys = [np.ravel_multi_index((text[hit] - text[0], item, b - lowest), shape) for b in (band, band - 1)]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    found = np.stack(np.unravel_index(keys, shape))
    return found[:, counts >= index.least[found[1]]] + np.array([[text[0]], [0], [lowest]])


def _leaks_in_part(index: Index, points: np.ndarray, rows: np.ndarray, edges: np.ndarray) -> Iterator[Leak]:
    """Leaks in joined texts; text n has the characters from edges[n] to edges[n + 1] and belongs to rows[n]."""
    hashes = q_gram_hashes(points)
    at = np.flatnonzero(index.present[hashes >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(index.hashes, hashes[at], "left")
    times = np.searchsorted(index.hashes, hashes[at], "right") - low
    text = np.searchsorted(edges, at, "right") - 1
    times[at + Q > edges[text + 1]] = 0
    shared = times > 0
    at, low, times, text = at[shared], low[shared], times[shared], text[shared]
    # Whole texts are taken together, some at a time.
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    before = np.concatenate([[0], np.cumsum(times)])
    while len(begins):
        taken = max(1, int(np.searchsorted(before[begins], before[begins[0]] + HITS)) - 1)
        part = slice(begins[0], begins[taken] if taken < len(begins) else len(at))
        begins = begins[taken:]
        hit = np.repeat(np.arange(part.stop - part.start), times[part])
        found = _candidates(index, hit, at[part], text[part], low[part], times[part])
        # Items of about the same length are aligned together.
        found = found[:, np.argsort([len(index.items[i].text) for i in found[1]], kind="stable")]
        while found.shape[1]:
            widest = 4 * max(index.items[i].budget for i in found[1]) + 2
            some, found = np.split(found, [max(1, CELLS // (widest + len(index.items[found[1, -1]].text)))], axis=1)
            items = [index.items[i] for i in some[1]]
            budget = np.array([i.budget for i in items])
            edits, end = edits_in_bands(
                points, np.stack([edges[some[0]], edges[some[0] + 1]], axis=1), [i.text for i in items],
                some[2] * (budget + 1) - budget, 4 * budget + 2,
            )
            for n in np.flatnonzero(edits <= budget):
                yield Leak(int(rows[some[0, n]]), items[n], int(edits[n]), int(end[n] - edges[some[0, n]]))


def find_leaks(index: Index, texts: list[str | None]) -> list[Leak]:
    """For each text and each item that occurs in it within its budget, one occurrence."""
    overlap = max((len(i.text) + i.budget for i in index.items), default=0)
    best: dict[tuple[int, int], Leak] = {}
    parts: list[np.ndarray] = []
    rows: list[int] = []

    def search() -> None:
        edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        for leak in _leaks_in_part(index, np.concatenate(parts), np.array(rows), edges):
            key = (leak.row, leak.item.item_id)
            if key not in best or leak.edits < best[key].edits:
                best[key] = leak
        parts.clear()
        rows.clear()

    size = 0
    for row, text in enumerate(texts):
        points = code_points(text or "")
        for start in range(0, max(1, len(points) - overlap), PART_CHARS):
            parts.append(points[start : start + PART_CHARS + overlap])
            rows.append(row)
            size += len(parts[-1])
            if size >= PART_CHARS:
                search()
                size = 0
    if parts:
        search()
    return list(best.values())


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for item_id, text in rows.where(F.length("text") >= Q).toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _leak_lister(index) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            leaks = find_leaks(index.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array([x.row for x in leaks], pa.int64())),
                    pa.array([x.item.item_id for x in leaks], pa.int64()),
                    pa.array([x.edits for x in leaks], pa.int64()),
                    pa.array([len(x.item.text) for x in leaks], pa.int64()),
                ],
                names=["doc_id", "item_id", "edits", "item_chars"],
            )

    return search


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``documents`` has an integer ``doc_id`` and ``text``, ``benchmark`` an integer
    ``item_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``item_id``, ``edits`` and ``item_chars``. Case and the kind of white space do not
    count, and up to 5 % of an item's characters may be changed, added or missing.
    Each item is reported once for a row, with the fewest edits that were needed.
    Null and empty texts contain nothing. Items without a text, or with fewer than the 12 characters
    of a q-gram, are not searched for; they are words that any text may hold.

    The benchmark is read in blocks of bounded size, and each block is searched for in
    one pass over the documents, without a shuffle.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits long, item_chars long"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark):
        found = found.union(texts.mapInArrow(_leak_lister(context.broadcast(build_index(block))), schema))
    return found


def _leak_filter(index) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[x.row for x in find_leaks(index.value, batch.column(1).to_pylist())]] = False
            yield batch.filter(pa.array(clean))

    return search


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no item of ``benchmark``, with all their columns.

    Rows with a null or empty text stay. See :func:`benchmark_leaks` for what counts as contained.
    """
    context = documents.sparkSession.sparkContext
    carried = documents.select(F.struct(*documents.columns).alias("carried"), F.col("text").cast("string").alias("text"))
    for block in _item_blocks(benchmark):
        carried = carried.mapInArrow(_leak_filter(context.broadcast(build_index(block))), carried.schema)
    return carried.select(*[F.col(f"carried.`{c}`") for c in documents.columns])


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a corpus."""
    folder = tables_dir.rstrip("/")
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
