"""URL verdicts from host rules and a block list kept in a cascade of Bloom filters.

The first filter holds the listed hosts. Some other hosts of the corpus pass it by
chance; the next filter holds just these. The third holds the listed hosts that pass
the second by chance, and so on, until a filter lets nothing wrong pass. As all hosts
of the corpus took part, the cascade answers for each of them without an error, and
pages need no join with the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.session import checkpointed

BITS_PER_KEY = 10
PROBES = 7
#: Smallest filter, in words of 64 bits.
LEAST_WORDS = 16
#: Lists with more keys are split into parts by hash, each with a cascade of its own.
PART_KEYS = 10_000_000

#: Host and path prefix, and the verdict for what they fit.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


class Cascade(NamedTuple):
    part: int
    parts: int
    levels: list[np.ndarray]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for a null and without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain, and whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def _probe_numbers(key: Column) -> tuple[Column, Column]:
    """Two independent numbers below 2**59 for a key."""
    return F.shiftrightunsigned(F.xxhash64(key), 5).alias("a"), F.shiftrightunsigned(F.xxhash64(F.lit(1), key), 5).alias("b")


def passes(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a filter has all bits of each key."""
    size = len(bits) * 64
    out = np.ones(len(a), dtype=bool)
    for probe in range(PROBES):
        place = (a + probe * b) % size
        out &= (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
    return out


def is_member(cascade: Cascade, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact membership of keys that were known when the cascade was built."""
    member = np.zeros(len(a), dtype=bool)
    left = np.flatnonzero(a % cascade.parts == cascade.part)
    for level in cascade.levels:
        left = left[passes(level, a[left], b[left])]
        member[left] = ~member[left]
    return member


def _make_filter(keys: DataFrame, count: int, level: int) -> np.ndarray:
    # Another size on each level, so that keys that fall together on one part on the next.
    words = max(count * BITS_PER_KEY // 64, LEAST_WORDS) + level
    place = F.explode(F.transform(F.sequence(F.lit(0), F.lit(PROBES - 1)), lambda i: (F.col("a") + i * F.col("b")) % (words * 64)))
    found = (
        keys.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(words, dtype=np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _survivors(bits) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits.value, batch.column(0).to_numpy(), batch.column(1).to_numpy())))

    return keep


def build_cascades(universe: DataFrame, listed: DataFrame) -> Iterator[Cascade]:
    """Cascades that tell the keys of ``universe`` that are in ``listed`` from all others (one column each)."""
    context = universe.sparkSession.sparkContext
    own = universe.toDF("key").where("key IS NOT NULL").distinct()
    marked = own.join(listed.toDF("key").distinct().withColumn("listed", F.lit(True)), "key", "left")
    keys = checkpointed(marked.select(*_probe_numbers(F.col("key")), F.coalesce("listed", F.lit(False)).alias("listed")))
    parts = max(1, -(-keys.where("listed").count() // PART_KEYS))
    for part in range(parts):
        own = keys.where(F.col("a") % parts == part)
        inside, outside = own.where("listed").select("a", "b"), own.where("NOT listed").select("a", "b")
        levels = []
        while count := inside.count():
            levels.append(_make_filter(inside, count, len(levels)))
            wrong = checkpointed(outside.mapInArrow(_survivors(context.broadcast(levels[-1])), "a long, b long"))
            inside, outside = wrong, inside
        yield Cascade(part, parts, levels)


def _judge(cascade) -> Callable:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member = is_member(cascade.value, batch.column("a").to_numpy(), batch.column("b").to_numpy())
            known = batch.column("listed").to_numpy(zero_copy_only=False)
            yield batch.set_column(batch.schema.get_field_index("listed"), "listed", pa.array(member | known))

    return judge


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on the URL of every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), one
    row per input row. The longest fitting rule decides. Without one, the page is blocked
    if its host is one of ``listed_hosts`` (``host``, in any case; nulls and repeated rows
    don't matter). Null URLs and those without ``://`` have an empty host and path, and are allowed.
    """
    context = pages.sparkSession.sparkContext
    host, path = split_url(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), *_probe_numbers(F.col("host")), F.lit(False).alias("listed"))
    listed = listed_hosts.select(F.lower(F.trim(F.col("host").cast("string"))).alias("host")).where("host <> ''")
    for cascade in build_cascades(split.select("host"), listed):
        judged = judged.mapInArrow(_judge(context.broadcast(cascade)), judged.schema)
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
