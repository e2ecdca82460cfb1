"""Fingerprint classes, source divergence and spelling variants against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from limnos.llm import fingerprints, source_divergence, spelling_variants

# The last columns have names that operators use too.
SCHEMA = "doc_id long, text string, lang string, source string, value long, part string, n long, word string"


def rows_of(spark, rows):
    return spark.createDataFrame([(*row, 1, "p", 2, "w") for row in rows], SCHEMA).repartition(3)


def prose(seed: int, words: int) -> str:
    """Made-up text of words from a small vocabulary, a few of them with capitals or accents."""
    chance = random.Random(seed)
    vocabulary = ["River", "water", "Étang", "lake", "x2y", "don't", "川", "sample", "N", "site;", "Station"]
    return " ".join(chance.choice(vocabulary) for _ in range(words))


def reference_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: dict, linked) -> dict:
    least, before = dict(ids), None
    links = [pair for pair in combinations(ids, 2) if linked(*pair)]
    while least != before:
        before = dict(least)
        for one, other in links:
            least[one] = least[other] = min(least[one], least[other])
    return least


FINGERPRINT_ROWS = [
    *[(i, prose(i // 3, 400) + f" end {i}", "en", "a") for i in range(30)],
    (100, prose(1, 400) + " end 3", "en", "a"),
    (101, None, None, None), (102, "", "", ""), (103, " \n", "en", "a"), (104, "One", "en", "b"), (105, "one two x THREE", "en", "b"),
    (5, "another text under an id that occurs twice", "en", "a"),
    (None, "one", "en", "b"),
    (106, prose(7, 150_000), "en", "a"),
]


def test_fingerprint_classes_equal_brute_force(spark):
    found = fingerprints.fingerprint_classes(rows_of(spark, FINGERPRINT_ROWS)).collect()
    assert len(found) == len(FINGERPRINT_ROWS)
    ids: dict[int, int] = {}
    for doc_id, text, *_ in FINGERPRINT_ROWS:
        if doc_id is not None:
            mark = reference_fingerprint(text)
            ids[mark] = min(doc_id, ids.get(mark, doc_id))
    least = smallest_reachable(ids, lambda a, b: (a ^ b).bit_count() <= 4)
    expected = sorted(((doc_id, f"{reference_fingerprint(text):016x}", least[reference_fingerprint(text)]) for doc_id, text, *_ in FINGERPRINT_ROWS), key=str)
    assert sorted(map(tuple, found), key=str) == expected
    assert len(set(least.values())) < len(ids)


def test_any_four_byte_places_hold_a_listed_triple():
    triples = [set(places) for places in fingerprints.byte_places()]
    assert len(triples) == 20
    assert all(any(triple <= set(four) for triple in triples) for four in combinations(range(8), 4))


@pytest.mark.parametrize("short", [1, 8, 500])
def test_long_lists_lose_no_link(monkeypatch, short):
    monkeypatch.setattr(fingerprints, "_SHORT_LIST", short)
    chance = random.Random(3)
    base = chance.getrandbits(63)
    near = {base ^ sum(1 << bit for bit in chance.sample(range(63), chance.randint(1, 6))) for _ in range(150)}
    prints = sorted(near | {chance.getrandbits(63) for _ in range(50)})
    parts = np.array(prints, dtype=np.int64)
    rows = fingerprints._link(fingerprints.pa.table({"part": np.ones(len(parts), np.int64), "fingerprint": parts})).to_pylist()
    assert all((row["one"] ^ row["other"]).bit_count() <= 4 for row in rows)
    links = {(row["one"], row["other"]) for row in rows} | {(row["other"], row["one"]) for row in rows}
    ids = {mark: i for i, mark in enumerate(prints)}
    assert smallest_reachable(ids, lambda a, b: (a, b) in links) == smallest_reachable(ids, lambda a, b: (a ^ b).bit_count() <= 4)


DIVERGENCE_ROWS = [
    *[(i, prose(i, 5 + i % 9), ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4]) for i in range(120)],
    (200, None, "en", "without text"), (201, "12 34", "zz", "alone"), (202, "rare", "en", "a"), (3, prose(3, 8), "en", "b"),
]


def reference_divergence(rows, least_documents: int, top_terms: int) -> list[tuple]:
    groups: dict[tuple, Counter] = {}
    documents: dict[str, Counter] = {}
    for _, text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    expected = []
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= least_documents]
        mine = {source: counts for (group_lang, source), counts in groups.items() if group_lang == lang}
        total = sum(mine.values(), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        for source, counts in mine.items():
            pairs = [(-sum(abs(share(counts, t) - share(mine[o], t)) for t in kept), o) for o in mine if o != source]
            terms = [(share(total, t) - share(counts, t), t) for t in kept if counts[t] and share(counts, t) > share(total, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                expected += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(expected)


@pytest.mark.parametrize("least_documents,top_terms,cells", [(30, 50, 4_000_000), (5, 2, 10)])
def test_source_divergence_equals_brute_force(spark, monkeypatch, least_documents, top_terms, cells):
    monkeypatch.setattr(source_divergence, "_CELLS", cells)
    found = source_divergence.source_divergence(rows_of(spark, DIVERGENCE_ROWS), least_documents, top_terms)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == reference_divergence(DIVERGENCE_ROWS, least_documents, top_terms)


def one_edit(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    longer, shorter = sorted((word, other), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variants(texts: list[str | None]) -> list[tuple]:
    counts: Counter = Counter()
    for text in texts:
        counts.update("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter({word: n for word, n in counts.items() if len(word) >= 6 and n >= 5})
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    expected = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected.append((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(expected)


def made_up_words(seed: int, words: int) -> list[str]:
    """Made-up words of few letters, with misspellings of them, the frequent ones far more often than others."""
    chance = random.Random(seed)
    out = []
    for _ in range(words):
        word = "".join(chance.choice("aabé") for _ in range(chance.randint(5, 8)))
        out += [word] * chance.choice((1, 5, 6, 30, 200))
        place = chance.randrange(len(word))
        out += [word[:place] + chance.choice(("", "b", "ab")) + word[place + 1 :]] * chance.choice((4, 5, 7, 40))
    return out


@pytest.mark.parametrize("block", [50_000, 7])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "_BLOCK", block)
    words = made_up_words(5, 150)
    random.Random(1).shuffle(words)
    texts = [" ".join(words[i : i + 500]).upper().replace("É", "é") for i in range(0, len(words), 500)]
    texts += [None, "", "12 ab", "long" * 20_000, *["many " + "letters" * 3_000] * 5, *["many " + "letters" * 3_000 + "s"] * 30]
    rows = rows_of(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    found = spelling_variants.spelling_variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(reference_variants(texts), key=str)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.fingerprint_classes(empty).isEmpty()
    assert source_divergence.source_divergence(empty).isEmpty()
    assert spelling_variants.spelling_variants(empty).isEmpty()
