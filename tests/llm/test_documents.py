"""Document operators on small made-up texts: planted cases, odd rows and empty tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from limnos.llm import decontamination, license_scan, mixing, near_duplicates, pairwise_quality, pseudonyms, subword_lattice, token_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, row string, size long"


def prose(seed: int, words: int = 60) -> str:
    """Made-up text of random words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abdeilnorstu") for _ in range(chance.randint(2, 8))) for _ in range(words)) + "."


ITEM = prose(900, 30)
TEXTS = [prose(i) for i in range(20)]
ROWS = [
    *[(i, text, "en", f"s{i % 3}") for i, text in enumerate(TEXTS)],
    (100, TEXTS[3], "en", "s0"),
    (101, TEXTS[3].replace(" ", "\n ").upper(), None, None),
    (102, TEXTS[4].rsplit(" ", 2)[0] + " changed end.", "en", "s1"),
    (103, None, None, None),
    (104, "", "", ""),
    (105, " \n\t", "en", "s2"),
    (106, "word", "xx", "s2"),
    (None, TEXTS[5], "en", "s0"),
    (107, prose(50, 40_000), "en", "s1"),
    (108, TEXTS[6] + "\n" + ITEM[:50] + "x" + ITEM[51:], "en", "s1"),
    (7, TEXTS[7], "en", "s1"),
]


@pytest.fixture(scope="module")
def documents(spark):
    # The last three columns have names that operators use too.
    return spark.createDataFrame([(*row, 1, "r", 2) for row in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_set(text: str | None, length: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} - {()}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicate_classes_equal_brute_force(documents, length):
    ids = {row[0]: word_set(row[1], length) for row in ROWS if row[0] is not None}
    expected = {i: i for i in ids}
    for i in sorted(ids):
        for j in sorted(ids):
            if i < j and ids[i] and 100 * len(ids[i] & ids[j]) >= 80 * len(ids[i] | ids[j]):
                expected[j] = min(expected[j], expected[i])
    found = near_duplicates.near_duplicate_classes(documents, length).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert expected[101] == 3 and expected[102] == 4
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_class_stays_with_all_columns(documents, empty):
    kept = near_duplicates.keep_one_of_each_class(documents)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == documents.columns
    assert sorted(i for i in ids if i is not None) == [*range(20), 103, 104, 105, 106, 107, 108]
    assert near_duplicates.keep_one_of_each_class(empty).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    near = TEXTS[3].rsplit(" ", 1)[0] + " end."
    rows = [(3, TEXTS[3], "first"), (7, near, "near copy"), (7, TEXTS[9], "unlike any other"), (7, TEXTS[9], "unlike any other"), (8, near + " x", "near copy"), (9, TEXTS[9] + " y", "copy of 7")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    found = near_duplicates.near_duplicate_classes(documents).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (3, 3, True), (7, 3, False), (7, 7, True), (7, 7, True), (8, 3, False), (9, 7, False)
    ]
    kept = near_duplicates.keep_one_of_each_class(documents)
    assert sorted(r.text_hash for r in kept.collect()) == ["first", "unlike any other"]


def test_texts_that_share_phrases_only_both_stay(spark):
    words = TEXTS[8].split()
    edited = " ".join("other" if i in (15, 30, 45) else word for i, word in enumerate(words))
    rows = spark.createDataFrame([(1, TEXTS[8]), (2, edited)], "doc_id long, text string")
    assert near_duplicates.keep_one_of_each_class(rows).count() == 2
    assert near_duplicates.keep_one_of_each_class(rows, shingle_words=2).count() == 1


def test_blocks_of_a_large_group_keep_all_links(documents, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40)
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(documents).collect()} == whole


@pytest.mark.parametrize("kind", ["near copies", "chain"])
def test_work_grows_with_a_large_group_not_with_its_square(spark, monkeypatch, kind):
    def sent_rows(size: int) -> int:
        words = [f"w{i}" for i in range(size + 60)]
        if kind == "chain":  # each text is near the next one only
            texts = [" ".join(words[i : i + 60]) for i in range(0, size, 3)]
        else:
            texts = [" ".join(words[:60]) + f" end{i}" for i in range(size // 3)]
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        sent = []
        compare = near_duplicates._links

        def counted(texts, dealt, shingle_words):
            sent.append(dealt.count())
            return compare(texts, dealt, shingle_words)

        with monkeypatch.context() as patch:
            patch.setattr(near_duplicates, "BLOCK_SHINGLES", 600)
            patch.setattr(near_duplicates, "_links", counted)
            found = near_duplicates.near_duplicate_classes(rows).collect()
        assert {r.component_id for r in found} == {0}
        return sum(sent)

    assert sent_rows(720) < 3 * sent_rows(360)


def test_quality_rules_count_and_reject(documents, empty, spark):
    judged = {r.carried.doc_id: r for r in token_quality.judge_documents(documents, token_quality.default_vocabulary()).collect()}
    assert (judged[103].n_words, judged[104].n_words, judged[106].n_words) == (0, 0, 1)
    assert judged[103].base_failed and judged[106].base_failed and judged[0].kept
    documents = documents.withColumn("_language", F.lit(1)).withColumn("language", F.lit(2))
    kept = token_quality.keep_good_documents(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < len(ROWS)
    assert token_quality.keep_good_documents(empty).count() == 0
    text = "a b c d e f g h i\n\na b c d e f g h i\n#x"
    row = token_quality.judge_documents(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"), token_quality.default_vocabulary()).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (19, 20, 1, 1, 18)


def test_bands_reject_text_unlike_its_language(spark):
    # The last text was made up to look like one in a wrong encoding.
    rows = [(i, prose(i, 100), "en") for i in range(300)] + [(999, " ".join(f"Ã{chr(0xA1 + i)}Â¶" for i in range(60)), "en")]
    judged = token_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), token_quality.default_vocabulary())
    verdicts = {r.carried.doc_id: r.kept for r in judged.collect()}
    assert not verdicts[999] and sum(verdicts.values()) == 300


def test_texts_of_rare_lengths_and_languages_are_judged(spark):
    # Made up to look like text in a wrong encoding.
    broken = " ".join(f"Ã{chr(0xA1 + i)}Â¶" for i in range(60))
    greek = prose(700, 100).translate(str.maketrans("abdeilnorstu", "αβδειλνορστυ"))
    few = [(i, prose(i, 100), "en") for i in range(10)] + [(900, broken, "en")]
    many = [(i, prose(i, 100), "en") for i in range(60)] + [(900, " ".join([broken, prose(800, 900)]), "en"), (901, broken, "el"), (902, greek, "el")]
    for rows, bad in ((few, {900}), (many, {900, 901})):
        judged = token_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), token_quality.default_vocabulary())
        assert {r.carried.doc_id for r in judged.where("NOT kept").collect()} == bad


def test_only_long_runs_are_cut():
    run = "x" * 4500
    parts = token_quality.split_long_runs(f"some words\n\n{run} and more")
    assert parts == ["some words\n", "\n" + run[:1999], run[:2000], run[:501], " and more"]
    assert token_quality.split_long_runs("short words") == ["short words"]


def test_a_few_foreign_letters_are_no_reason_to_reject(spark):
    rows = [(i, prose(i, 100), "en") for i in range(100)] + [(999, prose(999, 98) + " ა ბ", "en")]
    judged = token_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), token_quality.default_vocabulary())
    row = judged.where("carried.doc_id = 999").first()
    assert row.fallback_share > 0 and row.kept


def test_benchmark_items_are_found_with_edits(documents, empty, spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "short"), (4, prose(901, 30))], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(108, 1, 1)]
    clean = decontamination.drop_leaking_documents(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == len(ROWS) - 1
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.drop_leaking_documents(documents, benchmark.limit(0)).count() == len(ROWS)


def fewest_edits(text: str, item: str) -> int:
    """Fewest edits that turn some part of ``text`` into ``item``, over all alignments."""
    costs = [0] * (len(text) + 1)
    for i, character in enumerate(item, 1):
        above, costs = costs, [i]
        for j, other in enumerate(text, 1):
            costs.append(min(above[j - 1] + (character != other), above[j] + 1, costs[-1] + 1))
    return min(costs)


def test_leaks_equal_plain_edit_distance():
    chance = random.Random(12)
    items = [(i, prose(600 + i, words)) for i, words in enumerate((3, 5, 8, 12, 20, 30, 12, 12))]
    items[6:] = [(6, items[3][1][:40] + prose(640, 5)), (7, items[3][1])]
    texts = [None, "", "x", items[0][1]]
    for _ in range(60):
        edited = list(chance.choice(items)[1])
        for _ in range(chance.randint(0, 8)):
            edited[chance.randrange(len(edited))] = chance.choice(("", "q", "zz"))
        texts.append(prose(chance.randrange(99), chance.randint(0, 20)) + "".join(edited) + prose(chance.randrange(99), 3))
    found = {(leak.row, leak.item.item_id): leak.edits for leak in decontamination.find_leaks(decontamination.build_index(items), texts)}
    expected = {}
    for row, text in enumerate(texts):
        for number, item in items:
            edits = fewest_edits(text or "", item)
            if edits <= int(0.05 * len(item)):
                expected[row, number] = edits
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[pair] >= expected[pair] for pair in found)


def test_items_that_begin_alike_are_told_apart():
    opening = "Which of the following statements about the river is true"[:54]
    items = [(i, opening + prose(2000 + i, 6)) for i in range(5000)]
    texts = [prose(i) + opening + prose(100 + i) for i in range(20)] + [items[77][1]]
    found = decontamination.find_leaks(decontamination.build_index(items), texts)
    assert [(leak.row, leak.item.item_id) for leak in found] == [(20, 77)]


def test_item_across_the_parts_of_a_long_text_is_found(monkeypatch):
    monkeypatch.setattr(decontamination, "PART_CHARS", 1000)
    index = decontamination.build_index([(1, ITEM)])
    for start in range(700, 1100, 37):
        assert len(decontamination.find_leaks(index, [prose(1, 500)[:start] + ITEM + prose(2, 500), None, ""])) == 1


def test_pseudonyms_keep_formats_and_links(spark, empty):
    # Invented numbers and addresses.
    values = ["4111 1111 1111 1111", "4111111111111112", "+1 (299) 555-0199", "192.0.2.7", "300.1.1.1", "2020-02-29", "2021-02-30", "jo.1@mail.example.com"]
    rows = [(i, f"see {value} or {value}!") for i, value in enumerate(values)] + [(90, None), (91, ""), (92, "no data")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    changed = [i for i, value in enumerate(values) if value not in found[i].text]
    assert changed == [0, 2, 3, 5, 7]
    for i in changed:
        first, second = re.fullmatch(r"see (.+) or (.+)!", found[i].text).groups()
        assert first == second and found[i].n_pseudonyms == 2
        if i != 3:
            assert re.sub(r"\d", "9", first).split("@")[1:] == re.sub(r"\d", "9", values[i]).split("@")[1:]
    assert (found[90].text, found[91].text, found[92].text) == (None, "", "no data")
    assert pseudonyms.replace_personal_data(empty).columns == empty.columns


def test_hexadecimal_keys_are_replaced_in_either_case(spark):
    # Invented keys.
    small = "0123456789abcdef" * 2
    values = [small, small.upper(), small[:16] + small[16:].upper()]
    rows = spark.createDataFrame([(i, f"key {value}.") for i, value in enumerate(values)], "doc_id long, text string")
    found = [r.text[4:-1] for r in pseudonyms.pseudonymize(rows, "secret").orderBy("doc_id").collect()]
    assert found[0] != small and re.fullmatch("[0-9a-f]{32}", found[0])
    assert found[1] == found[0].upper() and found[2] == found[0]


def test_names_accounts_and_addresses_in_any_alphabet(spark):
    # Invented names; the account numbers are the usual examples.
    values = ["иван.петров@mail.example.com", "Γιώργος7@mail.example.com", "小林@mail.example.com", "DE89370400440532013000",
              "GB82 WEST 1234 5698 7654 32", "2001:db8:85a3::8a2e:370:7334", "2001:DB8:0:0:8:800:200C:417A"]
    plain = ["DE88370400440532013000", "10:20:30", "std::vector", "a:b:c", "12::"]
    rows = [(i, f"({value}), {value}.", 5) for i, value in enumerate(values + plain)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_pseudonyms int")
    found = pseudonyms.pseudonymize(documents, "secret").orderBy("doc_id").collect()
    for value, row in zip(values, found):
        first, second = re.fullmatch(r"\((.+)\), (.+)\.", row.text).groups()
        assert first == second != value and row.n_pseudonyms == 2
        assert [c for c in first if c in ":. @"] == [c for c in value if c in ":. @"]
        assert not set(re.findall(r"[^\W\d_]{3,}", value.split("@")[0])) & set(re.findall(r"[^\W\d_]{3,}", first.split("@")[0]))
        if value[:2] in ("DE", "GB"):
            digits = "".join(str(int(c, 36)) for c in first[4:].replace(" ", "") + first[:4])
            assert first[:2] == value[:2] and int(digits) % 97 == 1
    assert [row.text for row in found[len(values):]] == [text for _, text, _ in rows[len(values):]]
    replaced = pseudonyms.replace_personal_data(documents)
    assert replaced.columns == documents.columns and replaced.first().n_pseudonyms == 5


def test_dates_with_slashes_stay_different(spark):
    days = spark.range(800).select(F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    texts = days.select(F.explode(F.array(F.date_format("d", "MM/dd/yyyy"), F.date_format("d", "dd/MM/yyyy"))).alias("text")).distinct()
    found = pseudonyms.pseudonymize(texts, "secret")
    assert found.select("text").distinct().count() == texts.count() > 1200


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permute_text(F.col("n"), F.lit("k"), "n", [pseudonyms.DIGITS])).distinct().count() == 1000
    assert spark.range(997).select(mixing.permuted_index(F.col("id"), F.lit(997), F.lit(1))).distinct().count() == 997


def test_mix_meets_targets_and_limits(documents, empty):
    found = mixing.mixed_words(documents).collect()
    assert len(found) == len(ROWS) and all(r.taken <= 2 * r.size for r in found)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(r.size for r in found), rel=0.05)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_words(documents.repartition(5)).collect()))
    assert mixing.mixed_words(empty).count() == 0 and mixing.mixed_blocks(empty).count() == 0


def test_targets_share_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    # Weights 5, 2 and 1 for 3015 words: a stops at 20, b at 2000, and the rest is left for null.
    assert {r.source: round(r.target) for r in mixing.source_targets(sizes).collect()} == {"a": 20, "b": 1997, None: 998}


def test_license_notices(spark, empty):
    rows = [(1, "Some text. Released under the MIT license. More."), (2, "licensed\nunder CC BY-NC 4.0"), (3, None), (4, ""), (5, "under the license")]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}
    assert license_scan.license_notices(empty).count() == 0


def test_license_notices_across_lines_and_within_long_sentences(spark):
    header = """
    # This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version."""
    long = [prose(i, 40).rstrip(".") + " released under the MIT License " + prose(100 + i, 40) for i in range(20)]
    rows = [(0, prose(200) + header + prose(201)), *enumerate(long, 1)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "GPL-3.0"), *((i, "MIT") for i in range(1, 21))}


def test_usual_license_lines_are_told_apart(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or"
    clauses = "and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    third = "Neither the name of the holder nor the names may be used to endorse or promote products derived from this software without specific prior written permission. "
    texts = {
        "Licensed under the MIT License.": {"MIT"},
        "// SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "SPDX-License-Identifier: MIT": {"MIT"},
        "SPDX-License-Identifier: GPL-3.0-or-later": {"GPL-3.0"},
        gnu.format("", "2"): {"GPL-2.0"},
        gnu.format("", "3"): {"GPL-3.0"},
        gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        gnu.format("Lesser ", "3"): {"LGPL-3.0"},
        gnu.format("Affero ", "3"): {"AGPL-3.0"},
        clauses.format(""): {"BSD-2-Clause"},
        clauses.format(third): {"BSD-3-Clause"},
        "The license identifier is on the back of the card.": set(),
    }
    rows = [(i, f"{prose(i)} {text} {prose(50 + i)}") for i, text in enumerate(texts)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_many_license_templates_equal_brute_force(spark, monkeypatch):
    notices = [(f"L{i}", prose(3000 + i, 3 + i % 60)) for i in range(500)] + [("L1", prose(3001, 4)), ("none", "..."), ("null", None)]
    chance = random.Random(4)
    texts = []
    for i in range(60):
        words = notices[chance.randrange(500)][1].split()
        for _ in range(chance.randint(0, 2)):
            words[chance.randrange(len(words))] = "changed"
        texts.append(f"{prose(i, 30)} {' '.join(words)} {prose(100 + i, 30)}")

    def runs(text, length):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}

    expected = {}
    for i, text in enumerate(texts):
        for name, notice in notices[:500]:
            length = min(5, len(notice.split()))
            wanted = runs(notice, length)
            share = len(wanted & runs(text, length)) / len(wanted)
            if share >= 0.8:
                expected[i, name] = share
    table = spark.createDataFrame(notices, "license string, notice string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r.containment for r in license_scan.license_notices(documents, table).collect()}
    assert found == pytest.approx(expected) and len(found) > 30
    monkeypatch.setattr(license_scan, "PART_SHINGLES", 5000)
    assert license_scan.license_notices(documents, table).count() == len(found)
    assert license_scan.license_notices(documents, table.limit(0)).isEmpty()


def test_lattice_sums_over_all_segmentations():
    import numpy as np
    import pyarrow as pa

    with open(token_quality.default_vocabulary(), "rb") as file:
        pieces = subword_lattice.read_pieces(file.read(), 1)
    known = dict(zip(pieces.hashes.tolist(), np.exp(pieces.log_probability[0])))

    def probability(spelled: bytes) -> float:
        if not spelled:
            return 1.0
        total, value = 0.0, np.zeros(1, dtype=np.uint64)
        for i, byte in enumerate(spelled[: subword_lattice.LONGEST_PIECE]):
            value = subword_lattice._extend(value, np.array([byte], dtype=np.uint64))
            total += known.get(int(value[0]), 0.0) * probability(spelled[i + 1 :])
        return total

    words = ["the", "a", "station", "tion", "é"]
    found = np.exp(subword_lattice.word_log_probabilities(pieces, pa.array(words))[0])
    assert found == pytest.approx([probability(b" " + w.encode()) for w in words])


def test_long_unseen_words_cost_by_their_length(spark):
    words = [prose(i, 2000).replace(" ", "")[:length] for i, length in ((1, 1000), (2, 4000))]
    rows = [(i, text, "en") for i, text in enumerate(TEXTS)] + [(100 + i, word, "en") for i, word in enumerate(words)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = subword_lattice.lattice_scores(documents, F.col("doc_id") >= 100, token_quality.default_vocabulary())
    short, long = (r.score for r in found.where("doc_id >= 100").orderBy("doc_id").collect())
    assert short < -400 and long / short == pytest.approx(4, rel=0.1)


def test_lattice_scores_of_odd_rows(documents, empty):
    held_out = F.col("doc_id") % 5 == 1
    found = subword_lattice.lattice_scores(documents, held_out, token_quality.default_vocabulary()).collect()
    assert len(found) == len(ROWS) and all(r.score < 0 and r.base_score < 0 for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (103, 104, 105)} == {1}
    assert subword_lattice.lattice_scores(empty, held_out, token_quality.default_vocabulary()).count() == 0


def test_the_pieces_alone_give_each_word_its_own_share(spark):
    rows = [*enumerate(TEXTS), (100, TEXTS[0]), (101, f"{TEXTS[0]}\n{TEXTS[0].upper()}"), (102, None), (103, TEXTS[0] + " " + prose(70, 1))]
    documents = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    found = subword_lattice.lattice_scores(documents, F.col("doc_id") >= 100, token_quality.default_vocabulary())
    once, twice, none, longer = (r.lattice_score for r in found.where("doc_id >= 100").orderBy("doc_id").collect())
    assert longer < once < none < 0 and twice - none == pytest.approx(2 * (once - none))


def test_more_documents_are_ordered_in_more_buckets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKETS", 1)
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 3)
    _, buckets = mixing.place_documents(documents, ["doc_id"])
    assert buckets.select("bucket").distinct().count() > 4
    assert sum(r.taken for r in mixing.mixed_words(documents).collect()) == pytest.approx(1.5 * sum(len((row[1] or "").split()) for row in ROWS), rel=0.05)


def test_preferences_are_learned(spark, documents, empty):
    rows = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = pairwise_quality.preference_scores(labelled, labelled, F.col("doc_id") >= 100).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found) and len(found) == 200
    odd = pairwise_quality.preference_scores(documents, labelled, F.lit(False)).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)
    assert pairwise_quality.preference_scores(empty, labelled.limit(0), F.lit(False)).count() == 0
