"""Licence notices in texts, retrieved by MinHash over overlapping windows.

Windows slide over a text's words, whatever its lines and sentences, and are half
as long again as a template. A notice with up to a quarter more shingles than the
template lies in a window whole. A window's signature has one minimum of its five-word
shingles for each of BANDS permutations. A window is compared with the template if a
minimum agrees, and the template's shingles in it are then counted exactly.

A window with 80 % of a template's shingles shares at least 0.8 / 1.7 of all shingles
with it, so it is missed with a probability of (0.9 / 1.7) ** BANDS, or 1 in 26,000.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.session import checkpointed

SHINGLE_WORDS = 5
BANDS = 16
CONTAINED = 0.8
#: Templates are sent to all tasks. Larger tables of them are dealt into parts of about this size, searched for in turn.
PART_SHINGLES = 4_000_000

#: Licences that files name in a line of their own.
IDENTIFIERS = [
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
#: Common notices by licence identifier. Licences of one family differ in a word or two, so
#: their notices are cut short enough for such a word to break over a fifth of the shingles.
NOTICES = [
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "under the GNU General Public License, version 2."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS],
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_text(text: Column) -> Column:
    """Words in order, without case and punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def runs(words: Column, length: int, first: list[str] | None = None) -> Column:
    """Hashes of all runs of ``length`` words in order, or of those only that begin with a word in ``first``."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    if first is not None:
        starts = F.filter(starts, lambda i: F.get(words, i).isin(first))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(length)]))


def windows(found: Column, wanted: Column) -> Column:
    """Overlapping windows of a text's shingles for a template of ``wanted`` shingles."""
    spare = F.floor(wanted / 4).cast("int")
    starts = F.sequence(F.lit(1), F.size(found), spare + 1)
    return F.transform(starts, lambda start: F.slice(found, start, wanted + 2 * spare))


def _least_shingle(hashes: Column, band: int) -> Column:
    """The shingle that comes first in the permutation of a band."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("place"), h.alias("hash"))))["hash"]


def _templates(notices: DataFrame) -> DataFrame:
    """Templates with their distinct shingles and signature; one of fewer than five words is a single shingle."""
    words = notices.select(F.col("license").cast("string"), F.col("notice").cast("string")).distinct().withColumn("words", split_text(F.col("notice")))
    whole = F.xxhash64("words")
    for length in range(1, SHINGLE_WORDS):
        whole = F.when(F.size("words") == length, F.xxhash64(*[F.get("words", F.lit(n)) for n in range(length)])).otherwise(whole)
    wanted = F.when(F.size("words") < SHINGLE_WORDS, F.array(whole)).otherwise(F.array_distinct(runs(F.col("words"), SHINGLE_WORDS)))
    hashed = words.where(F.size("words") > 0).select("*", F.xxhash64("license", "notice").alias("template"), wanted.alias("wanted"))
    return hashed.withColumn("minima", F.array(*[_least_shingle(F.col("wanted"), band) for band in range(BANDS)]))


def _search(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Shares of each template's shingles in the windows of ``documents`` that have 80 % of them."""
    keys = templates.select("template", "minima", F.explode(F.array_distinct("minima")).alias("hit"))
    hits = [row.hit for row in keys.select("hit").distinct().collect()]  # BANDS a template at most
    retrieved = F.from_json(F.lit(json.dumps(hits)), "array<bigint>")
    size = F.size("words")
    short = templates.where(size < SHINGLE_WORDS).groupBy(size.alias("length")).agg(F.collect_set(F.get("words", F.lit(0))).alias("first")).collect()

    def shingles(words: Column) -> Column:
        return F.concat(runs(words, SHINGLE_WORDS), *[runs(words, row.length, row.first) for row in short])

    def agrees(window: Column) -> Column:
        same = F.lit(False)
        for band in range(BANDS):
            same = same | (_least_shingle(window, band) == F.get("minima", F.lit(band)))
        # Minima can only agree where the window has a shingle that is one of the template's.
        return F.arrays_overlap(window, F.col("minima")) & same

    near = F.filter(windows(F.col("found"), F.size("wanted")), agrees)
    shares = F.transform(near, lambda window: F.size(F.array_intersect(window, F.col("wanted"))) / F.size("wanted"))
    return (
        documents.select("doc_id", _with(split_text(F.col("text").cast("string")), shingles).alias("found"))
        # Most texts have none of these shingles, and so no window whose minima agree.
        .where(F.arrays_overlap("found", retrieved))
        .select("doc_id", "found", F.explode(F.array_intersect("found", retrieved)).alias("hit"))
        .join(F.broadcast(keys), "hit")
        # A text meets a template once, by the first of the template's minima that it has.
        .where(F.col("hit") == F.get(F.array_intersect("minima", "found"), F.lit(0)))
        .join(F.broadcast(templates.select("template", "license", "notice", "wanted")), "template")
        .select("doc_id", "license", "notice", F.filter(shares, lambda share: share >= CONTAINED).alias("shares"))
        .where(F.size("shares") > 0)
    )


def license_notices(documents: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licences that the texts of ``documents`` (``doc_id``, ``text``) mention.

    Returns ``doc_id``, ``license``, ``notice`` (the template), ``containment`` (largest
    share of the template's shingles in one window, 0.8 at least) and ``windows`` (how
    many of the text's windows have it). Case, punctuation and spacing don't count. Null
    and empty texts have no notice. Rows that repeat a doc_id are taken together.

    ``notices`` is a table of templates (``license``, ``notice``), NOTICES by default. They may be
    single lines or whole licences. One of fewer than five words must occur word for word.
    Nulls, repeated rows and templates without a word are left out.
    """
    if notices is None:
        notices = documents.sparkSession.createDataFrame(NOTICES, "license string, notice string")
    templates = checkpointed(_templates(notices))
    parts = max(1, -(-(templates.agg(F.sum(F.size("wanted"))).first()[0] or 0) // PART_SHINGLES))
    matches = [_search(documents, templates.where(F.pmod("template", F.lit(parts)) == part)) for part in range(parts)]
    return (
        reduce(DataFrame.unionByName, matches)
        .groupBy("doc_id", "license", "notice")
        .agg(F.max(F.array_max("shares")).alias("containment"), F.sum(F.size("shares")).alias("windows"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents of a corpus."""
    return license_notices(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
