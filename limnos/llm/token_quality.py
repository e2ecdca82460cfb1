"""Quality rules that use a public tokenizer's vocabulary.

Text that a vocabulary fits badly (wrong encoding, shouting, markup, lists of
symbols, loops) takes more or other tokens than ordinary text of its language.
Three measures say so: characters per token, the share of tokens that hold only
part of a character (byte fallback), and the entropy of the tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import Words, hash_words, mix, split_words
from limnos.session import checkpointed

#: Split pattern of the rank files of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: A longer run of characters without a space is encoded in parts of this size; the text around it stays whole.
LONGEST_RUN = 2000
#: Bands reach so many interquartile ranges beyond the quartiles.
BAND_WIDTH = 3.0
#: Quartiles are taken from so many documents at least.
BAND_DOCUMENTS = 50

MEASURES = ["chars_per_token", "fallback_share", "token_entropy"]
#: Bands reach at least so far beyond the quartiles, so that a few foreign letters among like texts don't count.
LEAST_REACH = {"chars_per_token": 0.1, "fallback_share": 0.05, "token_entropy": 0.05}
#: Characters per token vary by chance in short texts; their band reaches at least this over the root of the tokens.
CHANCE_REACH = 3.5
#: Limits where too few texts are alike. Ordinary text keeps them in all scripts that the vocabulary covers.
FIXED_BANDS = {"chars_per_token": (0.7, 8.0), "fallback_share": (0.0, 0.6), "token_entropy": (0.3, 1.0)}
RULE_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)
_LONG_RUN = re.compile(rf"\s?\S{{{LONGEST_RUN + 1},}}")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS.encode())] = True


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoding of a rank file, and which of its tokens hold only part of a character."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    partial = np.zeros(max(ranks.values()) + 1, dtype=bool)
    for token, rank in ranks.items():
        partial[rank] = "�" in token.decode("utf-8", "replace")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), partial


def repeated_words(word_hashes: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """Number of words that lie in a run of ``window`` words found twice or more."""
    count = len(word_hashes) - window + 1
    if count < 2:
        return 0
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(window):
        runs = mix(runs + np.uint64(i + 1)) + word_hashes[i : i + count]
    _, inverse, times = np.unique(runs, return_inverse=True, return_counts=True)
    begins = np.flatnonzero(times[inverse] > 1)
    if not len(begins):
        return 0
    change = np.zeros(len(word_hashes) + 1, dtype=np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + window, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def split_long_runs(text: str) -> list[str]:
    """``text`` in parts: what lies between long runs as it is, each long run, with the space before it, in pieces."""
    parts, done = [], 0
    for run in _LONG_RUN.finditer(text):
        parts.append(text[done : run.start()])
        parts += [text[i : min(i + LONGEST_RUN, run.end())] for i in range(run.start(), run.end(), LONGEST_RUN)]
        done = run.end()
    return [*parts, text[done:]]


def token_measures(text: str, longest_word: int, ranks_file: bytes) -> tuple[int, float | None, float | None, float | None]:
    """Tokens, characters per token, byte-fallback share, and entropy relative to distinct tokens throughout."""
    encoding, partial = _encoder(ranks_file)
    parts = split_long_runs(text) if longest_word > LONGEST_RUN else [text]
    tokens = np.concatenate([np.array(encoding.encode_ordinary(part), dtype=np.int64) for part in parts])
    if not len(tokens):
        return 0, None, None, None
    times = np.unique(tokens, return_counts=True)[1] / len(tokens)
    entropy = float(-(times * np.log2(times)).sum() / np.log2(len(tokens))) if len(tokens) > 1 else 0.0
    return len(tokens), len(text) / len(tokens), float(partial[tokens].mean()), entropy


def _measure_rows(words: Words, texts: list[str], ranks_file: bytes) -> Iterator[tuple]:
    hashes = hash_words(words, fold_case=False)
    lengths = words.ends - words.starts
    for i, text in enumerate(texts):
        own = slice(words.bounds[i], words.bounds[i + 1])
        part = words.data[words.offsets[i] : words.offsets[i + 1]]
        characters = (part & 0xC0) != 0x80
        blank = (part == 32) | ((part >= 9) & (part <= 13))
        yield (
            own.stop - own.start,
            int((characters & ~blank).sum()),
            int(_SYMBOL[part].sum()),
            repeated_lines(text),
            repeated_words(hashes[own]),
            *token_measures(text, int(lengths[own].max(initial=0)), ranks_file),
        )


def _measurer(ranks_file) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in split_words(batch.column(1)):
                last = words.first_row + len(words.bounds) - 1
                texts = [t or "" for t in batch.column(1)[words.first_row : last].to_pylist()]
                rows += _measure_rows(words, texts, ranks_file.value)
            names = [c.split()[0] for c in RULE_COLUMNS.split(", ")]
            kinds = [pa.float64() if c.endswith("double") else pa.int64() for c in RULE_COLUMNS.split(", ")]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["carried", *names])

    return measure


def _limits(measure: str) -> Column:
    """Lower and upper limit of a measure from the quartiles of like texts, of their language, or else fixed ones."""
    least = F.lit(LEAST_REACH[measure])
    if measure == "chars_per_token":
        least = F.greatest(least, CHANCE_REACH / F.pow(F.lit(2.0), F.col("band_length") / 2))
    quartiles = F.when(F.col("band_size") >= BAND_DOCUMENTS, F.col(measure)).when(
        F.col("language_size") >= BAND_DOCUMENTS, F.col(f"language_{measure}")
    )
    reach = F.greatest(BAND_WIDTH * (quartiles[1] - quartiles[0]), least)
    low, high = FIXED_BANDS[measure]
    return F.struct(
        F.coalesce(quartiles[0] - reach, F.lit(low)).alias("low"), F.coalesce(quartiles[1] + reach, F.lit(high)).alias("high")
    ).alias(f"{measure}_band")


def judge_documents(documents: DataFrame, vocabulary_path: str, carry: list[str] | None = None) -> DataFrame:
    """Measure and judge every row of ``documents`` (columns ``text`` and ``lang``).

    Returns ``carried``, a struct with the input columns named in ``carry`` (all by
    default), the measures, ``base_failed`` and ``kept``.

    Two rules hold for all texts: at least 20 words, and at most 30 % of the words in
    runs of eight words that the text repeats. Texts that pass are judged by bands:
    for each language and each doubling of length, every measure must lie within
    three interquartile ranges of the quartiles of all such texts, or within LEAST_REACH
    where that is more. Groups of under 50 texts take the band of their whole language.
    If that has under 50 texts too, FIXED_BANDS hold; texts of other languages are no
    measure, as clean text in another script differs from them. Rows without a language
    count as one more language. Null and empty texts count no words and fail. ``vocabulary_path`` names a rank file that the driver can read.
    """
    spark = documents.sparkSession
    with open(vocabulary_path, "rb") as file:
        ranks_file = spark.sparkContext.broadcast(file.read())
    carry = carry or documents.columns
    own_name = "language" + "_" * max(map(len, carry))  # longer than any other name
    carried = documents.select(
        F.struct(*carry, F.col("lang").cast("string").alias(own_name)).alias("carried"),
        F.col("text").cast("string").alias("text"),
    )
    kind = carried.schema["carried"].dataType.simpleString()
    measured = checkpointed(carried.mapInArrow(_measurer(ranks_file), f"carried {kind}, {RULE_COLUMNS}"))

    judged = measured.withColumns(
        {
            "band_language": F.coalesce(F.col("carried")[own_name], F.lit("")),
            "band_length": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        }
    )
    groups = checkpointed(
        judged.where("NOT base_failed")
        .rollup("band_language", "band_length")
        .agg(F.count("*").alias("band_size"), *[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(m) for m in MEASURES])
    )
    languages = groups.where("band_length IS NULL").select(
        "band_language", F.col("band_size").alias("language_size"), *[F.col(m).alias(f"language_{m}") for m in MEASURES]
    )
    # A written table has a known size, so Spark sends it to all tasks only if it is small.
    bands = checkpointed(
        groups.where("band_length IS NOT NULL")
        .join(languages, "band_language")
        .select("band_language", "band_length", *map(_limits, MEASURES))
    )
    outside = F.lit(False)
    for measure in MEASURES:
        outside = outside | ~F.col(measure).between(F.col(f"{measure}_band.low"), F.col(f"{measure}_band.high"))
    return judged.join(bands, ["band_language", "band_length"], "left").select(
        "carried",
        *[c.split()[0] for c in RULE_COLUMNS.split(", ")],
        "base_failed",
        (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"),
    )


def default_vocabulary() -> str:
    """Rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def keep_good_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep, with all their columns."""
    kept = judge_documents(documents, vocabulary_path or default_vocabulary()).where("kept")
    return kept.select(*[F.col(f"carried.`{c}`") for c in documents.columns])


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of a corpus."""
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    judged = judge_documents(documents, default_vocabulary(), carry=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdict = [*counts, "base_failed", "kept"]
    return judged.select("carried.doc_id", *verdict, *[c for c in judged.columns if c not in ("carried", *verdict)])
