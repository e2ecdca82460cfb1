"""Language-model scores that sum over all ways to spell a text with a subword vocabulary.

The vocabulary is a public one; each piece has a probability. A text's probability
is the sum over all its segmentations into pieces, found by a forward recursion in
log space. Pieces have a space at most in front, so every segmentation has a border
before each word, and a text's log probability is the sum of its words' ones.

Words that the training texts have are pieces of their own beside the public ones.
Each language has its own probabilities, and a text's score is the sum over the
languages it may be in.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.token_quality import default_vocabulary
from limnos.llm.words import Words, hash_words, split_words
from limnos.session import checkpointed

#: Longer pieces of the vocabulary aren't used; this counts the space in front.
LONGEST_PIECE = 12
#: Passes over all training words that fit the pieces' probabilities.
FIT_PASSES = 3
#: Taken off the count of each training word, and given to spellings by smaller pieces.
DISCOUNT = 0.75
#: Languages with a smaller share of the training texts share one model.
LEAST_LANGUAGE_SHARE = 0.02
#: Words with at least this share of all tokens are scored where they stand; there are 1 / share at most.
FREQUENT_SHARE = 1 / 200_000
#: Words are taken together up to so many bytes.
CHUNK_BYTES = 1 << 17

_FILTER_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """Vocabulary: piece hashes in order, with natural log probabilities by language and piece."""

    hashes: np.ndarray
    present: np.ndarray
    log_probability: np.ndarray


def _extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    mixed = (hashes + following + np.uint64(1)) * _FACTOR
    return mixed ^ (mixed >> np.uint64(32))


def read_pieces(ranks_file: bytes, languages: int) -> Pieces:
    """Lower-case pieces of a rank file without inner white space; earlier ones are likelier at first."""
    known: dict[int, float] = {}
    with np.errstate(over="ignore"):
        for line in ranks_file.splitlines():
            token, rank = line.split()
            piece = base64.b64decode(token)
            if len(piece) <= LONGEST_PIECE and piece == piece.lower() and not set(piece[1:]) & set(b" \t\n\r\v\f") and piece[0] not in b"\t\n\r\v\f":
                value = np.zeros(1, dtype=np.uint64)
                for byte in piece:
                    value = _extend(value, np.array([byte], dtype=np.uint64))
                known[int(value[0])] = 1 / (int(rank) + 100)
    hashes = np.array(sorted(known), dtype=np.uint64)
    weights = np.array([known[int(h)] for h in hashes])
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Pieces(hashes, present, np.tile(np.log(weights / weights.sum()), (languages, 1)))


def piece_table(pieces: Pieces, spelled: np.ndarray) -> np.ndarray:
    """Piece numbers by word, start and length less one; len(pieces.hashes) where there is no piece."""
    count, length = spelled.shape
    table = np.full((count, length, min(LONGEST_PIECE, length)), len(pieces.hashes), dtype=np.int32)
    rolling = np.zeros((count, length), dtype=np.uint64)
    wide = spelled.astype(np.uint64)
    for size in range(table.shape[2]):
        rolling = _extend(rolling[:, : length - size], wide[:, size:])
        at = np.nonzero(pieces.present[rolling >> np.uint64(64 - _FILTER_BITS)])
        values = rolling[at]
        place = np.minimum(np.searchsorted(pieces.hashes, values), len(pieces.hashes) - 1)
        table[at[0], at[1], size] = np.where(pieces.hashes[place] == values, place, len(pieces.hashes))
    return table


def forward(costs: np.ndarray) -> np.ndarray:
    """Log probability of each word's first 0, 1, ... bytes, given piece log probabilities by word, start and length."""
    count, length, longest = costs.shape
    reached = np.full((length + 1, count), -np.inf)
    reached[0] = 0
    for start in range(length):
        for size in range(min(longest, length - start)):
            np.logaddexp(reached[start + size + 1], reached[start] + costs[:, start, size], out=reached[start + size + 1])
    return reached


def expected_pieces(table: np.ndarray, costs: np.ndarray, reached: np.ndarray, out: np.ndarray) -> None:
    """Add to ``out`` how often each piece is expected in the words."""
    count, length, longest = costs.shape
    rest = np.full((length + 1, count), -np.inf)
    rest[length] = 0
    for start in range(length - 1, -1, -1):
        for size in range(min(longest, length - start)):
            through = costs[:, start, size] + rest[start + size + 1]
            np.logaddexp(rest[start], through, out=rest[start])
            share = np.exp(reached[start] + through - reached[length])
            np.add.at(out, table[:, start, size], share)


def _same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and spellings, with a space in front, of words of equal length, some at a time."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        length = int(lengths[order[first]])
        last = int(np.searchsorted(lengths[order], length, "right"))
        last = min(last, first + max(1, CHUNK_BYTES // (length + 1)))
        chosen = order[first:last]
        spelled = np.full((len(chosen), length + 1), 32, dtype=np.uint8)
        spelled[:, 1:] = data[offsets[chosen][:, None] + np.arange(length)]
        yield chosen, spelled
        first = last


def word_log_probabilities(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """Natural log probability of each word by language, over all its segmentations."""
    out = np.zeros((len(pieces.log_probability), len(words)))
    for chosen, spelled in _same_length(words):
        table = piece_table(pieces, spelled)
        for language, probabilities in enumerate(pieces.log_probability):
            out[language, chosen] = forward(np.append(probabilities, -np.inf)[table])[-1]
    return out


def _fitter(pieces) -> Callable:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces.value
        found = np.zeros((len(known.log_probability), len(known.hashes) + 1))
        for batch in batches:
            for language, probabilities in enumerate(known.log_probability):
                costs = np.append(probabilities, -np.inf)
                for chosen, spelled in _same_length(batch.column(0).filter(batch.column(1 + language))):
                    table = piece_table(known, spelled)
                    own = costs[table]
                    expected_pieces(table, own, forward(own), found[language])
        language, piece = np.nonzero(found[:, :-1])
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(piece), pa.array(found[language, piece])], names=["language", "piece", "times"])

    return fit


def fit_pieces(counts: DataFrame, pieces: Pieces) -> Pieces:
    """Fit the pieces' probabilities to all distinct training words by expectation maximization.

    ``counts`` has ``word`` and the columns ``trained_0``, ``trained_1``, ... by
    language. A pass gathers one sum for each language and piece. Half an occurrence
    is added to each piece, so that none becomes impossible.
    """
    context = counts.sparkSession.sparkContext
    languages = range(len(pieces.log_probability))
    trained = counts.select("word", *[(F.col(f"trained_{i}") > 0).alias(f"has_{i}") for i in languages])
    for _ in range(FIT_PASSES):
        sums = trained.mapInArrow(_fitter(context.broadcast(pieces)), "language long, piece long, times double")
        times = np.full(pieces.log_probability.shape, 0.5)
        for language, piece, found in sums.groupBy("language", "piece").agg(F.sum("times")).collect():
            times[language, piece] += found
        pieces = pieces._replace(log_probability=np.log(times / times.sum(axis=1, keepdims=True)))
    return pieces


def _word_counter(languages: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy()
            for words in split_words(batch.column(0)):
                hashes, first, inverse = np.unique(hash_words(words), return_index=True, return_inverse=True)
                rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)) + words.first_row
                lengths = words.ends[first] - words.starts[first]
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                data = _LOWER[words.data[np.repeat(words.starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]]
                # Texts that are held out have the number of languages as their language.
                times = np.bincount(inverse * (languages + 1) + language[rows], minlength=len(first) * (languages + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)),
                        *map(pa.array, times.reshape(len(first), -1).T.copy()),
                    ],
                    names=["hash", "word", *[f"trained_{i}" for i in range(languages)], "held_out"],
                )

    return count


def _word_scorer(pieces) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = word_log_probabilities(pieces.value, batch.column(1))
            names = [name for name in batch.schema.names if name != "word"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in names], *map(pa.array, scores)], names=[*names, *[f"spelled_{i}" for i in range(len(scores))]]
            )

    return score


class Frequent(NamedTuple):
    """Hashes of frequent words in order, and their figures by word: known, base score, score by language."""

    hashes: np.ndarray
    figures: np.ndarray


def _text_sums(words: Words, frequent: Frequent) -> Iterator[tuple]:
    hashes = hash_words(words)
    place = np.minimum(np.searchsorted(frequent.hashes, hashes), max(len(frequent.hashes) - 1, 0))
    found = frequent.hashes[place] == hashes if len(frequent.hashes) else np.zeros(len(hashes), dtype=bool)
    for i in range(len(words.bounds) - 1):
        own = slice(words.bounds[i], words.bounds[i + 1])
        here = place[own][found[own]]
        rare, times = np.unique(hashes[own][~found[own]], return_counts=True)
        yield own.stop - own.start, frequent.figures[here].sum(axis=0), rare, times


def _text_scorer(frequent) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [row for words in split_words(batch.column(1)) for row in _text_sums(words, frequent.value)]
            offsets = pa.array(np.cumsum([0, *(len(row[2]) for row in sums)]), pa.int32())
            rare = np.concatenate([np.zeros(0, np.uint64), *(row[2] for row in sums)]).view(np.int64)
            times = np.concatenate([np.zeros(0, np.int64), *(row[3] for row in sums)]).astype(np.int32)
            figures = np.array([row[1] for row in sums]).reshape(len(sums), frequent.value.figures.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([row[0] for row in sums], pa.int64()),
                    *map(pa.array, figures.T.copy()),
                    pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(rare), pa.array(times)], names=["hash", "n"])),
                ],
                names=["doc_id", "words", *[f"sum_{i}" for i in range(figures.shape[1])], "rare"],
            )

    return score


def word_score(own: Column, spelled: Column, total: int) -> Column:
    """log10 of (``own`` + exp(``spelled``)) / ``total``, in log space; ``own`` counts if positive."""
    counted = F.when(own > 0, F.ln(own))
    both = F.greatest(counted, spelled) + F.log1p(F.exp(-F.abs(counted - spelled)))
    return (F.coalesce(both, spelled) - float(np.log(total))) / float(np.log(10))


def lattice_scores(documents: DataFrame, held_out: Column, vocabulary_path: str) -> DataFrame:
    """Score every text of ``documents`` (``doc_id``, ``text``, ``lang``) with a model of those not ``held_out``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts), ``score`` (by the subword lattice, where words of
    the training texts are pieces too) and ``lattice_score`` (by the pieces of the public
    vocabulary alone), one row per input row. Case of A-Z doesn't count. Null and empty texts have an end only.
    ``held_out`` is a condition on the rows; where it is null, the row is learned from.

    Languages are told apart only when learning; a score depends on the text alone.
    Words are counted over the whole corpus. Frequent words, of which there is a
    bounded number, are scored while reading the texts. The others are joined by hash.
    """
    spark = documents.sparkSession
    context = spark.sparkContext
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    by_language = texts.where("NOT held_out").groupBy("lang").count()
    ends = by_language.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    common = by_language.where((F.col("count") >= LEAST_LANGUAGE_SHARE * ends) & F.col("lang").isNotNull()).orderBy("lang").collect()
    texts_by_language = [n for _, n in common] + [ends - sum(n for _, n in common)]  # at most 1 / LEAST_LANGUAGE_SHARE + 1
    languages = range(len(texts_by_language))
    number = F.lit(len(common))
    for i, (name, _) in enumerate(common):
        number = F.when(F.col("lang") == name, i).otherwise(number)

    columns = [*[f"trained_{i}" for i in languages], "held_out"]
    counts = checkpointed(
        texts.select("text", F.when(F.col("held_out"), len(languages)).otherwise(number).cast("long"))
        .mapInArrow(_word_counter(len(languages)), "hash long, word string, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("hash")
        .agg(F.min("word").alias("word"), *[F.sum(c).alias(c) for c in columns])
    )
    trained = sum((F.col(f"trained_{i}") for i in languages), F.lit(0))
    totals = counts.agg(
        F.sum(trained + F.col("held_out")), F.count_if(trained > 0), *[F.sum(f"trained_{i}") for i in languages], *[F.count_if(F.col(f"trained_{i}") > 0) for i in languages]
    ).first()
    all_words, distinct, *by_number = (x or 0 for x in totals)
    tokens = [words + n for words, n in zip(by_number, texts_by_language)]
    floor = sum(tokens) + 0.5 * (distinct + (ends > 0) + 1)
    with open(vocabulary_path, "rb") as file:
        pieces = fit_pieces(counts, read_pieces(file.read(), len(languages)))

    def score(i: int) -> Column:
        new = DISCOUNT * by_number[len(languages) + i] + 0.5
        return word_score(F.col(f"trained_{i}") - DISCOUNT, F.col(f"spelled_{i}") + float(np.log(new)), tokens[i] + 1).cast("float")

    shares = [(n + 0.5) / (ends + 0.5 * len(languages)) for n in texts_by_language]
    by_pieces = [F.col(f"spelled_{i}") + float(np.log(share)) for i, share in enumerate(shares)]
    likeliest = F.greatest(*by_pieces, F.lit(-np.inf))
    lattice = (likeliest + F.ln(sum((F.exp(value - likeliest) for value in by_pieces), F.lit(0.0)))) / float(np.log(10))
    figures = {"known": (trained > 0).cast("long"), "base": F.log10((trained + 0.5) / F.lit(floor)), "lattice": lattice, **{f"score_{i}": score(i) for i in languages}}
    spelled = ", ".join(f"spelled_{i} double" for i in languages)
    scored = checkpointed(
        counts.mapInArrow(_word_scorer(context.broadcast(pieces)), f"hash long, {', '.join(f'{c} long' for c in columns)}, {spelled}")
        .select("hash", (trained + F.col("held_out")).alias("times"), *[column.alias(name) for name, column in figures.items()])
    )
    is_frequent = F.col("times") >= FREQUENT_SHARE * all_words
    table = scored.where(is_frequent).toPandas()
    hashes = table["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent = Frequent(hashes[order], table[list(figures)].to_numpy(np.float64)[order])

    sums = ", ".join(f"sum_{i} double" for i in range(len(figures)))
    summed = checkpointed(
        texts.select("doc_id", "text")
        .mapInArrow(_text_scorer(context.broadcast(frequent)), f"doc_id long, words long, {sums}, rare array<struct<hash: long, n: int>>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        summed.select("row", F.explode("rare").alias("rare"))
        .select("row", "rare.hash", "rare.n")
        .join(scored.where(~is_frequent), "hash")
        .groupBy("row")
        .agg(*[F.sum(F.col("n") * F.col(name)).alias(f"rare_{name}") for name in figures])
    )
    known, base, lattice_sum, *scores = (F.col(f"sum_{i}") + F.coalesce(F.col(f"rare_{name}"), F.lit(0)) for i, name in enumerate(figures))
    in_language = [
        scores[i] + float(np.log10((texts_by_language[i] + 0.5) / (tokens[i] + 1)) + np.log10(shares[i]))
        for i in languages
    ]
    best = F.greatest(*in_language, F.lit(-np.inf))
    return summed.join(rare, "row", "left").select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (known + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(sum(tokens)).cast("long").alias("train_tokens"),
        (base + float(np.log10((ends + 0.5) / floor))).alias("base_score"),
        (best + F.log10(sum((F.pow(F.lit(10.0), s - best) for s in in_language), F.lit(0.0)))).alias("score"),
        (lattice_sum + float(np.log10((ends + 0.5) / (sum(tokens) + 1)))).alias("lattice_score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents of a corpus by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    scores = lattice_scores(documents, held_out, default_vocabulary())
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score")
