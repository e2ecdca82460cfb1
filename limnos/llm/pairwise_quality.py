"""Document quality learned from preferences: the Bradley-Terry model on text features.

A good and a bad document make a pair in which the good one is preferred. The
probability of that is a logistic function of the difference of their scores, and a
score is a weighted sum of features. The weights minimize the logistic loss over the
pairs. A quantile of the labelled documents' scores then divides good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import Words, hash_words, split_words
from limnos.session import checkpointed

#: The weights are fitted on so many labelled documents at most, half of them good if there are enough.
MOST_FITTED = 20_000
PARTNERS = 8
PENALTY = 1e-3
#: The threshold is sought among so many quantiles of the scores of all labelled documents.
QUANTILES = 400

CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:'-()\"",
    "shouts": b"!?",
    "marks": b"#$%&*+/<=>@[]^_`{|}~\\",
    "breaks": b"\n",
}
FEATURES = [
    "length", "word_length", "distinct", "echoes", "most_common", "other_letters",
    *[f"{name}_share" for name in CHARACTER_CLASSES], *[f"{name}_number" for name in CHARACTER_CLASSES], "echo_number", "capital_words",
]
_CLASS = np.full(256, len(CHARACTER_CLASSES), dtype=np.uint8)
for _number, _members in enumerate(CHARACTER_CLASSES.values()):
    _CLASS[list(_members)] = _number


def text_features(words: Words) -> np.ndarray:
    """One row of FEATURES for each row of ``words``; all 0 for a text without words."""

    def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    kinds = _CLASS[words.data]
    counts = np.stack([sums(kinds == number, words.offsets) for number in range(len(CHARACTER_CLASSES))], axis=1)
    size = np.maximum(np.diff(words.offsets), 1)
    n = np.diff(words.bounds)
    hashes = hash_words(words)
    echo = np.zeros(len(hashes), dtype=bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    echo[words.bounds[:-1][n > 0]] = False
    echoes = sums(echo, words.bounds)
    shouted = (kinds[words.starts] == 0) & (kinds[np.minimum(words.starts + 1, len(kinds) - 1)] == 0) & (words.ends - words.starts > 1)
    distinct, common = np.zeros(len(n)), np.zeros(len(n))
    for i in np.flatnonzero(n):
        times = np.unique(hashes[words.bounds[i] : words.bounds[i + 1]], return_counts=True)[1]
        distinct[i], common[i] = np.log(len(times)) / np.log(n[i] + 1), times.max() / n[i]
    several = np.maximum(n, 1)
    out = np.column_stack(
        [
            np.log1p(n), np.log1p(sums(words.ends - words.starts, words.bounds) / several), distinct,
            echoes / several, common, 1 - counts.sum(axis=1) / size, counts / size[:, None], np.log1p(counts), np.log1p(echoes),
            sums(shouted, words.bounds) / several,
        ]
    )
    out[n == 0] = 0
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, len(FEATURES))), *[text_features(words) for words in split_words(batch.column(1))]])
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], names=["doc_id", *FEATURES])


def fit_preferences(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the features, by Newton's method on the pairs' logistic loss.

    Each document gets PARTNERS partners of the other kind, in a fixed pseudorandom
    order. With only one kind there is no preference, and all weights are 0.
    """
    scale = features.std(axis=0)
    scale[scale == 0] = 1
    high, low = features[good] / scale, features[~good] / scale
    weights = np.zeros(features.shape[1])
    if not len(high) or not len(low):
        return weights
    random = np.random.default_rng(5)
    count = PARTNERS * max(len(high), len(low))
    first, second = (np.concatenate([random.permutation(n) for _ in range(-(-count // n))])[:count] for n in (len(high), len(low)))
    difference = high[first] - low[second]
    for _ in range(30):
        preferred = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - preferred) / count - PENALTY * weights
        curve = (difference * (preferred * (1 - preferred))[:, None]).T @ difference / count + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def quantile_threshold(scores: DataFrame) -> float:
    """The quantile of ``score`` that divides the ``good`` from the others with the fewest errors.

    Of equally good quantiles the middle is taken. Without rows it is 0.
    """
    shares = [(i + 1) / (QUANTILES + 1) for i in range(QUANTILES)]
    found = scores.agg(F.percentile_approx("score", shares, 100_000)).first()[0]
    if not found:
        return 0.0
    cuts = np.unique(found)
    above = F.size(F.filter(F.array(*map(F.lit, cuts.tolist())), lambda cut: cut <= F.col("score")))
    good, bad = np.zeros(len(cuts) + 1), np.zeros(len(cuts) + 1)
    for place, is_good, count in scores.groupBy(above, "good").count().collect():
        (good if is_good else bad)[place] += count
    errors = np.cumsum(good)[:-1] + bad.sum() - np.cumsum(bad)[:-1]
    best = np.flatnonzero(errors == errors.min())
    lower = cuts[max(best[0] - 1, 0)] if len(best) == 1 else cuts[best[0]]
    return float((lower + cuts[best[-1]]) / 2)


def preference_scores(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Quality of every row of ``documents`` (``doc_id``, ``text``), from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents and 0 for bad ones;
    other labels are ignored, and so are those of rows for which ``held_out`` is true.
    Returns ``doc_id``, ``score`` and ``predicted``, 1 if the score is 0.5 or more. Null
    and empty texts have features of 0 and are scored like others.
    """
    measured = checkpointed(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _features, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
        )
    )
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    labelled = checkpointed(measured.where(~F.coalesce(held_out, F.lit(False))).join(known, "doc_id"))
    kinds = [
        labelled.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_FITTED // 2).select("good", *FEATURES).toPandas()
        for kind in (True, False)
    ]
    sample = np.concatenate([kind[FEATURES].to_numpy(np.float64) for kind in kinds])
    weights = fit_preferences(sample, np.concatenate([kind["good"].to_numpy(bool) for kind in kinds]))
    strength = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, weights)), F.lit(0.0))
    threshold = quantile_threshold(labelled.select("good", strength.alias("score")))
    score = 1 / (1 + F.exp(F.lit(threshold) - strength))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents of a corpus, learned from the labels of two thirds of them."""
    folder = tables_dir.rstrip("/")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = preference_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
