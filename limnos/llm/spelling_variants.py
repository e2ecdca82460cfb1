"""Groups of spelling variants: words that differ by one code point.

The vocabulary is held as a minimised finite-state acceptor. Composed with a transducer that
makes one edit, and with the acceptor again, it accepts exactly the pairs of words that
are one edit apart. An edit leaves the first or the second half of a word as it is, so the
acceptor is split by halves: each half that several words share is an initial state of its own,
and tasks enumerate the pairs from their initial states.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.llm.buckets import deal_buckets
from limnos.session import checkpointed

LEAST_CHARACTERS = 6
LEAST_OCCURRENCES = 5
#: A word is a variant of a near word that occurs so many times as often.
FORM_RATIO = 5

#: A-Z become a-z; all other bytes stay.
LOWER_CASE = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
#: Letters a-z and the code points from U+00C0 to U+00FF, in lower-cased UTF-8.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

_ENTRIES = 500_000
_BLOCK = 50_000
_TASK_ROWS = 100_000


class Acceptor:
    """A minimised acyclic acceptor with one initial state for each list of words added.

    Equal states are kept once, whatever list they come from. ``arcs`` gives for each state its
    next states by character, with the number of words that come before theirs, so a path spells the position of its
    word in its sorted list.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        content = (final, tuple(arcs))
        number = self.numbers.get(content)
        if number is None:
            number = self.numbers[content] = len(self.final)
            size, placed = int(final), {}
            for character, target in arcs:
                placed[character] = (target, size)
                size += self.sizes[target]
            self.final.append(final)
            self.arcs.append(placed)
            self.sizes.append(size)
        return number

    def add(self, words: Sequence[str]) -> int:
        """Initial state that accepts the given words, which are different and sorted."""
        # Open states along the last word; those that the next word doesn't pass are finished.
        last, path = "", [[False, []]]
        for word in [*words, ""]:
            shared = len(commonprefix([last, word]))
            while len(path) > shared + 1:
                finished = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], finished))
            if word or not last:
                path.extend([False, []] for _ in word[shared:])
                path[-1][0] = True
            last = word
        return self._state(*path[0])

    def one_edit_pairs(self, initial: int) -> Iterator[tuple[int, int]]:
        """Positions of each two words from ``initial`` that are one edit apart, each pair once.

        The first word of a pair has one code point more, or the smaller one where they differ.
        The transducer copies, then drops or replaces a code point, then copies the rest. Of a
        run of equal code points it drops the last, so that a pair has a single path.
        """
        before_edit = None
        stack = [(initial, initial, 0, 0, before_edit)]
        while stack:
            one, other, first, second, barred = stack.pop()
            if barred is before_edit:
                arcs = list(self.arcs[one].items())
                for place, (character, (target, skipped)) in enumerate(arcs):
                    if self.sizes[target] > 1:
                        stack.append((target, target, first + skipped, first + skipped, before_edit))
                    stack.append((target, one, first + skipped, first, character))
                    for _, (replaced, passed) in arcs[place + 1 :]:
                        stack.append((target, replaced, first + skipped, first + passed, ""))
                continue
            if self.final[one] and self.final[other]:
                yield first, second
            others = self.arcs[other]
            for character, (target, skipped) in self.arcs[one].items():
                if character in others and character != barred:
                    copied, passed = others[character]
                    stack.append((target, copied, first + skipped, second + passed, ""))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def as_batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            counts.update(WORD.findall((text.as_py() or b"").translate(LOWER_CASE)))
            if len(counts) > _ENTRIES:
                yield as_batch(counts)
                counts = Counter()
    yield as_batch(counts)


def _near_words(rows: pa.Table) -> pa.Table:
    """Pairs of words one edit apart within the parts of a task, in both directions."""
    acceptor = Acceptor()
    ones, others = [], []
    rows = rows.sort_by([("part", "ascending"), ("half", "ascending"), ("rest", "ascending")])
    groups = rows.append_column("row", pa.array(range(len(rows)))).group_by(["part", "half"], use_threads=False)
    for span in groups.aggregate([("row", "min"), ("row", "max")]).to_pylist():
        first = span["row_min"]
        rest = rows["rest"].slice(first, span["row_max"] - first + 1).to_pylist()
        for one, other in acceptor.one_edit_pairs(acceptor.add(rest)):
            ones.append(first + one)
            others.append(first + other)
    pairs = rows.select(["word", "n"])
    left, right = pairs.take(pa.array(ones + others, pa.int64())), pairs.take(pa.array(others + ones, pa.int64()))
    return pa.table({"word": left["word"], "near": right["word"], "near_n": right["n"]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, as ``word``, ``near`` and ``near_n``, in both directions.

    ``vocabulary`` has ``word`` and its count ``n``, one row for each word of two code points or more.

    A pair is found by the half that the edit leaves alone. Halves are measured on the shorter
    word, so each word is listed as the shorter one and as the longer one, by both halves.
    """
    length = F.length("word")
    cuts = F.explode(F.array(length, length - 1)).alias("shorter")
    start = F.floor(F.col("shorter") / 2).cast("int")
    end = F.col("shorter") - start
    listed = vocabulary.select("word", "n", cuts).select(
        "word", "n",
        F.explode(
            F.array(
                F.struct(
                    F.concat_ws("<", "shorter", F.substring("word", F.lit(1), start)).alias("half"),
                    F.substring("word", start + 1, length).alias("rest"),
                ),
                F.struct(
                    F.concat_ws(">", "shorter", F.substring("word", length - end + 1, end)).alias("half"),
                    F.substring("word", F.lit(1), length - end).alias("rest"),
                ),
            )
        ).alias("cut"),
    )
    dealt = deal_buckets(listed.select("word", "n", "cut.half", "cut.rest"), "half", "word", _BLOCK, _TASK_ROWS)
    return dealt.groupBy("task").applyInArrow(_near_words, "word string, near string, near_n long").distinct()


def _last_forms(forms: DataFrame, ratio: float) -> DataFrame:
    """``root`` of each word that has a form: the last one that forms lead to.

    Counts grow by ``ratio`` from form to form, so a chain is short, and each pass doubles the
    steps taken.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(
    documents: DataFrame,
    least_characters: int = LEAST_CHARACTERS,
    least_occurrences: int = LEAST_OCCURRENCES,
    ratio: float = FORM_RATIO,
) -> DataFrame:
    """Each word of ``documents`` (``text``) with the more frequent word that it is a variant of.

    Words are runs of the letters a-z and U+00C0 to U+00FF, with A-Z in lower case, that have
    ``least_characters`` code points and occur ``least_occurrences`` times over all texts;
    repeated rows count each time. Null and empty texts have no words, and other columns don't matter.

    Returns ``word``; ``form``, the most frequent word one code point away (inserted, deleted or replaced; of equally
    frequent ones the first), if it occurs at least ``ratio`` times as often, else null; ``root``, the last word that forms lead to;
    the count ``n``, the number of near words ``n_near`` and the form's count ``form_n``. ``ratio`` must be greater than 1.
    """
    counted = documents.select(F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
    vocabulary = checkpointed(
        counted.where(F.length("word") >= least_characters)
        .groupBy("word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_occurrences)
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= F.col("n") * ratio
    words = checkpointed(
        vocabulary.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
        )
    )
    return words.join(_last_forms(words.where("form IS NOT NULL"), ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
