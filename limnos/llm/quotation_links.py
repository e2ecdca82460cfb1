"""Conversations rebuilt from messages that quote each other.

In mail and forum messages, ``>`` marks quoted lines, ``>>`` lines quoted twice.
Consecutive lines of one level are a passage. Mail programs wrap quoted text anew, so
a passage's overlapping runs of words, not its lines, are looked up in earlier messages of
the conversation. A message that a reply quotes holds the same runs one level less deep.
Passages found that way are quotes and go; marked lines that no message wrote, such as
prompts of an interpreter or quotations from books, are the author's own text and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos.llm.words import hash_words, mix, split_words
from limnos.session import checkpointed

QUOTE_MARKS = r"^(?:[ \t]*>)+"
#: Words in a run. Shorter passages and lines are looked up whole.
RUN_WORDS = 5


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word runs of messages ``(conv_id, turn, text)`` with the number of their passage in the message.

    What an author wrote has all its overlapping runs listed. A quote is cut into one run after another, the
    last one ending with the quote, so that each of its words is looked up.
    """
    for batch in batches:
        lines = pc.split_pattern(batch.column(2).fill_null(""), "\n")
        message = pc.list_parent_indices(lines).to_numpy()
        lines = pc.list_flatten(lines)
        plain = pc.replace_substring_regex(lines, QUOTE_MARKS, "")
        level = (pc.count_substring(lines, ">").to_numpy() - pc.count_substring(plain, ">").to_numpy()).astype(np.int64)
        begins = np.ones(len(level), dtype=bool)
        begins[1:] = (level[1:] != level[:-1]) | (message[1:] != message[:-1])
        passage = np.cumsum(begins)

        found = list(split_words(plain))
        word = np.concatenate([np.zeros(0, np.uint64), *map(hash_words, found)])
        in_line = np.concatenate([np.zeros(0, np.int64), *[np.diff(words.bounds) for words in found]])
        line = np.repeat(np.arange(len(in_line)), in_line)
        # chains[n] has the hash of n + 1 words from each word on.
        chains = [word]
        for n in range(1, RUN_WORDS):
            chains.append(mix(chains[-1][:-1] + np.uint64(n)) + word[n:] if len(word) > n else word[:0])

        inside = passage[line]
        whole = np.flatnonzero(inside[: len(chains[-1])] == inside[RUN_WORDS - 1 :]) if len(chains[-1]) else np.zeros(0, np.int64)
        in_passage = np.bincount(inside, minlength=passage[-1] + 1 if len(passage) else 1)
        begin = (np.cumsum(in_passage) - in_passage)[inside[whole]]
        last = begin + in_passage[inside[whole]] - RUN_WORDS
        whole = whole[(level[line[whole]] == 0) | ((whole - begin) % RUN_WORDS == 0) | (whole == last)]
        starts, sizes = [whole], [np.full(len(whole), RUN_WORDS)]
        several_lines = in_passage[passage] != in_line
        for first, count, listed in (
            (np.cumsum(in_line) - in_line, in_line, True),
            ((np.cumsum(in_passage) - in_passage)[passage], in_passage[passage], begins & several_lines),
        ):
            short = np.flatnonzero((count > 0) & (count < RUN_WORDS) & listed)
            starts.append(first[short])
            sizes.append(count[short])
        start, size = np.concatenate(starts), np.concatenate(sizes)
        hashes = np.zeros(len(start), dtype=np.uint64)
        for n, chain in enumerate(chains, 1):
            hashes[size == n] = chain[start[size == n]]

        at = line[start]
        first_passage = passage[np.searchsorted(message, message[at])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(message[at])),
                batch.column(1).take(pa.array(message[at])),
                pa.array(passage[at] - first_passage, pa.int64()),
                pa.array(level[at]),
                pa.array(hashes.view(np.int64)),
            ],
            names=["conv_id", "turn", "passage", "level", "run"],
        )


def own_text(text: str, quotes: set[int]) -> str:
    """A message without the passages in ``quotes`` and the lines that introduce them, as in "Ann wrote:"."""
    kept, passage, before = [], -1, None
    for line in text.split("\n"):
        level = re.match(QUOTE_MARKS, line)
        level = level[0].count(">") if level else 0
        if level != before:
            passage, before = passage + 1, level
            if passage in quotes and kept and kept[-1].rstrip().endswith(":") and not re.match(QUOTE_MARKS, kept[-1]):
                kept.pop()
        if passage not in quotes:
            kept.append(line)
    return "\n".join(kept).strip()


def _without_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, quotes = batch.column("text").to_pylist(), batch.column("quotes").to_pylist()
        own = [None if text is None else own_text(text, set(found or ())) for text, found in zip(texts, quotes)]
        kept = batch.drop_columns(["text", "quotes"])
        yield kept.append_column("text", pa.array(own, pa.string()))


def link_replies(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) by what they reply to.

    Returns ``conv_id``, ``turn``, ``role``, ``reply_to`` (turn of the message quoted, or
    null), ``root`` (turn that the thread starts with), ``depth`` (replies since then) and
    ``text`` without quotes. Sorted by ``root``, ``depth`` and ``turn``, the rows of a
    conversation stand in reply order.

    A reply quotes an earlier turn of its conversation. Each quoted run counts for the latest
    earlier turn that has it one level less deep; for runs that are quoted more than once also for the
    latest turn that wrote them, should the message between be missing. The former decide first, then the least
    nested quotes, then the number of runs, then the latest turn. A message that quotes nothing known
    starts a thread. A marked passage is taken out if more than half of its runs were found.

    Null texts stay null. Repeated rows of a conversation and turn are one message; the first
    text in order counts. Rows with a null conversation or turn start threads of their own, and
    keep their text.
    """
    named = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    loose = named.where("conv_id IS NULL OR turn IS NULL")
    single = checkpointed(
        named.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.min(F.struct("text", "role")).alias("first")).select("conv_id", "turn", "first.role", "first.text")
    )
    conversation = f"conv_id {single.schema['conv_id'].dataType.simpleString()}"
    runs = checkpointed(
        single.select("conv_id", "turn", "text").mapInArrow(
            _list_runs, f"{conversation}, turn long, passage long, level long, run long"
        )
    )
    no_one = F.lit(None).cast("long")
    one = F.lit(1).cast("long")

    def key(level: Column) -> Column:
        """Runs are looked up together with the level at which a reply quotes them."""
        return F.xxhash64("run", level).alias("key")

    # ``nested`` is the level of a quote whose author is looked for, and 0 for the message that a reply quotes.
    uses = runs.select("conv_id", key(F.col("level") + 1), "turn", F.col("turn").alias("holder"), no_one.alias("passage"), no_one.alias("nested"))
    for rows, level, nested in (("level > 0", F.col("level"), one - 1), ("level > 1", one, F.col("level"))):
        uses = uses.union(runs.where(rows).select("conv_id", key(level), "turn", no_one, "passage", nested))
    # One pass in turn order, however many turns repeat a phrase.
    earlier = Window.partitionBy("conv_id", "key").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    per_passage = checkpointed(
        uses.withColumn("source", F.max("holder").over(earlier)).where("nested IS NOT NULL")
        .groupBy("conv_id", "turn", "passage", "nested", "source").agg(F.count("*").alias("n"))
    )
    evidence = per_passage.where("source IS NOT NULL").groupBy("conv_id", "turn", "nested", "source").agg(F.sum("n").alias("n"))
    parents = evidence.groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("nested"), "n", "source")).alias("reply_to"))
    found = F.sum(F.when(F.col("source").isNotNull(), F.col("n")))
    quotes = (
        per_passage.groupBy("conv_id", "turn", "passage", "nested").agg((2 * found > F.sum("n")).alias("known")).where("known")
        .groupBy("conv_id", "turn").agg(F.collect_set("passage").alias("quotes"))
    )

    known = checkpointed(
        single.select("conv_id", "turn").join(parents, ["conv_id", "turn"], "left").select(
            "*", F.coalesce("reply_to", "turn").alias("root"), F.col("reply_to").isNotNull().cast("long").alias("depth"),
            F.col("reply_to").isNotNull().alias("climbing"),
        )
    )
    # Each pass doubles the distance that messages look up; those that have reached their root take no part.
    while not known.where("climbing").isEmpty():
        above = known.select(
            "conv_id", F.col("turn").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"), F.col("climbing").alias("further")
        )
        climbed = known.where("climbing").join(above, ["conv_id", "root"]).select(
            "conv_id", "turn", "reply_to", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("further").alias("climbing")
        )
        known = checkpointed(known.where("NOT climbing").union(climbed))
    ordered = single.join(known, ["conv_id", "turn"]).join(quotes, ["conv_id", "turn"], "left")
    alone = loose.select("*", no_one.alias("reply_to"), F.col("turn").alias("root"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("array<long>").alias("quotes"))
    columns = ["conv_id", "turn", "role", "reply_to", "root", "depth"]
    return ordered.select(*columns, "text", "quotes").union(alone.select(*columns, "text", "quotes")).mapInArrow(
        _without_quotes, f"{conversation}, turn long, role string, reply_to long, root long, depth long, text string"
    )
