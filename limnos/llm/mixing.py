"""Training mixes with a set share for each source, packed into blocks of equal length.

The words of a source form one stream, cut into blocks. A source's target gives it
a number of slots in the mix. Each slot is dealt to an output shard, and a
pseudorandom permutation of the source's block numbers says which block fills it.
Everything is a pure function of the seed and the documents: reruns agree, and
slots are joined with blocks by number, without passing the text through a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.llm.words import WORD_PATTERN
from limnos.session import checkpointed

BLOCK_WORDS = 128
SHARD_BLOCKS = 1024
#: Weights of the sources in code-point order, repeating; documents without a source come last.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: Slots that one task draws.
TASK_SLOTS = 100_000
#: A document is repeated so often at most.
MOST_REPEATS = 2
#: Documents of a source are ordered in so many buckets at least, so that no task holds them all.
BUCKETS = 4096
#: More documents have more buckets, of about this size in a source that has nearly all of them.
BUCKET_DOCUMENTS = 10_000
PERMUTATION_ROUNDS = 24
SEED = 11


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources share the words of the mix by weight. One that would get more than
    MOST_REPEATS times its size stops there, and the others share the rest.
    Ordered by size over weight, the sources that stop come first, so running sums
    give the share of one unit of weight.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((position - 1) % len(WEIGHTS) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", MOST_REPEATS * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    unit = (MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        limited.withColumn("unit", unit)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("unit").over(everything)))
        .drop("weight", "most", "unit")
    )


def permuted_index(index: Column, size: Column, *seed: Column) -> Column:
    """Keyed permutation of 0 .. size - 1.

    Each round pairs every index with one partner, and a hash of the pair decides
    whether the two change places.
    """

    def turn(current: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, number), size) - current, size)
        return F.when(F.xxhash64(*seed, number, F.greatest(current, partner)) % 2 == 0, partner).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), turn)


def place_documents(documents: DataFrame, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """Find the place of every row in the stream of its source.

    Returns the placed rows and one row for each source and bucket. A placed row has
    ``carried`` (the ``carry`` columns), ``size`` in words, ``start`` in the stream,
    ``source_size`` and ``target``.
    """
    source = F.col("source").cast("string")
    dealt = max(BUCKETS, -(-documents.count() // BUCKET_DOCUMENTS))
    # Not written, as it may carry the texts; the sizes are counted again for the rows' places.
    sized = (
        documents.select(
            F.struct(*carry).alias("carried"),
            source.alias("source"),
            # Tells a null source from any text.
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("stream"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(SEED), F.col("doc_id").cast("long")).alias("draw"),
        ).withColumn("bucket", F.pmod("draw", F.lit(dealt)))
    )
    buckets = sized.groupBy("source", "stream", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source", "stream").agg(F.sum("bucket_size").alias("source_size")))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("long")
    slots = F.when(F.col("source_size") > 0, F.round(blocks * F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    earlier = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = checkpointed(
        buckets.drop("source")
        .withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(targets.withColumns({"blocks": blocks, "slots": slots}), "stream")
    )
    in_bucket = Window.partitionBy("stream", "bucket").orderBy("draw", "size", "carried")
    placed = (
        sized.drop("source")
        .withColumn("row", F.row_number().over(in_bucket))
        .withColumn("before", F.coalesce(F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(buckets.drop("source", "bucket_size", "blocks", "slots"), ["stream", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.col("before"))
        .drop("bucket_start", "before", "draw")
    )
    return placed, buckets


def draw_slots(buckets: DataFrame) -> DataFrame:
    """Slots of the mix: ``stream``, ``block`` and the ``shard`` that gets it.

    A source's slots fall into shards independently of each other. The numbers of
    blocks that shards get from each source are thus a multinomial draw, given each
    source's total. A source that has more slots than blocks starts again with
    another permutation.
    """
    total = buckets.groupBy("stream").agg(F.first("slots").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = max(1, round(total / SHARD_BLOCKS))
    # Every source has slots in equal ranges, one for each of BUCKETS numbers and each chunk of them.
    ranges = (
        buckets.groupBy("stream").agg(F.first("slots").alias("slots"), F.first("blocks").alias("blocks")).where("slots > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(BUCKETS), F.ceil(F.col("slots") / 256).cast("int")) - 1)).alias("part"))
        .withColumn("parts", F.least(F.lit(BUCKETS), F.ceil(F.col("slots") / 256).cast("int")))
        # A fixed number, as these few rows become all slots.
        .repartition(max(1, -(-int(total) // TASK_SLOTS)), "stream", "part")
        .withColumns({"low": F.floor(F.col("slots") * F.col("part") / F.col("parts")), "high": F.floor(F.col("slots") * (F.col("part") + 1) / F.col("parts"))})
        .select("*", F.explode(F.sequence("low", F.col("high") - 1, F.lit(BUCKETS).cast("long"))).alias("from"))
        .select("stream", "blocks", F.explode(F.sequence("from", F.least("high", F.col("from") + BUCKETS) - 1)).alias("slot"))
    )
    epoch = F.floor(F.col("slot") / F.col("blocks"))
    return ranges.select(
        "stream",
        permuted_index(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(SEED), F.col("stream"), epoch).alias("block"),
        F.pmod(F.xxhash64(F.lit(SEED), F.lit("shard"), F.col("stream"), F.col("slot")), F.lit(shards)).alias("shard"),
    )


def _pieces(placed: DataFrame) -> DataFrame:
    """One row for each block that a row of ``placed`` has words in."""
    first = F.floor(F.col("start") / BLOCK_WORDS)
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    return placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last)))).withColumns(
        {
            "from_word": F.greatest(F.col("block") * BLOCK_WORDS - F.col("start"), F.lit(0)),
            "to_word": F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("start"), F.col("size")),
        }
    )


def mixed_words(documents: DataFrame) -> DataFrame:
    """How much of every row of ``documents`` the mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``size``
    in words, ``source_size``, ``target`` (words that the mix should take from the
    source) and ``taken`` (words it takes of this row, repeats counted), one row per
    input row. A null source is a source of its own. Null and empty texts have no
    words and are not taken. Rows that repeat are taken each for itself.
    """
    placed, buckets = place_documents(documents, ["doc_id"])
    times = draw_slots(buckets).groupBy("stream", "block").agg(F.count("*").alias("times"))
    taken = F.coalesce(F.sum((F.col("to_word") - F.col("from_word")) * F.col("times")), F.lit(0))
    return (
        _pieces(placed)
        .join(times.hint("merge"), ["stream", "block"], "left")
        .groupBy("stream", "bucket", "row", F.col("carried.doc_id").alias("doc_id"), "size", "source_size", "target")
        .agg(taken.alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix itself: one row for each slot, with the text of its block.

    Returns ``shard``, ``source``, ``block``, ``doc_ids`` (documents that the block has
    words of, in order) and ``text``. A block has BLOCK_WORDS words; the last one of a
    source may be shorter. Texts keep the white space before each word, and a new
    document starts on a new line.
    """
    placed, buckets = place_documents(documents, ["doc_id", "source", "text"])
    tokens = F.regexp_extract_all(F.col("carried.text").cast("string"), F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    pieces = (
        placed.where("size > 0").withColumn("tokens", tokens)
        .select("*", F.explode(F.expr(
            f"transform(sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS}), b -> struct(b AS block, "
            f"array_join(slice(tokens, cast(greatest(b * {BLOCK_WORDS} - start, 0) + 1 AS int), "
            f"cast(least((b + 1) * {BLOCK_WORDS} - start, size) - greatest(b * {BLOCK_WORDS} - start, 0) AS int)), '') AS text))"
        )).alias("piece"))
        .select("stream", "piece.block", F.struct("start", F.col("carried.doc_id").alias("doc_id"), "piece.text").alias("piece"), "carried.source")
    )
    blocks = pieces.groupBy("stream", "block").agg(F.sort_array(F.collect_list("piece")).alias("pieces"), F.first("source").alias("source"))
    return blocks.join(draw_slots(buckets).hint("merge"), ["stream", "block"]).select(
        "shard", "source", "block", F.col("pieces.doc_id").alias("doc_ids"), F.array_join("pieces.text", "\n").alias("text")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document of a corpus."""
    return mixed_words(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
