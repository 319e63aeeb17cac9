"""Mix sources to target weights with a low-discrepancy schedule.

The documents of a source, in shuffled order, form one long stream of words, repeated as often as
its target needs and cut into blocks of equal length. A schedule decides which source comes next:
slot n maps to the point frac(n * golden ratio), and the point, through the cumulative targets, to
a source. Such points are spread evenly at every length, so any stretch of the mix holds the
sources close to their weights. The k-th slot of a source takes its k-th block, and a block without a slot is
not in the mix: the schedule goes on, over the sources with blocks left, until every one has a slot.

Everything is DataFrame expressions. Running totals over a large source are taken in two steps,
within hashed groups of its documents and over the totals of the groups, so no source has to fit
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from batchworks.sources.storage import new_folder

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 1024

_GROUPS = 4096
_SLOTS_AT_ONCE = 1 << 16
_CELLS = 1024
# The golden ratio less one, to more digits than a double has, and its multiple for 2**20 slots.
_STEP = Fraction(61803398874989484820458683436564, 10**32)
_FAR_STEP = (_STEP * 2**20) % 1


def _copy() -> Column:
    """Tells rows that share a ``doc_id`` apart: 1, 2 and so on, in the order of their contents."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("_content"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (1, or more for further rows with that id), ``source`` and ``size``, the
    number of words in the text (null: 0)."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    counted = docs.where("doc_id is not null").select(
        "doc_id", "source", words.cast("long").alias("size"), F.xxhash64("text", "source").alias("_content")
    )
    return counted.select("doc_id", _copy().alias("copy"), "source", "size")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """One row per source: ``source``, its ``number``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, weigh ``weights``, repeating, and share ``share``
    times all words by weight. A target stops at ``most`` times its source's size, and what lies
    above goes to the other sources by weight. The windows here run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("number", number).select(
        "*",
        F.get(cycle, F.col("number") % len(weights)).alias("weight"),
        (F.col("source_size") * most).alias("top"),
        (F.sum("source_size").over(every) * share).alias("total"),
    )
    # Sources stop at their top in the order of top / weight. Were the first ones full, the others
    # would share the rest at this level; the true level is the first that its source can take.
    by_fill = Window.orderBy("fill", "number")
    sources = sources.withColumn("fill", F.col("top") / F.col("weight"))
    full_before = F.coalesce(F.sum("top").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("total") - full_before) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(every)
    return sources.select(
        "source", "number", "source_size", F.least("top", F.coalesce(level * F.col("weight"), F.col("top"))).alias("target")
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Slots 0 to ``slots`` - 1: ``slot``, the ``number`` of its source, and ``block``, which of
    that source's slots it is."""
    order = Window.orderBy("number")
    ends = targets.where("target > 0").select(
        "number", F.sum("target").over(order).alias("end"), F.sum("target").over(Window.partitionBy()).alias("all")
    )
    ranges = ends.select(
        "number",
        (F.coalesce(F.lag("end").over(order), F.lit(0.0)) / F.col("all")).alias("low"),
        F.when(F.col("end") >= F.col("all"), 1.0).otherwise(F.col("end") / F.col("all")).alias("high"),
    )
    # Points and ranges meet in cells of the unit interval, so this is a join on equal keys.
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))
    ranges = ranges.select("number", "low", "high", F.explode(cells).alias("cell"))
    near, far = F.col("slot") % 2**20, F.floor(F.col("slot") / 2**20)
    point = F.pmod(near * float(_STEP) + F.pmod(far * float(_FAR_STEP), F.lit(1.0)), F.lit(1.0))
    spark = targets.sparkSession
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    placed = points.join(ranges, "cell").where("low <= point and point < high").select(
        "slot", "number", F.floor(F.col("slot") / _SLOTS_AT_ONCE).alias("part")
    )
    before = placed.groupBy("number", "part").count().select(
        "number",
        "part",
        (F.sum("count").over(Window.partitionBy("number").orderBy("part")) - F.col("count")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("number", "part").orderBy("slot")) - 1
    return placed.withColumn("within", within).join(before, ["number", "part"]).select(
        "slot", "number", (F.col("before") + F.col("within")).alias("block")
    )


def scheduled_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``number`` and ``block`` for the blocks of every source, as many as its ``quota`` of words fills.

    Slots that fall to a source without blocks left stay empty. Each pass leaves a few blocks per source at most
    to the next, so there are few passes; only totals reach the driver.
    """
    spark = sources.sparkSession
    folder, slots, passes = new_folder(spark, "schedule"), 0, 0
    needs = sources.select("number", F.ceil(F.col("quota") / block_words).alias("blocks"), F.lit(0).cast("long").alias("done"))
    given = spark.createDataFrame([], "slot long, number int, block long")
    while True:
        left = needs
        if passes:
            done = given.groupBy("number").count()
            left = needs.drop("done").join(done, "number", "left").withColumn("done", F.coalesce("count", F.lit(0)))
        left = left.select("number", "done", (F.col("blocks") - F.col("done")).alias("left")).where("left > 0")
        more = int(left.agg(F.coalesce(F.sum("left"), F.lit(0))).first()[0])
        if not more:
            return given
        turns = schedule(left.select("number", F.col("left").cast("double").alias("target")), more)
        turns.join(left, "number").where("block < left").select(
            (F.col("slot") + slots).alias("slot"), F.col("number").cast("int"), (F.col("block") + F.col("done")).cast("long").alias("block")
        ).write.parquet(f"{folder}/pass={passes}")
        placed = spark.read.parquet(f"{folder}/pass={passes}")
        if placed.isEmpty():
            return given
        given, slots, passes = given.union(placed), slots + more, passes + 1


def mixed_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, as pieces of documents: ``slot``, ``doc_id``, ``copy``, ``first_word`` (from 0)
    and ``words``.

    Each source's pieces add up to its target, rounded down to whole words, so a document is taken
    at most as often as the target allows.
    """
    sources = targets.where("target > 0").select("source", "number", "source_size", F.floor("target").alias("quota"))
    docs = sizes.where("size > 0").withColumn("mixed", F.xxhash64("doc_id", F.lit("order")))
    docs = docs.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    docs = docs.withColumn("part", F.pmod(F.col("mixed"), F.lit(_GROUPS)))
    parts = docs.groupBy("number", "part").agg(F.sum("size").alias("total")).select(
        "number",
        "part",
        (F.sum("total").over(Window.partitionBy("number").orderBy("part")) - F.col("total")).alias("before"),
    )
    within = F.sum("size").over(Window.partitionBy("number", "part").orderBy("mixed", "doc_id", "copy")) - F.col("size")
    placed = docs.withColumn("within", within).join(parts, ["number", "part"])
    # Every round through the source's stream takes the document again, up to the quota.
    rounds = F.sequence(F.lit(0).cast("long"), F.floor((F.col("quota") - 1) / F.col("source_size")))
    taken = placed.where("quota > 0").select(
        "doc_id", "copy", "number", "size", "quota", (F.col("before") + F.col("within")).alias("at"), "source_size", F.explode(rounds).alias("round")
    )
    taken = taken.withColumn("begin", F.col("at") + F.col("round") * F.col("source_size")).where("begin < quota")
    taken = taken.withColumn("end", F.least(F.col("begin") + F.col("size"), "quota"))
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = taken.select("doc_id", "copy", "number", "begin", "end", F.explode(blocks).alias("block"))
    low = F.greatest("begin", F.col("block") * block_words)
    high = F.least("end", (F.col("block") + 1) * block_words)
    pieces = pieces.select(
        "number", "block", "doc_id", "copy", (low - F.col("begin")).alias("first_word"), (high - low).alias("words")
    )
    return pieces.join(scheduled_blocks(sources, block_words), ["number", "block"]).select(
        "slot", "doc_id", "copy", "first_word", "words"
    )


def _saved_sizes(docs: DataFrame) -> DataFrame:
    folder = new_folder(docs.sparkSession, "sizes")
    word_counts(docs).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def document_shares(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``. Null
    and empty texts have size 0 and are never taken; documents without a source form a source of
    their own; rows that share a ``doc_id`` are taken each for itself, and those with a null one are
    left out; other columns are ignored; an empty table gives an empty result. The order depends on
    the ids alone, so reruns agree.
    """
    sizes = _saved_sizes(docs)
    targets = source_targets(sizes, weights, share, most)
    taken = mixed_pieces(sizes, targets).groupBy("doc_id", "copy").agg(F.sum("words").alias("taken"))
    of = targets.withColumnRenamed("source", "of")
    return (
        sizes.join(of, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, ["doc_id", "copy"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The mixed corpus: every piece of text with its ``slot``, and all columns of its document.

    Sorting by ``slot`` gives the training order. ``text`` holds the words of the piece joined by
    one space. A column of ``docs`` named ``slot`` is replaced. Rows that share a ``doc_id`` are taken
    each for itself, and those with a null one are left out.
    """
    docs = docs.drop("slot")
    sizes = _saved_sizes(docs)
    pieces = mixed_pieces(sizes, source_targets(sizes, weights, share, most)).select(
        F.col("doc_id").alias("_of"), F.col("copy").alias("_nth"), F.col("slot").alias("_slot"), F.col("first_word").alias("_first"), F.col("words").alias("_words")
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.array_join(F.slice(words, F.col("_first").cast("int") + 1, F.col("_words").cast("int")), " ")
    numbered = docs.withColumn("_content", F.xxhash64("text", "source")).withColumn("_copy", _copy())
    # The number is compared as a difference, so that the join keeps the window's partitions by id.
    joined = numbered.join(pieces, (F.col("doc_id") == F.col("_of")) & (F.col("_copy") - F.col("_nth") == 0))
    return joined.select(F.col("_slot").alias("slot"), *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])
