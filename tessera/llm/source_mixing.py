"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of up to 64 words. Each source has as many slots as its target needs.
Slot i belongs to the source under the i-th point of the golden-ratio sequence: the points are
ranked by value and the ranks dealt out to the sources in turn, so that every stretch of the mix is
close to the targets. Within a source the documents are shuffled and cut into blocks
of as many words as a slot has; the source's r-th slot takes its r-th block, starting again when
all are used. Joining slots to blocks says which words of which document stand in each slot.

Positions are sums over all documents of a source. They are added up within small hashed groups
first and then over the groups, so a source that holds most documents is still spread out.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, work_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
GROUP_ROWS = 256
SLOTS_TOGETHER = 4096
#: Up to this many rows of about 50 bytes are sent to every task.
FEW_SOURCES = 20_000
GOLDEN = (sqrt(5) - 1) / 2
#: ASCII white space, inside the brackets of a pattern.
SPACE = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _sized(docs: DataFrame, row: Column) -> DataFrame:
    """row, doc_id, source and size in words of every document, computed once."""
    checkpoint_root(docs.sparkSession)
    return docs.select(row.alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, nth (its place from 1), source_size, target, slots (how many it needs) and low, the slots of the sources before.

    sizes: source and size. The sources in order, null last, have the ``weights`` in turn and share
    the size of all. None gets more than ``max_repeats`` times its own size; the rest is shared
    again by weight. There is one row for each source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = total.withColumn("nth", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    turn = ((F.col("nth") - 1) % len(weights) + 1).cast("int")
    total = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    total = total.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "nth")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    share = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    total = total.withColumn("share", share).withColumn("share", F.max("share").over(every))
    total = total.withColumn("target", F.least("most", F.col("share") * F.col("weight")))
    size, words = F.greatest("source_size", F.lit(1)), F.round("target").cast("long")
    slots = F.floor(words / size) * F.ceil(size / BLOCK_WORDS) + F.ceil(words % size / BLOCK_WORDS)
    earlier = Window.orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    total = total.withColumn("slots", slots).withColumn("low", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
    return total.select("source", "nth", "source_size", "target", "slots", "low")


def _before(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` (nth, group, n: a running count or sum within nth and group) with before, what earlier groups of nth add up to."""
    earlier = Window.partitionBy("nth").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("nth", group).agg(F.max("n").alias("all")).withColumn("before", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
    return rows.join(sums.drop("all"), ["nth", group])


def schedule(targets: DataFrame) -> DataFrame:
    """slot, nth, place (how many slots the source had before) and the columns of ``targets``, for all slots."""
    slots = targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    cells, far = 4096, 1 << 20
    slot = F.col("id")
    point = F.pmod(F.floor(slot / far) * (far * GOLDEN % 1) + slot % far * GOLDEN, F.lit(1.0))
    points = targets.sparkSession.range(slots).select(F.lit(0).alias("nth"), slot.alias("slot"), point.alias("point"))
    points = points.withColumn("stretch", F.floor(F.col("point") * (1 + slots // SLOTS_TOGETHER)))
    by_value = F.row_number().over(Window.partitionBy("nth", "stretch").orderBy("point", "slot"))
    ranked = _before(points.withColumn("n", by_value), "stretch").select("slot", (F.col("before") + F.col("n") - 1).alias("rank"))

    cell = lambda rank: F.floor(rank * cells / max(slots, 1))
    high = F.col("low") + F.col("slots")
    parts = targets.where("slots > 0").withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(high - 1))))
    taken = ranked.withColumn("cell", cell(F.col("rank"))).join(_small(parts, targets), "cell").where((F.col("rank") >= F.col("low")) & (F.col("rank") < high))
    taken = taken.withColumn("stretch", F.floor(F.col("slot") / SLOTS_TOGETHER))
    within = F.row_number().over(Window.partitionBy("nth", "stretch").orderBy("slot"))
    return _before(taken.withColumn("n", within), "stretch").withColumn("place", F.col("before") + F.col("n") - 1)


def _small(table: DataFrame, targets: DataFrame) -> DataFrame:
    """``table``, sent to all tasks if there are few sources; joined like any other table if there are many."""
    return F.broadcast(table) if targets.count() <= FEW_SOURCES else table


def _pieces(sized: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """What the mix takes from each document, a row for each time that a slot reads a piece of it.

    sized: row (a key), doc_id, source and size. Returned are row, doc_id, size, source_size and
    target, with slot, part (the place of the piece in its slot, in words), first_word and words,
    the range in the document. A document that is not taken has rows as well, with 0 words.
    """
    rows = sized.count()
    targets = source_targets(sized, weights, max_repeats).checkpoint()

    known = _small(targets.select("source", "nth", "source_size", "target"), targets).alias("t")
    placed = sized.alias("d").join(known, F.expr("d.source <=> t.source")).drop("source")
    placed = placed.withColumn("order", F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")), F.lit("mix"))).withColumn("group", F.pmod("order", F.lit(1 + rows // GROUP_ROWS)))
    within = Window.partitionBy("nth", "group").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = _before(placed.withColumn("n", F.sum("size").over(within)), "group").withColumn("end", F.col("before") + F.col("n"))
    placed = placed.withColumn("start", F.col("end") - F.col("size"))

    slots = schedule(targets)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = slots.withColumns({"block": F.col("place") % blocks, "round": F.floor(F.col("place") / blocks)})
    room = F.round("target").cast("long") - F.col("round") * F.col("source_size") - F.col("block") * BLOCK_WORDS
    slots = slots.select("nth", "block", "slot", F.least(room, F.lit(BLOCK_WORDS)).alias("room"))

    first, last = (F.floor(x / BLOCK_WORDS) for x in (F.col("start"), F.col("end") - 1))
    cut = placed.withColumn("block", F.explode(F.sequence(first, F.greatest(first, last)))).join(slots, ["nth", "block"], "left")
    begin = F.col("block") * BLOCK_WORDS
    cut = cut.withColumn("from", F.greatest("start", begin)).withColumn("words", F.least("end", begin + F.col("room")) - F.col("from"))
    taken = F.when(F.col("slot").isNotNull(), F.greatest("words", F.lit(0))).otherwise(0).cast("long")
    same = ("row", "doc_id", "size", "source_size", "target", "slot")
    return cut.select(*same, (F.col("from") - begin).alias("part"), (F.col("from") - F.col("start")).alias("first_word"), taken.alias("words"))


def mix_texts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix: the pieces of text in the order in which they follow each other, repeats included.

    Each row has slot and part, which give the order, first_word and words, the range in the
    document, and the columns of ``docs``, where text is that piece only. Pieces keep the white
    space after their words, so those of one reading of a document add up to its text. Every row
    of ``docs`` is a document, also without a doc_id. Columns named like the added ones are replaced.
    """
    spark, added = docs.sparkSession, ("slot", "part", "first_word", "words")
    folder = work_dir(spark, "mix-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    pieces = _pieces(_sized(stored, F.col("_row")), weights, max_repeats).where("words > 0")
    pieces = pieces.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct(*added)).alias("_pieces"))

    words = F.regexp_extract_all("text", F.lit(rf"[{SPACE}]*[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    text = lambda all_words, x: F.array_join(F.slice(all_words, (x["first_word"] + 1).cast("int"), x["words"].cast("int")), "")
    cut = lambda all_words: F.transform("_pieces", lambda x: F.struct(*(x[name].alias(name) for name in added), text(all_words, x).alias("text")))
    # The words are the variable of an outer transform, so that they are found once for each document.
    taken = stored.join(pieces, "_row").withColumn("_piece", F.explode(F.flatten(F.transform(F.array(words), cut))))
    columns = [F.col("_piece.text") if x == "text" else F.col(x) for x in docs.columns if x not in added]
    return taken.select(*(F.col(f"_piece.{x}") for x in added), *columns).orderBy("slot", "part")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document (doc_id, text, source).

    size is the number of words of the text, 0 if it is null; source_size that of its source;
    target the words that the mix should take from the source; taken the words of the document in
    the mix that ``mix_texts`` makes, counted again for every repeat, at most ``max_repeats`` times
    its size. Reruns agree. A null source is a source of its own. Repeated rows are separate
    documents. If no text has a word, all numbers are 0. Other columns are not read.
    """
    pieces = _pieces(_sized(docs, F.monotonically_increasing_id()), weights, max_repeats)
    same = ("doc_id", "size", "source_size", "target")
    return pieces.groupBy("row").agg(*(F.first(x).alias(x) for x in same), F.sum("words").alias("taken")).drop("row")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each when sources have weights 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
