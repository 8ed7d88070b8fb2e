"""Deal documents to shards with a consistent-hash ring whose shards take no more than their share.

Every shard stands at many places of a ring (its virtual nodes), and the hash of a text says where
on the ring a document stands. It belongs to the next shard clockwise. A shard that is full passes
the documents beyond its room on to the next one that is not, so no shard ever has more than one
document above another, and a shard more or less moves few of the others' documents. Copies of
a text stand at the same place, so they share a shard unless there are too many of them.

Documents are counted by place on the ring, and only these counts, whose number is bounded, are
dealt out in rounds. A place with many documents is divided by doc_id. The result says which
ranks of each place go to which shard; documents are ranked within their place and look it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SHARDS = 16
VIRTUAL_NODES = 128
#: Places on the ring at which documents can stand.
PLACES = 1 << 14
#: Documents of one place are ranked in one task, so a place with many more than others is divided.
RANKED_TOGETHER = 1024


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> Column:
    """An array of the virtual nodes in clockwise order: place and shard. Of two at one place the smaller shard comes first."""
    nodes = F.transform(
        F.sequence(F.lit(0), F.lit(shards * virtual_nodes - 1)),
        lambda i: F.struct(F.pmod(F.xxhash64(F.lit("node"), i), F.lit(PLACES)).cast("int").alias("place"), F.floor(i / virtual_nodes).cast("int").alias("shard")),
    )
    return F.array_sort(nodes)


def _next_open(waiting: DataFrame, nodes: DataFrame) -> DataFrame:
    """``waiting`` (place, ...) with shard, that of the next virtual node clockwise in ``nodes``."""
    # Read counterclockwise, so that the nodes onward from a row are those before it. Waiting rows have no shard yet and come last at their place.
    onward = Window.orderBy(F.desc("place"), F.desc_nulls_last("shard")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = nodes.select("place", "shard", *(F.lit(None).cast(x.dataType).alias(x.name) for x in waiting.schema if x.name != "place"))
    together = together.unionByName(waiting.withColumn("shard", F.lit(None).cast("int")))
    first = F.min_by(F.when(F.col("shard").isNotNull(), F.col("shard")), F.when(F.col("shard").isNotNull(), F.struct("place", "shard")))
    after = F.coalesce(F.last("shard", ignorenulls=True).over(onward), first.over(Window.partitionBy()))
    return together.withColumn("next", after).where("unit IS NOT NULL").drop("shard").withColumnRenamed("next", "shard")


def deal_out(units: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Which documents of each unit go to which shard: unit, first (rank of the first one), n and shard.

    units: unit, place and n, how many documents stand there. In each round every shard takes what
    stands before it, as far as it has room; the rest goes on to the next shard that has some. A round that
    leaves something over has filled a shard, so there are at most ``shards`` rounds.
    """
    spark = units.sparkSession
    checkpoint_root(spark)
    total = units.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    room = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.expr(f"({total} + {shards} - 1 - id) div {shards}").alias("room"))
    nodes = spark.range(1).select(F.inline(ring(shards)))
    waiting = units.select("unit", "place", F.lit(0).cast("long").alias("first"), F.col("n").cast("long"))
    dealt = []
    while True:
        nodes = nodes.join(F.broadcast(room.where("room > 0").select("shard")), "shard", "left_semi").select("place", "shard")
        before = F.sum("n").over(Window.partitionBy("shard").orderBy("place", "unit", "first")) - F.col("n")
        offered = _next_open(waiting, nodes).join(F.broadcast(room), "shard").withColumn("taken", F.greatest(F.lit(0), F.least("n", F.col("room") - before)))
        offered = offered.checkpoint()
        dealt.append(offered.where("taken > 0").select("unit", "first", F.col("taken").alias("n"), "shard"))
        waiting = offered.where("taken < n").select("unit", "place", (F.col("first") + F.col("taken")).alias("first"), (F.col("n") - F.col("taken")).alias("n"))
        if waiting.isEmpty():
            break
        used = offered.groupBy("shard").agg(F.sum("taken").alias("used"))
        room = room.join(used, "shard", "left").select("shard", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room")).checkpoint()
    every = dealt[0]
    for some in dealt[1:]:
        every = every.unionByName(some)
    return every


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (its place in the shard, from 0) of every document.

    size is the number of UTF-8 bytes of the text plus one; text_crc32 their checksum. The shards'
    numbers of documents differ by one at most. A null text has no bytes. Reruns agree. Repeated
    rows, and rows without a doc_id, are documents of their own. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    place = F.pmod(F.xxhash64("text"), F.lit(PLACES)).cast("int")
    # Rows without a doc_id are spread by where they were read; which of them is which does not show.
    spread = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place"), spread.alias("spread")).checkpoint()

    counts = sized.groupBy("place").agg(F.count("*").alias("n"))
    usual = F.greatest(F.lit(RANKED_TOGETHER), F.ceil(2 * F.sum("n").over(Window.partitionBy()) / PLACES))
    parts = counts.withColumn("parts", F.ceil(F.col("n") / usual)).where("parts > 1").select("place", "parts")
    part = F.when(F.col("parts").isNotNull(), F.pmod("spread", "parts")).otherwise(0)
    placed = sized.join(F.broadcast(parts), "place", "left").withColumn("unit", (part * PLACES + F.col("place")).cast("long"))

    dealt = deal_out(placed.groupBy("unit", "place").agg(F.count("*").alias("n")), shards)
    earlier = Window.partitionBy("shard").orderBy("unit", "first").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).checkpoint()

    rank = F.row_number().over(Window.partitionBy("unit").orderBy("spread", "doc_id", "text_crc32", "size")) - 1
    ranked = placed.select("unit", "doc_id", "size", "text_crc32", rank.cast("long").alias("rank"))
    # At most two rows for each place, and a few for each shard.
    found = ranked.join(F.broadcast(dealt), "unit").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n")))
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, and its place there. The shards have equally many documents, give or take one."""
    found = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
