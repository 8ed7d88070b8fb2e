"""Read JSON arrays of any size with many tasks a file.

Spark reads a file with one JSON value as one row in one task. Here the file is read as text that ends at
each ``}``, which Spark splits by byte range. Whether such a piece begins inside a string, and how deep,
follows from what is before it: every block of the file is summed up, the sums are added in order (one
row a block), and the pieces between the ends of two elements are then parsed by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir


def _count(text: Column, marks: str) -> Column:
    return F.length(text) - F.length(F.translate(text, marks, ""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of text in the order of their block, with their depth if the block begins outside (0) or inside (1) a string."""
    text = spark.read.option("lineSep", "}").text(path)
    pieces = text.select("value", F.struct("_metadata.file_path", "_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"))
    plain = pieces.withColumn("plain", F.regexp_replace("value", r"(?s)\\.", "")).withColumn("quotes", _count(F.col("plain"), '"'))
    so_far = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    odd = F.sum("quotes").over(so_far) % 2
    plain = plain.withColumns({"ends_inside": odd, "starts_inside": (odd + F.col("quotes")) % 2})
    for start in (0, 1):
        # A piece that begins inside a string gets the quote that opened it back. The last } counts unless it is in a string.
        whole = F.when(F.col("starts_inside") != start, F.concat(F.lit('"'), "plain")).otherwise(F.col("plain"))
        bare = F.regexp_replace(whole, '"[^"]*+("|$)', "")
        plain = plain.withColumn(f"deeper{start}", _count(bare, "{[") - _count(bare, "}]") - F.when(F.col("ends_inside") == start, 1).otherwise(0))
    return plain.drop("plain", "starts_inside")


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, position, record``: one row per element of the JSON-array files below ``path``, as JSON text.

    A file that isn't one whole JSON array gives no rows; an empty array has none. Only an element has to
    fit into a task, or a run of elements that aren't objects. The parsed elements are written to the work folder once.
    """
    pieces = _pieces(spark, path)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(*(F.sum(x).alias(x) for x in ("quotes", "deeper0", "deeper1")))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    deeper = lambda: F.when(F.col("inside") == 0, F.col("deeper0")).otherwise(F.col("deeper1"))
    blocks = blocks.select("file", "block", "inside", F.coalesce(F.sum(deeper()).over(earlier), F.lit(0)).alias("depth"))

    so_far = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.join(F.broadcast(blocks), ["file", "block"])
    depth = F.col("depth") + F.sum(deeper()).over(so_far)
    placed = placed.withColumn("closes", (depth == 1) & (F.col("ends_inside") == F.col("inside")))
    # An element belongs to the block in which it ends; what is left over at the end of a block goes to the next end of an element.
    ends = placed.where("closes").groupBy("file", "block").agg(F.min("nth").alias("first_end"))
    later = Window.partitionBy("file").orderBy("block")
    all_blocks = blocks.select("file", "block").join(ends, ["file", "block"], "left")
    following = F.min(F.when(F.col("first_end").isNotNull(), F.struct("block", "first_end"))).over(later.rowsBetween(1, Window.unboundedFollowing))
    all_blocks = all_blocks.select("file", "block", following.alias("following"))
    onwards = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(0, Window.unboundedFollowing)
    own_end = F.min(F.when(F.col("closes"), F.struct("block", F.col("nth").alias("first_end")))).over(onwards)
    grouped = placed.withColumn("own", own_end).join(F.broadcast(all_blocks), ["file", "block"]).withColumn("end", F.coalesce("own", "following"))

    runs = grouped.groupBy("file", "end").agg(F.array_sort(F.collect_list(F.struct("block", "nth", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda x: x["value"]), "}")
    runs = runs.select("file", "end", F.when(F.col("end").isNull(), text).otherwise(F.concat(text, F.lit("}]"))).alias("text"))
    is_first = F.col("text").rlike(r"^\s*\[")
    is_rest = F.col("end").isNull() & F.col("text").rlike(r"^\s*\]\s*$")
    array = F.when(is_first, F.col("text")).when(is_rest, "[]").when(F.col("text").rlike(r"^\s*,\s*[^\s\]]"), F.regexp_replace("text", r"^\s*,", "["))
    elements = F.expr("try_variant_get(try_parse_json(array), '$', 'array<variant>')")
    parsed = runs.withColumn("array", array).select("file", "end", F.transform(elements, lambda x: F.to_json(x)).alias("records"))

    folder = work_dir(spark, "json-arrays")
    parsed.write.parquet(folder)
    parsed = spark.read.parquet(folder).withColumn("block", F.coalesce("end.block", F.lit(1 << 62)))
    sizes = parsed.groupBy("file", "block").agg(F.sum(F.size("records")).alias("n"), F.count_if(F.col("records").isNull()).alias("bad"), F.count_if(F.col("end").isNull()).alias("last"))
    whole = Window.partitionBy("file")
    sizes = sizes.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("bad").over(whole).alias("bad"), F.sum("last").over(whole).alias("last"))
    in_order = Window.partitionBy("file", "block").orderBy("end").rowsBetween(Window.unboundedPreceding, -1)
    numbered = parsed.join(F.broadcast(sizes.where("bad = 0 AND last = 1")), ["file", "block"])
    numbered = numbered.withColumn("before", F.col("before") + F.coalesce(F.sum(F.size("records")).over(in_order), F.lit(0)))
    found = numbered.select(F.col("file.file_name").alias("source_file"), "before", F.posexplode("records").alias("pos", "record"))
    return found.select("source_file", (F.col("before") + F.col("pos")).alias("position"), "record")
