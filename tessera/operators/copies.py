"""Stable identities for rows that may repeat exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

DEFAULT_CHUNK = 65_536


def _row_key(columns: list[str]) -> Column:
    """Times are rendered in UTC so the key does not depend on the session's time zone."""
    return F.sha2(F.to_json(F.struct(*columns), {"timeZone": "UTC"}), 256)


def split_repeated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that occur once, and those that may occur again.

    Only a hash of each row is shuffled to find out. The hashes that repeat are written, and Spark
    sends them to every task if their file is small. ``df`` is read three times.
    """
    spark = df.sparkSession
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns, nulls))
    folder = work_dir(spark, "repeated-rows")
    hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash").write.parquet(folder)
    repeated = spark.read.parquet(folder)
    return tuple(hashed.join(repeated, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def number_copies(
    df: DataFrame,
    key_name: str = "_row_key",
    ordinal_name: str = "_copy",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Every row of ``df`` with a content hash of the row and its ordinal among identical rows.

    The pair (hash, ordinal) is unique per row and the same on every run over the same
    input, unlike a random UUID or ``monotonically_increasing_id``. Rows that occur once are
    numbered where they are. Identical rows are
    counted with a partial aggregate, then re-expanded. Groups of more than ``chunk``
    copies are cut into chunks that are spread over tasks, so a group holding a third of
    the table is never produced by one task; all others are expanded where they are.
    """
    once, repeated = split_repeated(df)
    key = _row_key(df.columns)
    # Grouping on the columns themselves keeps this a hash aggregation (only a count is
    # buffered); the content hash is computed once per distinct row afterwards.
    groups = repeated.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    keyed = groups.select(key.alias(key_name), F.struct(*[F.col(c) for c in df.columns]).alias("_row"), "_n")
    last_chunk = F.expr(f"(_n - 1) div {chunk}")
    chunks = keyed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk)
    copies = [key_name, "_row", F.explode(F.sequence(first, last)).alias(ordinal_name)]
    many = F.col("_n") > chunk
    expanded = chunks.where(~many).select(*copies).union(chunks.where(many).repartition(key_name, "_chunk").select(*copies))
    numbered = expanded.select(key_name, ordinal_name, *[F.col(f"_row.{c}").alias(c) for c in df.columns])
    return numbered.unionByName(once.select(key.alias(key_name), F.lit(1).cast("bigint").alias(ordinal_name), *df.columns))
