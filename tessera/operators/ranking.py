"""Numbers and ranks over tables of any size.

A window without groups, or over a group that holds most rows, numbers all of them in one task.
Here rows are divided by ranges of their order instead, numbered within each range, and moved on
by what the ranges before hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def number_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 1 and without gaps. Rows that are equal in ``order`` come in any order."""
    checkpoint_root(df.sparkSession)
    # Written, so that a row stays in its range when a lost task runs again.
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    sizes = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row for each partition.
    return ranges.withColumn("_within", within).join(F.broadcast(sizes), "_range").select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))


def with_dense_rank(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with the dense rank of ``value`` among its group, from 1 for the largest; NULL comes last.

    Equal values share a rank and the next smaller one takes the next number. Only the distinct values are
    ordered, so neither a group with most of the rows nor a value that most rows have is gathered in one task.
    """
    values = df.select(*groups, value).distinct()
    numbered = number_in_order(values, [*map(F.asc, groups), F.desc(value)], "_place")
    keys = [F.col(x).alias(f"_{i}") for i, x in enumerate(groups)]
    first = numbered.groupBy(*keys).agg(F.min("_place").alias("_first"))
    same = F.lit(True)
    for i, x in enumerate(groups):
        same &= F.col(x).eqNullSafe(F.col(f"_{i}"))
    ranks = numbered.join(first, same).select(*keys, F.col(value).alias("_value"), (F.col("_place") - F.col("_first") + 1).cast("int").alias(name))
    return df.join(ranks, same & F.col(value).eqNullSafe(F.col("_value"))).select(*df.columns, name)
