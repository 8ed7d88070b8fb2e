"""Validation with reject reasons, and keyed inserts that skip duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose ``ok`` condition is not true, else NULL.

    ``rules`` are ``(ok, reason)`` pairs checked in order; a NULL ``ok`` fails.
    """
    out = None
    for ok, reason in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def split_valid(df: DataFrame, rules: Sequence[tuple[Column, str]], reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows passing every rule, and the others with their first failed rule."""
    checked = df.withColumn(reason_col, first_failure(rules))
    return checked.where(F.col(reason_col).isNull()).drop(reason_col), checked.where(F.col(reason_col).isNotNull())


def mark_duplicates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    reason_col: str = "reason",
    existing: DataFrame | None = None,
    duplicate_reason: str = "duplicate id",
) -> DataFrame:
    """Set ``reason`` to ``duplicate_reason`` on valid rows that are not the first of their key.

    Among rows whose ``reason`` is NULL, the smallest in ``order`` wins per key; keys in
    ``existing`` (a one-column frame of stored keys) lose outright. The winner per key is
    a partial ``min`` aggregate joined back, so a key repeated across a third of the
    input is reduced before any shuffle.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    valid = df.where(F.col(reason_col).isNull())
    # Already rejected rows skip the join: their keys are NULL and would all hash to one task.
    rejected = df.where(F.col(reason_col).isNotNull())
    winners = valid.groupBy(key).agg(F.min(order_struct).alias("_first"))
    if existing is not None:
        stored = existing.select(F.col(existing.columns[0]).alias(key)).distinct().withColumn("_stored", F.lit(True))
        winners = winners.join(stored, key, "left")
    else:
        winners = winners.withColumn("_stored", F.lit(False))
    joined = valid.join(winners, key, "left")
    is_first = (order_struct == F.col("_first")) & ~F.coalesce(F.col("_stored"), F.lit(False))
    reason = F.when(~is_first, F.lit(duplicate_reason))
    checked = joined.withColumn(reason_col, reason).drop("_first", "_stored").select(*df.columns)
    return checked.unionByName(rejected.select(*df.columns))
