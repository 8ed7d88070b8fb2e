"""Ranking, top-k and per-group steps.

These are the places where a naive plan either sorts everything on one task or
collects a hot group into one task. Each helper picks a plan that stays partial:
aggregates are computed map-side before any shuffle, and global orderings are only
applied to already-aggregated or already-limited rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FEW_GROUPS = 1000


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject), so
    no full sort happens; the numbering window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], ties: bool = False
) -> DataFrame:
    """The first row of every group in ``order`` (``DISTINCT ON``), or all rows tied with it.

    Meant for aggregated input (one row per group and candidate); Spark plans the
    rank filter with a per-partition group limit before the final window.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).where(F.col("_pos") == 1).drop("_pos")


def top_values_with_ties(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among the ``k`` highest distinct values.

    The k values are found with a distinct + top-k (a bounded result of at most k
    rows), then applied with a broadcast semi join, which avoids a global window.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.desc(col)).limit(k)
    return df.join(F.broadcast(values), on=col, how="left_semi")


def with_group_agg(df: DataFrame, keys: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Attach a per-group aggregate to every row, with NULL keys forming their own group.

    Written as a partial aggregate joined back instead of a window over the group:
    a window would move every row of a hot group to one task, whereas the aggregate
    is combined map-side and the join side is one row per group. Up to ``FEW_GROUPS``
    groups are sent to every task, so ``df`` is not shuffled; more are joined like any table.
    """
    groups = df.groupBy(*keys).agg(agg.alias(name))
    few = groups.limit(FEW_GROUPS + 1).collect()
    if len(few) <= FEW_GROUPS:
        groups = F.broadcast(df.sparkSession.createDataFrame(few, groups.schema))
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(g[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return df.join(g, cond, "left").drop(*[f"_g_{k}" for k in keys])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order`` (ascending, NULLs last).

    Uses ``min_by`` over a struct so the choice is deterministic and the aggregate is
    partial: a key holding a third of all rows is reduced map-side, never gathered.
    """
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c).isNull() for c in order], *[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (an ordered struct)."""
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def with_row_ids(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """Contiguous ids 0, 1, 2 ... in ``order``, as the first column.

    Unlike ``monotonically_increasing_id`` the ids have no gaps. The numbering is a
    single ordered window, so use it on aggregated rows (one per group).
    """
    numbered = df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    return numbered.select(name, *df.columns)


def filter_groups(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """All rows of the groups whose aggregate ``condition`` holds (a HAVING, then a semi join)."""
    passing = df.groupBy(*keys).agg(condition.alias("_ok")).where("_ok").drop("_ok")
    return df.join(passing, on=list(keys), how="left_semi")


def compare_values(df: DataFrame, col: str, expected: Sequence[str]) -> DataFrame:
    """Whether the distinct values of ``col`` equal, or only fall within, ``expected``.

    One aggregate: values outside the set are counted, and the distinct values inside
    the set are counted and compared with the size of the set. A NULL value is outside.
    """
    inside = F.coalesce(F.col(col).isin(list(expected)), F.lit(False))
    n_expected = len(set(expected))
    stats = df.agg(
        F.count_if(~inside).alias("_outside"),
        F.count_distinct(F.when(inside, F.col(col))).alias("_inside"),
    )
    return stats.select(
        ((F.col("_outside") == 0) & (F.col("_inside") == n_expected)).alias("is_equal"),
        (F.col("_outside") == 0).alias("is_subset"),
    )


def sums_with_labels(df: DataFrame, keys: Sequence[str], labels: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Per ``keys``: the smallest of each text label and the sum of each measure.

    ``measures`` map output names to count or sum expressions. The labels are grouped
    on together with the keys first, which keeps the heavy aggregation a hash
    aggregation with fixed-width buffers (``min`` over a string would force a
    sort-based one); the few (key, label) rows are then collapsed per key.
    """
    first = df.groupBy(*keys, *labels).agg(*[c.alias(n) for n, c in measures.items()])
    return first.groupBy(*keys).agg(*[F.min(c).alias(c) for c in labels], *[F.sum(n).alias(n) for n in measures])
