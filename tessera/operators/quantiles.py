"""Exact quantiles of groups of any size.

``percentile`` keeps every distinct value of a group in one task. Here the interval that holds a
rank is narrowed instead: a sketch proposes two cuts around the rank, and a count of the values
between them tells exactly where the rank lies. Only when few values are left are they ordered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Parts into which a sketch cuts an interval.
PARTS = 200
#: So many ranks are sent to all tasks; more are joined by their group.
BROADCAST_RANKS = 100_000


def _inside(values: DataFrame, ranks: DataFrame, few: bool) -> DataFrame:
    """Every value with the ranks whose interval holds it. The ends are not part of an interval."""
    x = F.col("x")
    held = F.col("group").eqNullSafe(F.col("_group")) & (F.col("low").isNull() | (x > F.col("low"))) & (F.col("high").isNull() | (x < F.col("high")))
    return values.withColumnRenamed("group", "_group").join(F.broadcast(ranks) if few else ranks, held).drop("_group")


def _narrow(values: DataFrame, ranks: DataFrame, few: bool) -> DataFrame:
    """``ranks`` with their value found, or with a smaller interval."""
    interval = ["group", "low", "high"]
    sketch = F.percentile_approx("x", [i / PARTS for i in range(PARTS + 1)], 50 * PARTS)
    cuts = _inside(values, ranks.select(interval).distinct(), few).groupBy(interval).agg(sketch.alias("cuts"))
    cuts = cuts.select(*(F.col(x).alias(f"_{x}") for x in interval), "cuts")
    same = F.lit(True)
    for x in interval:
        same &= F.col(x).eqNullSafe(F.col(f"_{x}"))
    part = F.floor((F.col("rank") - F.col("before")) * PARTS / F.col("inside")).cast("int")
    a = F.get("cuts", F.greatest(part - 1, F.lit(0)))
    b = F.get("cuts", F.least(part + 2, F.lit(PARTS)))
    cut = ranks.join(cuts, same).select(*ranks.columns, a.alias("a"), b.alias("b"))

    counts = {"below_a": F.col("x") < F.col("a"), "to_a": F.col("x") <= F.col("a"), "below_b": F.col("x") < F.col("b"), "to_b": F.col("x") <= F.col("b")}
    counted = _inside(values, cut, few).groupBy(cut.columns).agg(*(F.count_if(x).alias(name) for name, x in counts.items()))
    place = F.col("rank") - F.col("before")

    def by_region(*outcomes: Column) -> Column:
        """One outcome each: before a, a itself, between, b itself, after b."""
        first, *rest = zip(counts, outcomes)
        chosen = F.when(place < F.col(first[0]), first[1])
        for name, outcome in rest:
            chosen = chosen.when(place < F.col(name), outcome)
        return chosen.otherwise(outcomes[-1])

    low, high, before, none = F.col("low"), F.col("high"), F.col("before"), F.lit(None).cast("double")
    return counted.withColumns(
        {
            "low": by_region(low, low, F.col("a"), low, F.col("b")),
            "high": by_region(F.col("a"), high, F.col("b"), high, high),
            "before": by_region(before, before, before + F.col("to_a"), before, before + F.col("to_b")),
            "inside": by_region(F.col("below_a"), F.lit(0), F.col("below_b") - F.col("to_a"), F.lit(0), F.col("inside") - F.col("to_b")),
            "found": by_region(none, F.col("a"), none, F.col("b"), none),
        }
    ).select(ranks.columns)


def _pick(values: DataFrame, ranks: DataFrame, few: bool) -> DataFrame:
    """``ranks`` with their value, found by ordering all values of the interval."""
    counted = _inside(values, ranks, few).groupBy(*ranks.columns, "x").agg(F.count("*").alias("copies"))
    so_far = F.sum("copies").over(Window.partitionBy("group", "quantile", "rank").orderBy("x"))
    reached = counted.withColumn("so_far", F.col("before") + so_far).where("so_far > rank")
    return reached.groupBy([x for x in ranks.columns if x != "found"]).agg(F.min("x").alias("found")).select(ranks.columns)


def exact_quantiles(df: DataFrame, by: str, value: str, fractions: Mapping[str, float], at_once: int = 1_000_000) -> DataFrame:
    """``by``, ``n`` and one column for each of ``fractions``: quantiles of ``value``, interpolated between ranks as ``percentile`` does.

    n counts the rows with a value. Groups without one are left out; NULL is a group of its own.
    No task orders more than ``at_once`` values of a group.
    """
    checkpoint_root(df.sparkSession)
    values = df.select(F.col(by).alias("group"), F.col(value).cast("double").alias("x")).where("x IS NOT NULL")
    place, rank = F.col("fraction") * (F.col("n") - 1), F.floor("place")
    ends = F.array(
        F.struct(rank.alias("rank"), (rank + 1 - F.col("place")).alias("weight")),
        F.struct((rank + 1).alias("rank"), (F.col("place") - rank).alias("weight")),
    )
    ranks = values.groupBy("group").agg(F.count("*").alias("n"))
    ranks = ranks.select("*", F.posexplode(F.array(*map(F.lit, fractions.values()))).alias("quantile", "fraction"))
    ranks = ranks.withColumn("place", place).select("group", "n", "quantile", F.inline(ends)).where("weight > 0")
    none = F.lit(None).cast("double")
    ranks = ranks.withColumns({"before": F.lit(0).cast("long"), "inside": F.col("n"), "low": none, "high": none, "found": none}).checkpoint()
    few = ranks.count() <= BROADCAST_RANKS
    large = F.col("found").isNull() & (F.col("inside") > at_once)
    while not ranks.where(large).isEmpty():
        ranks = ranks.where(~large).unionByName(_narrow(values, ranks.where(large), few)).checkpoint()
    found = ranks.where("found IS NOT NULL").unionByName(_pick(values, ranks.where("found IS NULL"), few))
    parts = [F.sum(F.when(F.col("quantile") == i, F.col("found") * F.col("weight"))).alias(x) for i, x in enumerate(fractions)]
    return found.groupBy(F.col("group").alias(by), "n").agg(*parts)
