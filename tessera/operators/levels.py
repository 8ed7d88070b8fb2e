"""Running totals of changes over time, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_MICROS = 30 * 86_400_000_000


def levels_over_time(changes: DataFrame, keys: Sequence[str], stretch: int = STRETCH_MICROS) -> DataFrame:
    """``*keys, at, until, level``: the sum of all changes of a key up to each time at which one happens.

    changes: ``*keys, at, change``, with ``at`` in microseconds and no nulls. A level holds from ``at``
    to just before ``until``, which is null for the last. The changes of a key are added up by stretches
    of time first, so that the stretches of a busy key are worked on side by side.
    """
    keys = list(keys)
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("stretch", F.floor(F.col("at") / stretch))
    ordered = Window.partitionBy(*keys).orderBy("stretch")
    before = F.sum("total").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stretches = moments.groupBy(*keys, "stretch").agg(F.sum("change").alias("total"), F.min("at").alias("first"))
    stretches = stretches.select(*keys, "stretch", F.coalesce(before, F.lit(0)).alias("opening"), F.lead("first").over(ordered).alias("next"))
    within = Window.partitionBy(*keys, "stretch").orderBy("at")
    return moments.join(stretches, [*keys, "stretch"]).select(
        *keys,
        "at",
        F.coalesce(F.lead("at").over(within), "next").alias("until"),
        (F.col("opening") + F.sum("change").over(within)).alias("level"),
    )
