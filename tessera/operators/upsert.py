"""Keyed upsert: replace whole records by key, or insert them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import last_per_key


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``target`` with every key of ``updates`` replaced by that key's latest update.

    The latest update per key is the greatest in ``order`` (a partial ``max_by``, so a
    hot key is reduced map-side). Target rows whose key is updated are removed with an
    anti join, NULL key parts matching NULL, and the updates appended; no global sort
    is needed. Applying the same updates twice gives the same table.
    """
    latest = last_per_key(updates.select(*target.columns), list(keys), order)
    replaced = latest.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(replaced[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(replaced, cond, "left_anti")
    return kept.unionByName(latest)
