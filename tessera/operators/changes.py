"""Change capture between table snapshots, and the three-clause merge that applies it.

A change row carries the table's columns plus ``_action`` ('INSERT' or 'DELETE') and
``_is_update``. An update is a pair: ('DELETE', true) with the old row and
('INSERT', true) with the new one, as a table change stream reports it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

INSERT, DELETE = "INSERT", "DELETE"


def capture_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Net changes turning ``before`` into ``after`` (both one row per ``key``).

    A row counts as changed when any other column differs, NULL being equal to NULL; a NULL key
    matches a NULL key. Only keys and a hash of each row are compared first. The keys that differ are written,
    and their rows then fetched from both tables, so rows that stay the same are never shuffled
    whole. Spark sends the changed keys to every task if their files are small. Both tables are read
    twice, so store them first if they are costly to compute.
    """
    spark = before.sparkSession
    others = [c for c in before.columns if c != key]

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        # A hash passes over NULLs, so where they stand is hashed as well.
        nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in others]) if others else F.lit("")
        return rows.select(F.col(key).alias(f"_{name}_key"), F.xxhash64(*others, nulls).alias(f"_{name}"))

    old, new = F.col("_old"), F.col("_new")
    both = hashed(before, "old").join(hashed(after, "new"), F.col("_old_key").eqNullSafe(F.col("_new_key")), "full")
    changed_key = F.when(old.isNotNull(), F.col("_old_key")).otherwise(F.col("_new_key"))
    folder = work_dir(spark, "changed-keys")
    both.where(~old.eqNullSafe(new)).select(changed_key.alias("_key"), old.isNotNull().alias("_was"), new.isNotNull().alias("_is")).write.parquet(folder)
    changed = spark.read.parquet(folder)

    def rows(side: DataFrame, action: str, here: str, there: str) -> DataFrame:
        found = side.join(changed.where(here), F.col(key).eqNullSafe(F.col("_key")))
        return found.select(key, F.lit(action).alias("_action"), F.col(there).alias("_is_update"), *others)

    return rows(before, DELETE, "_was", "_is").unionByName(rows(after, INSERT, "_is", "_was"))


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, order: Sequence[str], upsert: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Apply one step of changes with the three-clause merge; return (new table, effective changes).

    * ('DELETE', false) on a present key deletes it;
    * ('INSERT', true) on a present key replaces all columns (the latest in ``order`` wins);
    * ('INSERT', false) on an absent key inserts it (the first in ``order`` wins);
    * every other combination, including a ('DELETE', true) old image, has no effect.

    With ``upsert=True`` the two ignored inserts apply as well: ('INSERT', false) on a
    present key replaces it and ('INSERT', true) on an absent key inserts it.

    The changes are first reduced to one row per key with a partial aggregation
    (does a plain delete exist, the latest update, the first insert), then joined to
    the target once, with a full outer join on the key in which NULL matches NULL.
    The effective changes are the ones that took effect, in the same change-row shape
    (plus the ``order`` columns), ready to be applied to the next layer.
    """
    cols = target.columns
    payload = [c for c in cols if c != key]
    extra = [c for c in order if c not in cols]
    action, upd = F.col("_action"), F.col("_is_update")
    ranked = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in payload + extra]).alias("_r"))
    summary = changes.groupBy(F.col(key).alias("_ck")).agg(
        F.max(F.when((action == DELETE) & ~upd, F.lit(True))).alias("_del"),
        F.max(F.when((action == INSERT) & upd, ranked)).alias("_upd"),
        F.min(F.when((action == INSERT) & ~upd, ranked)).alias("_ins"),
    )
    current = target.select(F.col(key).alias("_tk"), F.struct(*payload).alias("_old"))
    joined = current.join(summary, F.col("_tk").eqNullSafe(F.col("_ck")), "full").select(
        F.when(F.col("_old").isNotNull(), F.col("_tk")).otherwise(F.col("_ck")).alias(key),
        "_old",
        "_del",
        F.col("_upd._r").alias("_upd"),
        F.col("_ins._r").alias("_ins"),
    )
    if upsert:
        joined = joined.select(
            key,
            "_old",
            "_del",
            F.when(F.col("_old").isNotNull(), F.coalesce("_upd", "_ins")).otherwise(F.col("_upd")).alias("_upd"),
            F.when(F.col("_old").isNull(), F.coalesce("_ins", "_upd")).otherwise(F.col("_ins")).alias("_ins"),
        )
    present = F.col("_old").isNotNull()
    replaced = present & F.col("_upd").isNotNull()
    deleted = present & F.col("_upd").isNull() & F.coalesce(F.col("_del"), F.lit(False))
    inserted = ~present & F.col("_ins").isNotNull()

    def image(side: str, with_order: bool) -> Column:
        fields = [F.col(f"{side}.{c}").alias(c) for c in payload]
        if with_order:
            fields += [F.col(f"{side}.{c}").alias(c) for c in extra]
        else:
            fields += [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in extra]
        return F.struct(*fields)

    new_row = F.when(replaced, image("_upd", False)).when(present & ~deleted, image("_old", False)).when(
        inserted, image("_ins", False)
    )
    new_table = joined.select(key, new_row.alias("_n")).where(F.col("_n").isNotNull()).select(
        key, *[F.col(f"_n.{c}").alias(c) for c in payload]
    ).select(*cols)

    def change(act: str, is_update: bool, side: str, cond: Column, with_order: bool) -> Column:
        return F.when(
            cond,
            F.struct(F.lit(act).alias("_action"), F.lit(is_update).alias("_is_update"), image(side, with_order).alias("_i")),
        )

    rows = F.array(
        change(DELETE, True, "_old", replaced, False),
        change(INSERT, True, "_upd", replaced, True),
        change(DELETE, False, "_old", deleted, False),
        change(INSERT, False, "_ins", inserted, True),
    )
    effective = joined.select(key, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_c")).select(
        "_c._action", "_c._is_update", key, *[F.col(f"_c._i.{c}").alias(c) for c in payload + extra]
    )
    return new_table, effective
