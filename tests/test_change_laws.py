"""Properties of change capture, merge and upsert over random small snapshots."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.changes import apply_changes, capture_changes
from tessera.operators.upsert import upsert

SCHEMA = "id string, title string, price int"
ids = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
values = st.tuples(st.one_of(st.none(), st.sampled_from(["x", "y"])), st.one_of(st.none(), st.integers(0, 2)))


def _snapshot(rows):
    seen, out = set(), []
    for key, (title, price) in rows:
        if key not in seen:
            seen.add(key)
            out.append((key, title, price))
    return out


snapshots = st.lists(st.tuples(ids, values), max_size=6).map(_snapshot)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=snapshots, after=snapshots)
def test_apply_of_capture_is_the_after_snapshot(spark, before, after):
    a = spark.createDataFrame(before, SCHEMA)
    b = spark.createDataFrame(after, SCHEMA)
    changes = capture_changes(a, b, "id").withColumn("_v", F.lit(1))
    merged, _ = apply_changes(a, changes, "id", ["_v"])
    assert _rows(merged) == _rows(b)
    assert changes.where("_action = 'INSERT'").count() + changes.where("_action = 'DELETE'").count() == changes.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=snapshots, updates=st.lists(st.tuples(ids, values, st.integers(0, 3)), max_size=6))
def test_replayed_upsert_changes_nothing(spark, target, updates):
    t = spark.createDataFrame(target, SCHEMA)
    u = spark.createDataFrame([(k, ti, p, o) for k, (ti, p), o in updates], SCHEMA + ", o int")
    order = [F.col("o")]
    stored = t.withColumn("o", F.lit(-1))
    once = upsert(stored, u, ["id"], order)
    twice = upsert(once, u, ["id"], order)
    assert _rows(once) == _rows(twice)
    assert once.select("id").distinct().count() == once.count()
