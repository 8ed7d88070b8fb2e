import os

from pyspark.sql import functions as F

from tessera.plans import apps
from tessera.session import work_dir
from tessera.sinks.append_log import AppendLog
from tessera.sinks.versioned import VersionedTable


def _lines(spark, rows):
    full = []
    for app_id, title, source, line in rows:
        values = {c: None for c in apps.CATALOG_COLUMNS}
        values.update(id=app_id, title=title)
        full.append(tuple(values[c] for c in apps.CATALOG_COLUMNS) + (source, line))
    return spark.createDataFrame(full, apps.RAW_SCHEMA)


def test_replayed_and_empty_merges(spark):
    layer = AppendLog(spark, work_dir(spark, "stage"), apps.CATALOG_SCHEMA)
    layer.ensure()
    batch = _lines(spark, [("a", "A", "apps_catalog_2026_01-00000.csv", 2), ("a", "A-later", "apps_catalog_2026_01-00000.csv", 3),
                           ("b", "B", "apps_catalog_2026_01-00000.csv", 4), (None, "no id", "apps_catalog_2026_01-00000.csv", 5)])
    stored = lambda: sorted((r.id or "", r.title) for r in layer.read().collect())
    added = apps.add_new_apps(layer, batch, 1)
    first = stored()
    assert first == [("", "no id"), ("a", "A"), ("b", "B")]
    assert added.count() == 3
    apps.add_new_apps(layer, batch, 1)
    assert stored() == first
    assert apps.add_new_apps(layer, batch.where(F.lit(False)), 2) is None
    again = _lines(spark, [("a", "A-new", "apps_catalog_2026_02-00000.csv", 2), ("c", "C", "apps_catalog_2026_02-00000.csv", 3),
                           (None, "no id again", "apps_catalog_2026_02-00000.csv", 4)])
    added = apps.add_new_apps(layer, again, 3)
    assert stored() == [*first, ("c", "C")]
    assert [r.id for r in added.collect()] == ["c"]
    apps.add_new_apps(layer, batch, 1)
    assert stored() == [*first, ("c", "C")]


def test_incomplete_versions_are_ignored(spark):
    root = work_dir(spark, "versions")
    table = VersionedTable(spark, root, apps.CATALOG_SCHEMA)
    table.ensure()
    os.makedirs(f"{root}/v=7".replace("file:", ""), exist_ok=True)
    assert table.latest_version() == 0 and table.read().count() == 0


def test_append_log_batches_replace_on_replay(spark):
    log = AppendLog(spark, work_dir(spark, "raw"), apps.RAW_SCHEMA)
    log.ensure()
    rows = _lines(spark, [("a", "A", "apps_catalog_2026_01-00000.csv", 2)])
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(rows, 1)
    assert log.read().count() == 2
