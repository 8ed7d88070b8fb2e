import json

import pytest

from tessera.sources.json_arrays import read_json_arrays

# Made-up records with marks inside strings, nested values and values that are no objects.
ODD = [{"a": "}{][\"\\"}, 5, "x}y", {"b": [{"c": {}}, "\\\"}"]}, [], [{"d": 1}, {"e": "é\n"}], None, {}, {"long": "ab}" * 90}, True]


@pytest.fixture(params=["40b", "1g"])
def split_size(spark, request):
    """Bytes a task reads: far less than an element, or the whole file."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_every_element_is_returned_once(spark, tmp_path, split_size):
    files = {"odd.json": ODD, "plain.json": [1, 2, "a"], "empty.json": [], "many.json": [{"id": i, "name": "{" * (i % 4)} for i in range(60)]}
    for name, records in files.items():
        (tmp_path / name).write_text(json.dumps(records, indent=2 if name == "odd.json" else None, ensure_ascii=False), encoding="utf-8")
    found = {name: [] for name in files}
    for row in sorted(read_json_arrays(spark, str(tmp_path)).collect()):
        assert row["position"] == len(found[row["source_file"]])
        found[row["source_file"]].append(json.loads(row["record"]))
    assert found == files


def test_files_that_are_no_array_give_no_rows(spark, tmp_path, split_size):
    texts = ['[{"a": 1}', '[{"a": 1},]', '[{"a": 1} {"a": 2}]', '{"a": 1}', "no JSON", '[{"a": 1}] {"b": 2}', '[{"a": 1}, {"a": }]', '{"a": 1}]', "[1, 2"]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.json").write_text(text)
    assert read_json_arrays(spark, str(tmp_path)).collect() == []
