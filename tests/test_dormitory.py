import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import dormitory
from tessera.session import work_dir
from tests.oracle import assert_matches

CASES = [
    (dormitory.run_dorm_load, dormitory.DORM_LOAD_SQL, False),
    (dormitory.run_room_occupancy, dormitory.ROOM_OCCUPANCY_SQL, False),
    (dormitory.run_youngest_rooms, dormitory.YOUNGEST_ROOMS_SQL, True),
    (dormitory.run_widest_age_gap_rooms, dormitory.WIDEST_AGE_GAP_ROOMS_SQL, True),
    (dormitory.run_mixed_sex_rooms, dormitory.MIXED_SEX_ROOMS_SQL, False),
    (dormitory.run_dorm_report_export, dormitory.DORM_REPORT_EXPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dorm_jobs_match_sql(spark, data_root, folder, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def _records(spark, rows):
    return spark.createDataFrame(rows, "source_file string, position int, record string")


def test_rules_and_duplicates(spark):
    # made-up records covering each rule
    rows = [
        ("rooms-00000.json", 0, '{"id": 1, "name": "A"}'),
        ("rooms-00000.json", 1, '{"id": 1, "name": "A again"}'),
        ("rooms-00000.json", 2, '{"id": true, "name": "B"}'),
        ("rooms-00000.json", 3, '{"id": 4294967296, "name": "C"}'),
        ("rooms-00000.json", 4, '{"id": 5, "name": 12}'),
        ("rooms-00000.json", 5, "not json"),
        ("students-00000.json", 0, '{"id": "7", "name": "x", "room": 1, "birthday": "2004-01-07", "sex": "F"}'),
        ("students-00000.json", 1, '{"id": 7, "name": "x", "room": 1, "birthday": "20a4-01-07", "sex": "F"}'),
        ("students-00000.json", 2, '{"id": 7, "name": "x", "room": 1, "birthday": "2004-01-07T00:00:00.000000", "sex": "F", "extra": 1}'),
        ("students-00000.json", 3, '{"id": 7, "name": "y", "room": 1, "birthday": "2004-01-08", "sex": "M"}'),
        ("students-00000.json", 4, '{"id": 8, "name": "z", "room": 9, "birthday": "2004-02-30", "sex": "M"}'),
        ("students-00000.json", 5, '{"id": 9, "name": "z", "room": 9, "birthday": "2004-02-28", "sex": "M"}'),
        ("students-00000.json", 6, '{"id": 10, "name": "w", "room": 1, "birthday": "2004", "sex": "M"}'),
        ("students-00000.json", 7, '{"id": 11, "name": "w", "room": 1, "birthday": "2004-01-07", "sex": "male"}'),
        ("students-00000.json", 8, '{"id": 12, "room": 1, "birthday": "2004-01-07", "sex": "F"}'),
        ("students-00000.json", 9, '{"id": 13, "name": "w", "room": 1, "birthday": "2004-01-07\\n", "sex": "F"}'),
        ("other.json", 0, '{"id": 1, "name": "A"}'),
    ]
    out = dormitory.dorm_load(spark, _records(spark, rows), work_dir(spark, "dorm-test"))
    got = {(r.source_file[:5], r.position): r.reason for r in out.collect()}
    assert got == {
        ("rooms", 0): None, ("rooms", 1): "duplicate id", ("rooms", 2): "invalid id", ("rooms", 3): "invalid id",
        ("rooms", 4): "invalid name", ("rooms", 5): "invalid record",
        ("stude", 0): "invalid id", ("stude", 1): "invalid birthday", ("stude", 2): None, ("stude", 3): "duplicate id",
        ("stude", 4): "invalid birthday", ("stude", 5): "unknown room", ("stude", 6): "invalid birthday",
        ("stude", 7): "invalid sex", ("stude", 8): "invalid name", ("stude", 9): "invalid birthday",
        ("other", 0): "unknown kind of file",
    }
    assert out.count() == len(rows)
    accepted = out.where("accepted AND kind = 'student'").first()
    assert accepted.birthday == dt.date(2004, 1, 7) and accepted.room == 1


def test_calendar_age_key(spark):
    df = spark.createDataFrame([(dt.date(2004, 4, 30), dt.date(2004, 6, 1))], "b date, a date")
    assert df.select(dormitory.age_key(F.col("b"), F.col("a"))).first()[0] == 31


def test_second_load_rejects_stored_ids(spark):
    root = work_dir(spark, "dorm-twice")
    rows = [("rooms-00000.json", 0, '{"id": 1, "name": "A"}')]
    dormitory.dorm_load(spark, _records(spark, rows), root)
    again = dormitory.dorm_load(spark, _records(spark, rows), root).first()
    assert again.reason == "duplicate id"
    assert dormitory.DormStore(spark, root).rooms.read().count() == 1


def test_xml_export(spark):
    root = work_dir(spark, "dorm-xml")
    rows = [("rooms-00000.json", 0, '{"id": 1, "name": "A"}'),
            ("students-00000.json", 0, '{"id": 7, "name": "x", "room": 1, "birthday": "2004-01-07", "sex": "F"}')]
    dormitory.dorm_load(spark, _records(spark, rows), root)
    out = work_dir(spark, "dorm-xml-out")
    back = dormitory.export_report(spark, root, "room_occupancy", f"{out}/r.json", f"{out}/r.xml")
    assert [tuple(r) for r in back.collect()] == [(1, 1)]
    xml = spark.read.text(f"{out}/r.xml").collect()
    text = "".join(r.value for r in xml)
    assert "<root>" in text and "<item>" in text and "<students_number>1</students_number>" in text
    raw = "".join(r.value for r in spark.read.text(f"{out}/r.json").collect())
    assert raw.startswith("[") and raw.endswith("]")


def test_reports_of_a_small_dormitory(spark):
    """Ages at 1 September 2026: room 1 has two of 20, room 2 one of 21 and one of 22, room 3 one of 19."""
    people = [(1, "2006-08-01", "F", 1), (2, "2006-08-01", "F", 1), (3, "2005-08-01", "F", 2), (4, "2004-08-01", "M", 2), (5, "2007-08-01", "M", 3)]
    rows = [(i, "x", dt.date.fromisoformat(day), sex, room) for i, day, sex, room in people]
    students = spark.createDataFrame(rows, dormitory.STUDENTS_SCHEMA)
    assert [x["room"] for x in dormitory.youngest_rooms(students).orderBy("rank").collect()] == [3, 1, 2]
    assert [x["room"] for x in dormitory.widest_age_gap_rooms(students).orderBy("rank").collect()] == [2, 1, 3]
    assert [x["room"] for x in dormitory.mixed_sex_rooms(students).collect()] == [2]
