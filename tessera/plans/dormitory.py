"""Dormitory: validated loading of room and student records, and the room reports.

Records arrive as JSON objects, one per row, with the file they came from and their
position in it (``source_file``, ``position``, ``record``). ``rooms-*`` files hold
rooms ``{id, name}``; ``students-*`` files hold students ``{id, name, room, birthday,
sex}``. Rooms load first, because a student must name an accepted room.

Types are checked on the parsed JSON value (VARIANT), not after a typed read: a
typed read would turn the string "5" into the number 5 and the boolean ``true``
into 1. Every record ends up either accepted or rejected with the first rule it
failed, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType

from tessera.operators.quality import first_failure, mark_duplicates
from tessera.operators.relational import ranked_top_k
from tessera.session import checkpoint_root, use_utc, work_dir
from tessera.sinks.files import read_json_array, write_json_array, write_xml
from tessera.sinks.versioned import VersionedTable
from tessera.sources.tables import read_table

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
ROOM_NAME_MAX = 100
STUDENT_NAME_MAX = 150
SEXES = ["F", "M"]
BIRTHDAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3])(:[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?)?\z"

ROOMS_SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
STUDENTS_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("birthday", DateType()),
        StructField("sex", StringType()),
        StructField("room", IntegerType()),
    ]
)
OUTCOME_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("position", IntegerType()),
        StructField("kind", StringType()),
        StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
        *STUDENTS_SCHEMA.fields,
    ]
)
OUTCOME_COLUMNS = OUTCOME_SCHEMA.fieldNames()


def _type_of(field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def _get(field: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', '{type_name}')")


def _int_rules(field: str) -> list[tuple[Column, str]]:
    """A JSON integer (not a boolean, string or fraction) within 32-bit range."""
    value = _get(field, "bigint")
    return [
        (_type_of(field) == "BIGINT", f"invalid {field}"),
        (value.between(INT32_MIN, INT32_MAX), f"invalid {field}"),
    ]


def _string_rules(field: str, max_len: int | None = None) -> list[tuple[Column, str]]:
    rules = [(_type_of(field) == "STRING", f"invalid {field}")]
    if max_len is not None:
        rules.append((F.length(_get(field, "string")) <= max_len, f"invalid {field}"))
    return rules


def _birthday_rules() -> list[tuple[Column, str]]:
    text = _get("birthday", "string")
    real_date = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return [
        (_type_of("birthday") == "STRING", "invalid birthday"),
        (text.rlike(BIRTHDAY_SHAPE), "invalid birthday"),
        (real_date.isNotNull(), "invalid birthday"),
    ]


def room_rules() -> list[tuple[Column, str]]:
    object_ok = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    return [(object_ok, "invalid record"), *_int_rules("id"), *_string_rules("name", ROOM_NAME_MAX)]


def student_rules() -> list[tuple[Column, str]]:
    object_ok = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    sex_ok = (_type_of("sex") == "STRING") & _get("sex", "string").isin(SEXES)
    return [
        (object_ok, "invalid record"),
        *_int_rules("id"),
        *_string_rules("name", STUDENT_NAME_MAX),
        *_int_rules("room"),
        *_birthday_rules(),
        (sex_ok, "invalid sex"),
    ]


def check_records(records: DataFrame) -> DataFrame:
    """One outcome row per record from the record alone: its kind, the first failed rule, and its typed values.

    The file name gives the kind; a record of any other file is rejected. Duplicate ids and
    unknown rooms are found later, on these typed rows, so the JSON is parsed only here.
    """
    file = F.col("source_file")
    kind = F.when(file.startswith("rooms-"), "room").when(file.startswith("students-"), "student")
    parsed = records.select("source_file", F.col("position").cast("int").alias("position"), kind.alias("kind"), F.try_parse_json("record").alias("_v"))
    is_room, is_student = F.col("kind") == "room", F.col("kind") == "student"
    reason = F.when(is_room, first_failure(room_rules())).when(is_student, first_failure(student_rules())).otherwise("unknown kind of file")
    birthday = F.try_to_date(F.substring(_get("birthday", "string"), 1, 10), "yyyy-MM-dd")
    return _accepted_only(
        parsed.select(
            "source_file",
            "position",
            "kind",
            reason.alias("reason"),
            _get("id", "int").alias("id"),
            _get("name", "string").alias("name"),
            F.when(is_student, birthday).alias("birthday"),
            F.when(is_student, _get("sex", "string")).alias("sex"),
            F.when(is_student, _get("room", "int")).alias("room"),
        )
    )


def _accepted_only(df: DataFrame) -> DataFrame:
    """The outcome columns, with values only where there is no reason against the record."""
    ok = F.col("reason").isNull()
    values = [F.when(ok, F.col(x)).alias(x) for x in STUDENTS_SCHEMA.fieldNames()]
    return df.select("source_file", "position", "kind", ok.alias("accepted"), "reason", *values)


def settle_rooms(checked: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Rooms among checked records; later copies of an id, and stored ids, are duplicates."""
    rooms = checked.where("kind = 'room'")
    return _accepted_only(mark_duplicates(rooms, "id", ["source_file", "position"], existing=stored_ids))


def settle_students(checked: DataFrame, room_ids: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Students among checked records: the room must be an accepted one, then later copies of an id are duplicates."""
    students = checked.where("kind = 'student'")
    rooms = room_ids.select(F.col("id").alias("room")).distinct().withColumn("_room_ok", F.lit(True))
    # Only rows that passed the row rules are joined to the rooms; the rest keep their reason.
    joined = students.where("accepted").join(rooms, "room", "left")
    passed = joined.withColumn("reason", F.when(F.col("_room_ok").isNull(), F.lit("unknown room"))).select(*students.columns)
    every = passed.unionByName(students.where("NOT accepted"))
    return _accepted_only(mark_duplicates(every, "id", ["source_file", "position"], existing=stored_ids))


class DormStore:
    """The dormitory's tables below one folder: rooms, students, rejected records, and the
    per-record outcome of every load."""

    def __init__(self, spark: SparkSession, root: str):
        self.rooms = VersionedTable(spark, f"{root}/rooms", ROOMS_SCHEMA)
        self.students = VersionedTable(spark, f"{root}/students", STUDENTS_SCHEMA)
        self.rejects = VersionedTable(spark, f"{root}/rejects", OUTCOME_SCHEMA)
        self.outcomes = f"{root}/outcomes"

    def ensure(self) -> None:
        """Create the tables if they are absent."""
        for table in (self.rooms, self.students, self.rejects):
            table.ensure()


def dorm_load(spark: SparkSession, records: DataFrame, store_root: str) -> DataFrame:
    """Validate and insert one delivery of records; return one outcome row per record.

    The records are parsed and checked once, and that is written. Duplicates and rooms are
    settled on the written rows: first rooms, then students against the rooms accepted so far.
    The stored tables (rooms and students gain the accepted rows, rejects gain the rejected
    ones, each as a new version) are derived from the written outcome.
    """
    store = DormStore(spark, store_root)
    store.ensure()
    version = (store.rooms.latest_version() or 0) + 1
    old_rooms, old_students = store.rooms.read(), store.students.read()

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{store.outcomes}/v={version}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(OUTCOME_SCHEMA).parquet(path)

    checked = written(check_records(records), "checked")
    rooms = written(settle_rooms(checked, old_rooms.select("id")), "rooms")
    store.rooms.write(old_rooms.unionByName(rooms.where("accepted").select(*ROOMS_SCHEMA.fieldNames())), version)
    students = written(settle_students(checked, store.rooms.read(version).select("id"), old_students.select("id")), "students")
    store.students.write(old_students.unionByName(students.where("accepted").select(*STUDENTS_SCHEMA.fieldNames())), version)

    outcome = rooms.unionByName(students).unionByName(checked.where("kind IS NULL"))
    store.rejects.write(store.rejects.read().unionByName(outcome.where(~F.col("accepted"))), version)
    return outcome


def age_key(birthday: Column, as_of: Column) -> Column:
    """Calendar age at ``as_of`` as ``30 * months + days``.

    ``months = 12 * Δyear + Δmonth`` and ``days = Δday``; when ``days`` is negative a
    month is borrowed and the length of the birth month is added to ``days``.
    """
    m = (F.year(as_of) - F.year(birthday)) * 12 + F.month(as_of) - F.month(birthday)
    d = F.dayofmonth(as_of) - F.dayofmonth(birthday)
    borrow = d < 0
    m = F.when(borrow, m - 1).otherwise(m)
    d = F.when(borrow, d + F.dayofmonth(F.last_day(birthday))).otherwise(d)
    return m * 30 + d


DEFAULT_AS_OF = dt.date(2026, 9, 1)


def room_occupancy(students: DataFrame) -> DataFrame:
    """``room, students_number`` for rooms with at least one student."""
    return students.groupBy("room").agg(F.count("*").alias("students_number"))


def youngest_rooms(students: DataFrame, as_of: dt.date = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """``rank, room``: rooms by lowest mean age key (ties by room)."""
    per_room = students.groupBy("room").agg(F.avg(age_key(F.col("birthday"), F.lit(as_of))).alias("_mean"))
    return ranked_top_k(per_room, [F.asc("_mean"), F.asc("room")], k).select("rank", "room")


def widest_age_gap_rooms(students: DataFrame, as_of: dt.date = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """``rank, room``: rooms by largest spread between oldest and youngest (ties by room)."""
    key = age_key(F.col("birthday"), F.lit(as_of))
    per_room = students.groupBy("room").agg((F.max(key) - F.min(key)).alias("_spread"))
    return ranked_top_k(per_room, [F.desc("_spread"), F.asc("room")], k).select("rank", "room")


def mixed_sex_rooms(students: DataFrame) -> DataFrame:
    """Rooms with more than one distinct sex."""
    return students.groupBy("room").agg(F.count_distinct("sex").alias("_n")).where(F.col("_n") > 1).select("room")


REPORTS = {
    "room_occupancy": (room_occupancy, "room INT, students_number BIGINT", ["room"]),
    "youngest_rooms": (youngest_rooms, "rank INT, room INT", ["rank"]),
    "widest_age_gap_rooms": (widest_age_gap_rooms, "rank INT, room INT", ["rank"]),
    "mixed_sex_rooms": (mixed_sex_rooms, "room INT", ["room"]),
}


def run_report(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """Run a named report over the stored students."""
    report, _, _ = REPORTS[name]
    return report(DormStore(spark, store_root).students.read())


def export_report(spark: SparkSession, store_root: str, name: str, json_path: str, xml_path: str) -> DataFrame:
    """Export a named report as one JSON array and as XML (both overwritten); return the JSON read back."""
    _, schema, order = REPORTS[name]
    rows = run_report(spark, store_root, name)
    write_json_array(rows, json_path, [F.col(c) for c in order])
    write_xml(rows, xml_path)
    return read_json_array(spark, json_path, schema)


# The same results stated as DuckDB SQL over the raw tables, used to test the loader and the reports.

_INT_OK = "(coalesce(json_type(record, '$.{f}') IN ('UBIGINT', 'BIGINT'), false) AND TRY_CAST(json_extract(record, '$.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
_STR_OK = "coalesce(json_type(record, '$.{f}') = 'VARCHAR', false)"

OUTCOME_SQL = rf"""
WITH parsed AS (
  SELECT source_file, position, record,
         CASE WHEN starts_with(source_file, 'rooms-') THEN 'room' WHEN starts_with(source_file, 'students-') THEN 'student' END AS kind,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object,
         json_extract_string(record, '$.birthday') AS bday_text
  FROM dorm_records),
rules AS (
  SELECT *,
    CASE
      WHEN NOT is_object THEN 'invalid record'
      WHEN NOT {_INT_OK.format(f='id')} THEN 'invalid id'
      WHEN NOT {_STR_OK.format(f='name')} THEN 'invalid name'
      WHEN NOT coalesce(length(json_extract_string(record, '$.name')) <= CASE kind WHEN 'room' THEN 100 ELSE 150 END, false) THEN 'invalid name'
      WHEN kind = 'student' AND NOT {_INT_OK.format(f='room')} THEN 'invalid room'
      WHEN kind = 'student' AND NOT {_STR_OK.format(f='birthday')} THEN 'invalid birthday'
      WHEN kind = 'student' AND NOT coalesce(regexp_full_match(bday_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3])(:[0-5][0-9](:[0-5][0-9](\.[0-9]{{1,6}})?)?)?)?'), false) THEN 'invalid birthday'
      WHEN kind = 'student' AND try_strptime(substr(bday_text, 1, 10), '%Y-%m-%d') IS NULL THEN 'invalid birthday'
      WHEN kind = 'student' AND NOT ({_STR_OK.format(f='sex')} AND coalesce(json_extract_string(record, '$.sex') IN ('F', 'M'), false)) THEN 'invalid sex'
    END AS reason0,
    CASE WHEN is_object THEN TRY_CAST(json_extract(record, '$.id') AS INTEGER) END AS id0,
    CASE WHEN is_object THEN TRY_CAST(json_extract(record, '$.room') AS INTEGER) END AS room0
  FROM parsed),
room_first AS (
  SELECT *, CASE WHEN reason0 IS NULL AND row_number() OVER (PARTITION BY kind, reason0 IS NULL, id0 ORDER BY source_file, position) > 1
                 THEN 'duplicate id' ELSE reason0 END AS reason1
  FROM rules WHERE kind = 'room'),
rooms_ok AS (SELECT DISTINCT id0 FROM room_first WHERE reason1 IS NULL),
students_fk AS (
  SELECT r.*, CASE WHEN reason0 IS NULL AND room0 NOT IN (SELECT id0 FROM rooms_ok) THEN 'unknown room' ELSE reason0 END AS reason_fk
  FROM rules r WHERE kind = 'student'),
student_first AS (
  SELECT *, CASE WHEN reason_fk IS NULL AND row_number() OVER (PARTITION BY reason_fk IS NULL, id0 ORDER BY source_file, position) > 1
                 THEN 'duplicate id' ELSE reason_fk END AS reason1
  FROM students_fk),
outcome AS (
  SELECT source_file, position, kind, reason1 AS reason, id0, record, room0 FROM room_first
  UNION ALL SELECT source_file, position, kind, reason1, id0, record, room0 FROM student_first
  UNION ALL SELECT source_file, position, kind, 'unknown kind of file', id0, record, room0 FROM rules WHERE kind IS NULL)
SELECT source_file, position, kind, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN id0 END AS id,
       CASE WHEN reason IS NULL THEN json_extract_string(record, '$.name') END AS name,
       CASE WHEN reason IS NULL AND kind = 'student' THEN CAST(substr(json_extract_string(record, '$.birthday'), 1, 10) AS DATE) END AS birthday,
       CASE WHEN reason IS NULL AND kind = 'student' THEN json_extract_string(record, '$.sex') END AS sex,
       CASE WHEN reason IS NULL AND kind = 'student' THEN room0 END AS room
FROM outcome
"""

DORM_LOAD_SQL = OUTCOME_SQL

_STUDENTS = f"students AS (SELECT * FROM ({OUTCOME_SQL}) WHERE accepted AND kind = 'student')"
_AGE = """((year(DATE '2026-09-01') - year(birthday)) * 12 + month(DATE '2026-09-01') - month(birthday)
          - CASE WHEN day(DATE '2026-09-01') - day(birthday) < 0 THEN 1 ELSE 0 END) * 30
         + day(DATE '2026-09-01') - day(birthday)
         + CASE WHEN day(DATE '2026-09-01') - day(birthday) < 0 THEN day(last_day(birthday)) ELSE 0 END"""

ROOM_OCCUPANCY_SQL = f"WITH {_STUDENTS} SELECT room, count(*) AS students_number FROM students GROUP BY room"
YOUNGEST_ROOMS_SQL = f"""WITH {_STUDENTS}
SELECT CAST(row_number() OVER (ORDER BY avg({_AGE}), room) AS INTEGER) AS rank, room
FROM students GROUP BY room ORDER BY avg({_AGE}), room LIMIT 5"""
WIDEST_AGE_GAP_ROOMS_SQL = f"""WITH {_STUDENTS}
SELECT CAST(row_number() OVER (ORDER BY max({_AGE}) - min({_AGE}) DESC, room) AS INTEGER) AS rank, room
FROM students GROUP BY room ORDER BY max({_AGE}) - min({_AGE}) DESC, room LIMIT 5"""
MIXED_SEX_ROOMS_SQL = f"WITH {_STUDENTS} SELECT room FROM students GROUP BY room HAVING count(DISTINCT sex) > 1"
DORM_REPORT_EXPORT_SQL = ROOM_OCCUPANCY_SQL


def _loaded(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    use_utc(spark)
    root = work_dir(spark, "dormitory")
    outcome = dorm_load(spark, read_table(spark, tables_dir, "dorm_records"), root)
    return root, outcome


def run_dorm_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcome = _loaded(spark, tables_dir)
    return outcome


def accepted_students(records: DataFrame) -> DataFrame:
    """The students a load of ``records`` into empty tables accepts, without storing them."""
    checkpoint_root(records.sparkSession)
    checked = check_records(records).checkpoint()
    students = settle_students(checked, settle_rooms(checked).where("accepted").select("id"))
    return students.where("accepted").select(*STUDENTS_SCHEMA.fieldNames())


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_students(read_table(spark, tables_dir, "dorm_records"))


def run_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return room_occupancy(_students(spark, tables_dir))


def run_youngest_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return youngest_rooms(_students(spark, tables_dir))


def run_widest_age_gap_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return widest_age_gap_rooms(_students(spark, tables_dir))


def run_mixed_sex_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_sex_rooms(_students(spark, tables_dir))


def run_dorm_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _loaded(spark, tables_dir)
    out = work_dir(spark, "dorm_export")
    return export_report(spark, root, "room_occupancy", f"{out}/report.json", f"{out}/report.xml")
