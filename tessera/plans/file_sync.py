"""Keep two folders of monthly files in step: which files changed, and which months to reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import changed_files
from tessera.sources.tables import read_table

MONTH_IN_NAME = r"_([0-9]{4})_([0-9]{1,2})(_metrics)?\.csv\z"


def changed_monthly_files(source: DataFrame, target: DataFrame) -> DataFrame:
    """:func:`changed_files` with the year and month in each name, NULL where it has none."""
    found = changed_files(source, target)
    part = lambda i: F.when(F.col("name").rlike(MONTH_IN_NAME), F.regexp_extract("name", MONTH_IN_NAME, i).cast("int"))
    return found.withColumns({"year": part(1), "month": part(2)})


def months_to_reload(files: DataFrame) -> DataFrame:
    """``year, month`` of the months that hold a new or updated file."""
    return files.where((F.col("status") != "skipped") & F.col("year").isNotNull()).select("year", "month").distinct()


CHANGED_FILES_SQL = r"""
SELECT s.name, s.modified, t.modified AS target_modified,
       CASE WHEN t.name IS NULL THEN 'new' WHEN t.modified < s.modified THEN 'updated' ELSE 'skipped' END AS status,
       TRY_CAST(regexp_extract(s.name, '_([0-9]{4})_([0-9]{1,2})(_metrics)?\.csv$', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(s.name, '_([0-9]{4})_([0-9]{1,2})(_metrics)?\.csv$', 2) AS INTEGER) AS month
FROM source_files s LEFT JOIN target_files t ON s.name = t.name
"""


def run_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_monthly_files(read_table(spark, tables_dir, "source_files"), read_table(spark, tables_dir, "target_files"))
