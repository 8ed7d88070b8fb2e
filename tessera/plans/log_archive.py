"""An archive of all log lines, one folder per event day, that grows as files land.

A line that several files hold is kept once, with the number of its copies. A run notes which files it
takes in, writes the days they touch with the new lines merged in, and then puts these days in place of
the old ones. Every step can be repeated, and a run that died is finished by the next one, so no file is
counted twice or left out. One writer per archive is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.time import utc_literal
from tessera.plans.alerts import LOG_SCHEMA, event_time
from tessera.session import use_utc, work_dir
from tessera.sinks.versioned import VersionedTable
from tessera.sources.tables import read_table

ARCHIVE_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("day", DateType()), StructField("first_landed", TimestampType()), StructField("copies", LongType())])
FILES_SCHEMA = StructType([StructField("source_file", StringType())])


class LogArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        root = root.rstrip("/")
        self.days = f"{root}/days"
        self.planned = VersionedTable(spark, f"{root}/planned", FILES_SCHEMA)
        self.staged = VersionedTable(spark, f"{root}/staged", ARCHIVE_SCHEMA)
        self.taken = VersionedTable(spark, f"{root}/taken", FILES_SCHEMA)

    def read(self) -> DataFrame:
        """All lines; none if nothing has been taken in yet. A filter on ``day`` reads only the folders of these days."""
        if not self.staged.versions():
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.days).select(*ARCHIVE_SCHEMA.fieldNames())

    def take_in(self, lines: DataFrame, landed_until: dt.datetime | None = None) -> None:
        """Add the lines of files that no earlier run took in and that had landed whole before ``landed_until``.

        lines: the log columns, source_file and file_modified. Where no file is new, nothing is written.
        """
        self._finish(lines)
        files = lines.groupBy("source_file").agg(F.max("file_modified").alias("landed"))
        if landed_until is not None:
            files = files.where(F.col("landed") < utc_literal(landed_until))
        if self.taken.versions():
            earlier = self.spark.read.schema(FILES_SCHEMA).parquet(self.taken.root)
            files = files.join(earlier, "source_file", "left_anti")
        if not files.isEmpty():
            self.planned.write(files, (self.planned.latest_version() or 0) + 1)
            self._finish(lines)

    def _finish(self, lines: DataFrame) -> None:
        """Do what is left to do of the latest run."""
        run = self.planned.latest_version()
        if run is None or run in self.taken.versions():
            return
        if run not in self.staged.versions():
            self.staged.write(self._merged(lines.join(self.planned.read(run), "source_file", "left_semi")), run)
        ready = self.staged.read(run).hint("rebalance", "day")
        ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.days)
        self.taken.write(self.planned.read(run), run)

    def _merged(self, lines: DataFrame) -> DataFrame:
        """The touched days with the new lines. Copies are added up before the shuffle."""
        new = lines.select(*LOG_SCHEMA.fieldNames(), F.to_date(event_time()).alias("day"), F.col("file_modified").alias("first_landed"), F.lit(1).cast("long").alias("copies"))
        touched = [x["day"] for x in new.select("day").distinct().collect()]
        day = F.col("day")
        stored = self.read().where(day.isin([x for x in touched if x]) | (day.isNull() & F.lit(None in touched)))
        merged = stored.unionByName(new).groupBy(*LOG_SCHEMA.fieldNames(), "day")
        return merged.agg(F.min("first_landed").alias("first_landed"), F.sum("copies").alias("copies"))


LOGS_ARCHIVE_SQL = """
SELECT * EXCLUDE (source_file, file_modified), CASE WHEN isfinite(date) THEN CAST(make_timestamp(CAST(round(date * 1000000) AS BIGINT)) AS DATE) END AS day,
       min(file_modified) AS first_landed, count(*) AS copies
FROM error_logs GROUP BY ALL
"""

FIRST_RUN = dt.datetime(2026, 3, 9)


def run_logs_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs: the files that had landed by ``FIRST_RUN``, then all others, late lines among them."""
    archive = LogArchive(spark, work_dir(spark, "logs_archive"))
    lines = read_table(spark, tables_dir, "error_logs")
    for landed_until in (FIRST_RUN, None):
        archive.take_in(lines, landed_until)
    return archive.read()
