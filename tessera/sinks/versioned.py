"""A table kept as numbered versions in one folder.

Plain Parquet has no in-place update, and a job must not overwrite the files it is
reading. Each new state is therefore written to ``<root>/v=<n>``; readers take the
highest complete version (one with a ``_SUCCESS`` marker). Writing version ``n``
again replaces it, which makes a replayed streaming batch idempotent. One writer per
table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the latest; an empty table when there is none yet."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path_of(v))

    def read_before(self, version: int) -> DataFrame:
        """The state a batch numbered ``version`` starts from: the latest earlier version."""
        v = self.latest_version(before=version)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path_of(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path_of(version))

    def ensure(self) -> None:
        """Create the table (an empty version 0 with the declared schema) if it is absent."""
        if not self.versions():
            self.write(self.spark.createDataFrame([], self.schema), 0)
