"""A table with one row per key, divided by key hash so that an upsert rewrites only the parts it touches.

An upsert is first written whole to ``<root>/staged``, and its parts then replace those of
``<root>/parts`` (Spark's dynamic partition overwrite). If a job dies while parts are being
replaced, the staged rows are still there, and running the upsert again puts them in place. One
writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.operators.upsert import upsert
from tessera.sinks.versioned import VersionedTable

DEFAULT_PARTS = 64
PART = "_part"


class KeyedTable:
    """``order`` says which of several rows of a key is the latest. ``parts`` must stay the same for a table."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], order: Sequence[Column], parts: int = DEFAULT_PARTS):
        self.spark = spark
        self.schema = schema
        self.keys, self.order, self.parts = list(keys), list(order), parts
        self.path = f"{root.rstrip('/')}/parts"
        self.stored_schema = StructType([*schema.fields, StructField(PART, IntegerType())])
        self.staged = VersionedTable(spark, f"{root.rstrip('/')}/staged", self.stored_schema)

    def _stored(self) -> DataFrame:
        if not self.staged.versions():
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """All rows; none if nothing has been stored yet."""
        return self._stored().select(*self.schema.fieldNames())

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Replace or insert the rows of ``updates``. Versions grow; one that a later version has followed is in place already."""
        done = self.staged.versions()
        if done and version < done[-1]:
            return
        if version not in done:
            part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
            marked = updates.select(*self.schema.fieldNames(), part.alias(PART))
            touched = [x[PART] for x in marked.select(PART).distinct().collect()]
            merged = upsert(self._stored().where(F.col(PART).isin(touched)), marked, self.keys, self.order)
            self.staged.write(merged, version)
        # Rebalancing gives small parts one file each and divides large ones among tasks.
        ready = self.staged.read(version).hint("rebalance", PART)
        ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path)
