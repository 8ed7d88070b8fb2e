"""An append-only table written one batch at a time.

Each batch goes to ``<root>/batch=<id>`` and replaces any earlier write of the same
batch id, so a micro-batch that is replayed after a failure lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class AppendLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def ensure(self) -> None:
        """Create the table if it is absent (an empty marker batch with the schema)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/batch=-1")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read_before(self, batch_id: int) -> DataFrame:
        """What the batches before ``batch_id`` have written; later ones are not opened."""
        return self.read().where(F.col("batch") < batch_id).select(*self.schema.fieldNames())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}")

    def read(self) -> DataFrame:
        self.ensure()
        return self.spark.read.schema(self.schema).parquet(self.root)
