"""Layered catalog load as a file stream: files -> raw -> stage -> master.

The stream watches the landing folder for catalog CSV files. Its checkpoint is the
load history, so every file is loaded once, also across restarts. Each micro-batch

1. keeps lines of files whose name matches the catalog pattern, minus blank lines,
   and appends them to raw (raw only grows, so its changes are plain inserts);
2. adds the apps among those lines that stage lacks to stage;
3. adds the apps that were new in stage to master the same way.

Each layer keeps what every batch has added in a folder of its own, and each step reads
what the step before has written, so files are read once and a replayed batch replaces
its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.apps import (
    CATALOG_FILE_SCHEMA,
    CATALOG_SCHEMA,
    RAW_SCHEMA,
    add_new_apps,
    loadable_lines,
)
from tessera.sinks.append_log import AppendLog
from tessera.sources.files import CSV_READ_OPTIONS


class CatalogLayers:
    def __init__(self, spark: SparkSession, root: str):
        self.raw = AppendLog(spark, f"{root}/raw", RAW_SCHEMA)
        self.stage = AppendLog(spark, f"{root}/stage", CATALOG_SCHEMA)
        self.master = AppendLog(spark, f"{root}/master", CATALOG_SCHEMA)

    def ensure(self) -> None:
        """Create the three tables (one shared schema) if they are absent."""
        self.raw.ensure()
        self.stage.ensure()
        self.master.ensure()


def read_catalog_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream of catalog lines with the file name each came from."""
    files = (
        spark.readStream.schema(CATALOG_FILE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(landing_dir)
    )
    return files.select("*", F.col("_metadata.file_name").alias("source_file"))


def start_raw_load(spark: SparkSession, landing_dir: str, root: str, checkpoint: str) -> StreamingQuery:
    """Load new matching files into raw only."""
    layers = CatalogLayers(spark, root)
    layers.ensure()

    def load(batch: DataFrame, batch_id: int) -> None:
        layers.raw.write(loadable_lines(batch), batch_id)

    return (
        read_catalog_files(spark, landing_dir)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_layered_load(spark: SparkSession, landing_dir: str, root: str, checkpoint: str) -> StreamingQuery:
    """Load new matching files into raw, then propagate the changes through stage to master."""
    layers = CatalogLayers(spark, root)
    layers.ensure()

    def load(batch: DataFrame, batch_id: int) -> None:
        layers.raw.write(loadable_lines(batch), batch_id)
        staged = add_new_apps(layers.stage, layers.raw.read_batch(batch_id), batch_id)
        if staged is not None:
            add_new_apps(layers.master, staged, batch_id)

    return (
        read_catalog_files(spark, landing_dir)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
