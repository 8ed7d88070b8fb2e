"""Load review exports as they arrive.

A file stream over the landing folder replaces polling: with ``availableNow`` the
query processes every export that has arrived and stops, and its checkpoint records
which files were loaded, so a restart never loads a file twice. Each micro-batch is
upserted into the review store; its number lets a replayed batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.reviews import EXPORT_TIME_FORMAT, REVIEW_SCHEMA, load_into_store
from tessera.sources.files import CSV_READ_OPTIONS


def start_reviews_load(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    time_format: str = EXPORT_TIME_FORMAT,
) -> StreamingQuery:
    """Start the load; the exports are CSV with a header and multi-line quoted text, and
    ``at``/``repliedAt`` are read as timestamps in ``time_format``."""
    exports = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("timestampFormat", time_format)
        .option("recursiveFileLookup", True)
        .csv(landing_dir)
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_into_store(spark, store_root, batch, version=batch_id + 1)

    writer = exports.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
