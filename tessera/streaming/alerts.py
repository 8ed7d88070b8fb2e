"""Live error-burst alerts over a folder of landing log files, and the notifier outbox.

The producers watch the log folder as a file stream, count errors per event-time
window with the same :func:`tessera.plans.alerts.error_counts` as the batch jobs, and
after every micro-batch publish each window whose count changed as a JSON message.
There is no watermark by default, so late lines (even whole late files) still count
toward their window; pass ``watermark`` to bound the state instead.

Messages go to a folder per producer, one sub-folder per micro-batch, written with
overwrite so a replayed batch publishes exactly once. Each producer has its own
checkpoint. The notifier reads both message folders as a stream, quarantines
messages it cannot decode, and upserts one e-mail per alert into an outbox keyed by
type, bundle and window, so re-published windows and restarts never duplicate mail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.time import US_DATETIME
from tessera.operators.relational import last_per_key
from tessera.plans.alerts import DEFAULT_THRESHOLD, LOG_SCHEMA, error_counts, error_events
from tessera.sinks.append_log import AppendLog
from tessera.sinks.keyed import KeyedTable
from tessera.sources.files import CSV_READ_OPTIONS

MINUTE_TYPE = "common_fatal_error"
# Message times are ISO-8601 UTC text with milliseconds and a trailing Z.
UTC_JSON = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
BUNDLE_TYPE = "bundle_id_fatal_error"
MESSAGE_KEYS = ["type", "start", "end", "errorCount"]
OPTIONAL_KEYS = ["bundle_id"]

MESSAGE_FILE_SCHEMA = StructType([StructField("value", StringType())])
#: Alerts are few, and each part costs a file.
OUTBOX_PARTS = 8
OUTBOX_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("bundle_id", StringType()),
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
        StructField("errorCount", LongType()),
        StructField("subject", StringType()),
        StructField("body", StringType()),
        StructField("_batch", LongType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [StructField("value", StringType()), StructField("reason", StringType()), StructField("_batch", LongType())]
)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep window state in RocksDB unless the session already chose a provider.

    Without a watermark the counts of every window are kept for good; RocksDB holds
    that state on local disk instead of executor heap. The provider is fixed in a
    query's checkpoint when it first starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle partitions for its stateful step.

    A streaming query fixes the number of state partitions when it first starts (it is
    kept in the checkpoint), so the value is set just for this start: the query works on
    its own copy of the session settings, and the session's value is restored at once.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_log_stream(spark: SparkSession, log_dir: str, header: bool = True) -> DataFrame:
    """Log CSV files as they land: declared schema, multi-line quoted messages, doubled quotes."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .options(**CSV_READ_OPTIONS | {"header": header, "timestampFormat": US_DATETIME})
        .option("recursiveFileLookup", True)
        .csv(log_dir)
    )


def alert_messages(counts: DataFrame, type_name: str, keys: Sequence[str] = ()) -> DataFrame:
    """``type, *keys, start, end, errorCount, value``; ``value`` is the JSON message.

    Times are ISO-8601 UTC text with milliseconds and a trailing Z; a NULL key is
    left out of the JSON.
    """
    typed = counts.select(F.lit(type_name).alias("type"), *keys, "start", "end", "errorCount")
    body = F.to_json(F.struct("type", *keys, "start", "end", "errorCount"), UTC_JSON)
    return typed.withColumn("value", body)


def start_alert_stream(
    spark: SparkSession,
    log_dir: str,
    messages_dir: str,
    checkpoint: str,
    width: str,
    type_name: str,
    keys: Sequence[str] = (),
    watermark: str | None = None,
    available_now: bool = True,
    slide: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count errors per ``width`` window (and ``keys``) and publish changed windows after each batch.

    ``slide`` turns the tumbling windows into sliding ones, which also catch a burst
    that straddles a window boundary. ``state_partitions`` sets the parallelism of the
    window state when the query first starts (default: the session's shuffle partitions).
    """
    use_rocksdb_state(spark)
    logs = read_log_stream(spark, log_dir)
    errors = error_events(logs, keys)
    if watermark:
        errors = errors.withWatermark("ts", watermark)
    counts = error_counts(errors, width, slide, keys=keys)
    messages = alert_messages(counts, type_name, keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("value").write.mode("overwrite").json(f"{messages_dir.rstrip('/')}/batch={batch_id}")

    writer = messages.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(spark, writer, state_partitions)


def start_minute_alerts(spark, log_dir, messages_dir, checkpoint, **kw) -> StreamingQuery:
    return start_alert_stream(spark, log_dir, messages_dir, checkpoint, "1 minute", MINUTE_TYPE, (), **kw)


def start_bundle_hour_alerts(spark, log_dir, messages_dir, checkpoint, **kw) -> StreamingQuery:
    return start_alert_stream(spark, log_dir, messages_dir, checkpoint, "1 hour", BUNDLE_TYPE, ["bundle_id"], **kw)


def read_messages(spark: SparkSession, messages_dir: str) -> DataFrame:
    """Published messages with the micro-batch that published them (``_batch``)."""
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("bigint")
    return (
        spark.read.schema(MESSAGE_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(messages_dir)
        .select("value", batch.alias("_batch"))
    )


def decode_alerts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into decoded alerts and rejected ones (with a reason).

    A message must be a JSON object with exactly the keys type, start, end and
    errorCount, plus optionally bundle_id; errorCount must be a JSON integer and the
    times must parse.
    """
    v = F.try_parse_json("value")
    keys = F.sort_array(F.json_object_keys("value"))
    allowed = [sorted(MESSAGE_KEYS), sorted(MESSAGE_KEYS + OPTIONAL_KEYS)]
    keys_ok = F.coalesce(
        (keys == F.array(*[F.lit(k) for k in allowed[0]])) | (keys == F.array(*[F.lit(k) for k in allowed[1]])),
        F.lit(False),
    )
    start = F.try_to_timestamp(F.expr("try_variant_get(_v, '$.start', 'string')"))
    end = F.try_to_timestamp(F.expr("try_variant_get(_v, '$.end', 'string')"))
    parsed = messages.withColumn("_v", v)
    reason = (
        F.when(F.col("_v").isNull() | ~F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~keys_ok, F.lit("unexpected keys"))
        .when(F.expr("schema_of_variant(variant_get(_v, '$.errorCount'))") != "BIGINT", F.lit("count is not an integer"))
        .when(F.expr("schema_of_variant(variant_get(_v, '$.type'))") != "STRING", F.lit("type is not text"))
        .when(start.isNull() | end.isNull(), F.lit("bad window time"))
    )
    checked = parsed.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("value", "reason", "_batch")
    events = checked.where(F.col("reason").isNull()).select(
        F.expr("try_variant_get(_v, '$.type', 'string')").alias("type"),
        F.expr("try_variant_get(_v, '$.bundle_id', 'string')").alias("bundle_id"),
        start.alias("start"),
        end.alias("end"),
        F.expr("try_variant_get(_v, '$.errorCount', 'bigint')").alias("errorCount"),
        F.expr("try_variant_get(_v, '$.start', 'string')").alias("_start_text"),
        F.expr("try_variant_get(_v, '$.end', 'string')").alias("_end_text"),
        "_batch",
    )
    return events, rejected


def render_alerts(events: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts above ``threshold`` as e-mails: subject 'Alert <type>!' and a three-line body."""
    subject = F.concat(F.lit("Alert "), F.col("type"), F.lit("!"))
    period = F.concat(F.lit("In period from "), F.col("_start_text"), F.lit(" to "), F.col("_end_text"))
    bundle = F.coalesce(F.concat(F.lit(" for "), F.col("bundle_id")), F.lit(""))
    count = F.concat(F.col("errorCount").cast("string"), F.lit(" errors received"), bundle, F.lit("."))
    body = F.concat_ws("\n", subject, period, count)
    return events.where(F.col("errorCount") > threshold).select(
        "type", "bundle_id", "start", "end", "errorCount", subject.alias("subject"), body.alias("body"), "_batch"
    )


class Outbox:
    def __init__(self, spark: SparkSession, root: str):
        latest = [F.col("_batch"), F.col("errorCount")]
        self.mail = KeyedTable(spark, f"{root}/outbox", OUTBOX_SCHEMA, ["type", "bundle_id", "start"], latest, parts=OUTBOX_PARTS)
        self.quarantine = AppendLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def start_notifier(
    spark: SparkSession,
    message_dirs: Sequence[str],
    outbox_root: str,
    checkpoint: str,
    threshold: int = DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Read alert messages from the earliest one on and keep the outbox in sync.

    Per micro-batch: undecodable messages go to quarantine; alerts above the threshold
    are upserted into the outbox by (type, bundle_id, start), the latest publication
    winning, so one window yields one e-mail holding its latest count.
    """
    outbox = Outbox(spark, outbox_root)
    outbox.quarantine.ensure()
    batch_col = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("bigint")
    streams = [
        spark.readStream.schema(MESSAGE_FILE_SCHEMA).option("recursiveFileLookup", True).json(d).select(
            "value", batch_col.alias("_batch")
        )
        for d in message_dirs
    ]
    messages = streams[0]
    for s in streams[1:]:
        messages = messages.unionByName(s)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        events, rejected = decode_alerts(batch)
        outbox.quarantine.write(rejected, batch_id)
        outbox.mail.upsert(render_alerts(events, threshold), batch_id)

    writer = messages.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_messages(spark: SparkSession, messages_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """The final state of a producer: per window (and keys) its latest published message."""
    events, _ = decode_alerts(read_messages(spark, messages_dir))
    final = last_per_key(
        events.select("type", "bundle_id", "start", "end", "errorCount", "_batch"),
        ["type", "bundle_id", "start"],
        [F.col("_batch"), F.col("errorCount")],
    )
    out = final.select("type", *keys, "start", "end", "errorCount")
    return out.withColumn("value", F.to_json(F.struct("type", *keys, "start", "end", "errorCount"), UTC_JSON))


def read_outbox(spark: SparkSession, outbox_root: str) -> DataFrame:
    return Outbox(spark, outbox_root).mail.read().drop("_batch")

