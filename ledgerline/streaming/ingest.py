"""The streaming ingest job: bus messages to the stream bronze table.

Per micro-batch the job validates messages (column expressions), routes
failures to a dead-letter table, drops events published more than 300 s
after their one-minute window ended, and keeps the first copy of each event
per window.  "First" means first in stream order (publish time, then
message id), also when copies arrive in different micro-batches.

Deduplication runs inside ``foreachBatch`` as two JVM-side steps: the first
copy per (event, window) within the batch (``min`` of a ranking struct),
then an anti join against the rows earlier batches already wrote for the
same windows.  A copy can only be non-late while its window is open
(``window end + 300 s >= publish time``), and the bus delivers in publish
order, so only bronze rows of windows that close after the batch's first
publish time are read back, pruned by event day and time.  This keeps the
choice of the kept copy deterministic, which Spark's built-in streaming
deduplication does not promise within a micro-batch, and needs no Python
per event.

Outputs:

* stream bronze: written per micro-batch through ``foreachBatch`` into
  ``<bronze>/event_date=<day>/batch_id=<n>/``, clustered by account and
  channel.  A replayed batch overwrites its own folders (dynamic partition
  overwrite), so a restart neither loses nor repeats rows, and a batch only
  lists the day folders its events fall in.
* running day counts: events and amount per (event day, channel), one
  version per micro-batch under ``<counts>/batch_id=<n>/``, each derived
  from the previous version, so replays are idempotent too.
* dead letters: the raw payload with a reason, through the file sink, with
  its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.events import EVENT_FIELDS, is_late, window_start
from ledgerline.functions.times import utc_date
from ledgerline.schemas import LAYOUTS, STREAM_BRONZE, TXN_MESSAGES
from ledgerline.sources.tables import path_exists
from ledgerline.streaming.events import BRONZE_FIELDS, first_copies, parsed_messages

_BRONZE_STORED = T.StructType([*STREAM_BRONZE.fields, T.StructField("event_date", T.DateType())])
_BRONZE_LOG = T.StructType([*_BRONZE_STORED.fields, T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where the ingest reads and writes; all on shared storage.

    ``bus`` is a folder of message files, or a glob of files with
    ``bus_base`` naming the folder that holds them.
    """

    bus: str
    bronze: str
    dead_letters: str
    day_counts: str
    checkpoints: str
    bus_base: str | None = None


def deliver(messages: DataFrame, bus: str) -> None:
    """Append messages to the bus folder the stream reads (one delivery)."""
    messages.select("msg_id", "publish_ts", "payload").write.mode("append").parquet(bus)


def _latest_counts(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path).filter(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("batch_id") == last).drop("batch_id")


def _earlier_keys(spark: SparkSession, bronze: str, batch_id: int, days: list,
                  first_publish) -> DataFrame | None:
    """(event_id, window_start) of rows earlier batches wrote for windows
    still open at ``first_publish``, read only from the event-day folders
    the current batch touches (a copy has the same event day as its event)."""
    if first_publish is None or not days:
        return None
    paths = [f"{bronze}/event_date={d.isoformat()}" for d in days]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    horizon = F.lit(first_publish) - F.expr("INTERVAL 360 SECONDS")
    stored = spark.read.schema(_BRONZE_LOG).option("basePath", bronze).parquet(*paths)
    recent = stored.filter((F.col("batch_id") < batch_id) & (F.col("event_ts") >= horizon))
    return recent.select("event_id", window_start("event_ts").alias("window_start"))


def _write_batch(spark: SparkSession, paths: StreamPaths):
    layout = LAYOUTS["bronze_streaming_transactions"]
    order = [layout.partition, "batch_id", *layout.cluster]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = None
        try:
            # The batch's first publish time and its event days (a calendar-
            # bounded set) come from the cached batch, not from the dedup.
            facts = batch.agg(F.min("publish_ts").alias("first"),
                              F.collect_set(utc_date("event_ts")).alias("days")).first()
            kept = first_copies(batch).withColumn(layout.partition, utc_date("event_ts"))
            earlier = _earlier_keys(spark, paths.bronze, batch_id, sorted(facts["days"] or []),
                                    facts["first"])
            if earlier is not None:
                # Null-safe: events without an id repeat across batches too.
                kept = kept.join(earlier, kept.event_id.eqNullSafe(earlier.event_id)
                                 & (kept.window_start == earlier.window_start), "left_anti")
            rows = kept.select(*BRONZE_FIELDS, F.current_timestamp().alias("ingest_ts"),
                               layout.partition, F.lit(batch_id).cast("long").alias("batch_id"))
            rows = rows.persist()
            # One folder per (event day, batch): a replayed batch overwrites
            # exactly its own folders and leaves every other batch alone.
            (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.partitionBy(layout.partition, "batch_id")
             .mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .parquet(paths.bronze))
            delta = (rows.groupBy(layout.partition, "channel")
                     .agg(F.count(F.lit(1)).alias("events"),
                          F.sum("amount").alias("amount_total")))
            prev = _latest_counts(spark, paths.day_counts, batch_id)
            total = delta if prev is None else prev.unionByName(delta)
            total = (total.groupBy(layout.partition, "channel")
                     .agg(F.sum("events").alias("events"),
                          F.sum("amount_total").cast("decimal(38,9)").alias("amount_total")))
            total.coalesce(1).write.mode("overwrite").parquet(
                f"{paths.day_counts}/batch_id={batch_id}")
        finally:
            if rows is not None:
                rows.unpersist()
            batch.unpersist()

    return write


def run_ingest(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Start the ingest's two streaming queries and return them.

    With ``available_now`` the queries process everything delivered so far
    and stop; otherwise they run continuously.  Both resume from their
    checkpoints under ``paths.checkpoints``.
    """
    reader = spark.readStream.schema(TXN_MESSAGES)
    if paths.bus_base:
        reader = reader.option("basePath", paths.bus_base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parsed = parsed_messages(reader.parquet(paths.bus))

    dead = (parsed.filter(~F.col("is_valid"))
            .select("msg_id", "publish_ts", "payload", "reason"))
    valid = (parsed.filter(F.col("is_valid"))
             .filter(~is_late("publish_ts", "event_ts"))
             .select("msg_id", "publish_ts", *EVENT_FIELDS))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(
            processingTime="10 seconds")

    q_dead = trig(dead.writeStream.format("parquet")
                  .option("path", paths.dead_letters)
                  .option("checkpointLocation", f"{paths.checkpoints}/dead_letters")
                  .outputMode("append")).start()
    q_bronze = trig(valid.writeStream.foreachBatch(_write_batch(spark, paths))
                    .option("checkpointLocation", f"{paths.checkpoints}/bronze")
                    .outputMode("append")).start()
    return q_bronze, q_dead


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The stream bronze table (all micro-batches)."""
    if not path_exists(spark, bronze):
        return spark.createDataFrame([], STREAM_BRONZE)
    return spark.read.schema(_BRONZE_LOG).parquet(bronze).select(*STREAM_BRONZE.fieldNames())


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    schema = "msg_id bigint, publish_ts timestamp, payload binary, reason string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_day_counts(spark: SparkSession, path: str) -> DataFrame:
    schema = "event_date date, channel string, events bigint, amount_total decimal(38,9)"
    latest = _latest_counts(spark, path, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.select("event_date", "channel", "events", "amount_total")
