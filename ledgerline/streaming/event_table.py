"""The stored event table: bus messages in any order, files merged while readers go on.

An event is stored once for each (event_id, minute window), as its first published copy.  A
delivery may bring an earlier copy of an event that is already stored; it then takes the place of
the later one.  So the table depends only on which messages have arrived, not on their order, on
where deliveries were cut, or on how often a message came.

Events and dead letters are tables of one store (``sources.store``).  A micro-batch, a compaction
and a backfill each write new folders and then one commit that makes them count.  Readers see the
state before or after it, and work that broke off leaves only folders that nobody reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.events import EVENT_FIELDS, is_late, parse_events, window_end
from ledgerline.functions.times import utc_date
from ledgerline.schemas import LAYOUTS, STREAM_BRONZE, TXN_MESSAGES, Layout
from ledgerline.session import work_dir
from ledgerline.sources.store import Commit, StaleCommit, StoredTable, TableStore, days_of, join_null_safe
from ledgerline.streaming.events import BRONZE_FIELDS, first_copies

EVENT_KEY = ("event_id", "window_end")
EVENTS = StoredTable(
    "events", T.StructType([*STREAM_BRONZE.fields, T.StructField("window_end", T.TimestampType()),
                            *TXN_MESSAGES.fields[:2]]),
    EVENT_KEY, LAYOUTS["bronze_streaming_transactions"], lambda: utc_date("event_ts"))
DEAD_LETTERS = StoredTable(
    "dead_letters", T.StructType([*TXN_MESSAGES.fields, T.StructField("reason", T.StringType())]),
    ("msg_id",), Layout("publish_month", ("msg_id",)), lambda: F.trunc(utc_date("publish_ts"), "month"))

# How often work starts again because another commit came first.
ATTEMPTS = 5

Changes = dict[str, dict[str, list[str]]]


def _commit(store: TableStore, work: Callable[[Commit], Changes]) -> None:
    """Do ``work`` on the newest state and commit it; again if another commit came in between."""
    for attempt in range(ATTEMPTS):
        base = store.current()
        changes = work(base)
        if not any(changes.values()):
            return
        try:
            store.commit(base, changes)
            return
        except StaleCommit:
            if attempt == ATTEMPTS - 1:
                raise


def _as_stored(events: DataFrame) -> DataFrame:
    return events.select(*BRONZE_FIELDS, F.current_timestamp().alias("ingest_ts"),
                         window_end("event_ts").alias("window_end"), "msg_id", "publish_ts")


def _put_events(store: TableStore, base: Commit, events: DataFrame) -> dict[str, list[str]]:
    """Write events that are new or were published before their stored copy.

    Copies of an event share its minute and so its day: only the days of the new events are
    looked at, and only those with a replaced event are written again.
    """
    new = _as_stored(first_copies(events)).persist()
    better = None
    try:
        span = new.agg(F.min("window_end").alias("first"), F.max("window_end").alias("last")).first()
        stored = store.read(EVENTS, base, days_of(EVENTS, new)).where(F.col("window_end").between(span["first"], span["last"]))
        order = F.struct("publish_ts", "msg_id")
        held = stored.select(*EVENT_KEY, order.alias("_held"))
        better = (join_null_safe(new, held, EVENT_KEY, "left")
                  .where(F.col("_held").isNull() | (order < F.col("_held")))
                  .select(*new.columns, F.col("_held").isNotNull().alias("_replaces")).persist())
        days, again = days_of(EVENTS, better), days_of(EVENTS, better.where("_replaces"))
        if not days:
            return {}
        rows = better.select(*new.columns)
        if again:
            kept = join_null_safe(store.read(EVENTS, base, again), better.where("_replaces").select(*EVENT_KEY), EVENT_KEY, "left_anti")
            rows = rows.unionByName(kept.select(*new.columns))
        written = store.write(EVENTS, rows, days)
        before = base.tables.get(EVENTS.name, {})
        return {day: folders if day in again else before.get(day, []) + folders for day, folders in written.items()}
    finally:
        new.unpersist()
        if better is not None:
            better.unpersist()


def _put_dead_letters(store: TableStore, base: Commit, letters: DataFrame) -> dict[str, list[str]]:
    """Write dead letters that aren't stored yet; redelivered messages count once."""
    new = letters.dropDuplicates(["msg_id"])
    stored = store.read(DEAD_LETTERS, base, days_of(DEAD_LETTERS, letters)).select("msg_id")
    new = new.join(stored, "msg_id", "left_anti").persist()
    try:
        return store.append(DEAD_LETTERS, new, base).days if not new.isEmpty() else {}
    finally:
        new.unpersist()


def take_in(spark: SparkSession, root: str, messages: DataFrame) -> None:
    """Add a delivery of messages to the tables under ``root``; one that came before changes nothing."""
    store = TableStore(spark, root)
    parsed = parse_events(messages.select(*TXN_MESSAGES.fieldNames())).persist()
    accepted = parsed.where(F.col("is_valid") & ~is_late("publish_ts", "event_ts"))
    rejected = parsed.where(~F.col("is_valid")).select(*DEAD_LETTERS.schema.fieldNames())
    try:
        _commit(store, lambda base: {EVENTS.name: _put_events(store, base, accepted),
                                     DEAD_LETTERS.name: _put_dead_letters(store, base, rejected)})
    finally:
        parsed.unpersist()


def start_ingest(spark: SparkSession, bus: str, root: str, checkpoint: str, max_files: int | None = 1000,
                 available_now: bool = True, bus_base: str | None = None) -> StreamingQuery:
    """Stream the message files of ``bus`` into the tables under ``root``.

    ``bus`` is a folder, or a glob of files below ``bus_base``.  A micro-batch reads ``max_files`` files at
    most, so a backlog is worked off in bounded steps.  With ``available_now`` the query stops
    when all files present are read.
    """
    reader = spark.readStream.schema(TXN_MESSAGES)
    if bus_base:
        reader = reader.option("basePath", bus_base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (reader.parquet(bus).writeStream.foreachBatch(lambda batch, _: take_in(spark, root, batch))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def compact_events(spark: SparkSession, root: str) -> int:
    """Merge the files that deliveries left into one clustered set for each event day.

    Returns how many days were merged.  The ingest may go on meanwhile.
    """
    store, merged = TableStore(spark, root), []

    def work(base: Commit) -> Changes:
        days = store.compact(EVENTS, base).days
        merged[:] = days
        return {EVENTS.name: days}

    _commit(store, work)
    return len(merged)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events with their ``event_date``; a filter on it reads only those days."""
    return TableStore(spark, root).read(EVENTS)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The stored dead letters."""
    return TableStore(spark, root).read(DEAD_LETTERS).select(*DEAD_LETTERS.schema.fieldNames())


def recover_events(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Add events that the ingest dropped as late, or because their time was a Unix time.

    ``messages`` are the stored bus messages.  An event whose window holds a copy already is left
    out, so a second run adds nothing.  Recovered messages leave the dead letters in the same commit.
    Returns the recovered events with ``cause``: LATE or EPOCH.
    """
    store, found = TableStore(spark, root), []
    parsed = parse_events(messages.select(*TXN_MESSAGES.fieldNames()), epoch_seconds=True)
    cause = F.when(F.col("from_epoch"), "EPOCH").when(is_late("publish_ts", "event_ts"), "LATE")
    dropped = parsed.where("is_valid").select("msg_id", "publish_ts", *EVENT_FIELDS, cause.alias("cause")).where("cause IS NOT NULL")
    first = first_copies(dropped, ["cause"]).withColumn("window_end", window_end("event_ts"))

    def work(base: Commit) -> Changes:
        scratch = work_dir(spark, "recovered")
        missing = join_null_safe(first, store.read(EVENTS, base).select(*EVENT_KEY), EVENT_KEY, "left_anti")
        missing.select("msg_id", "publish_ts", *BRONZE_FIELDS, "cause").write.parquet(scratch)
        found[:] = [spark.read.parquet(scratch)]
        if found[0].isEmpty():
            return {}
        revived = found[0].where("cause = 'EPOCH'")
        months = days_of(DEAD_LETTERS, revived) & base.tables.get(DEAD_LETTERS.name, {}).keys()
        remaining = store.read(DEAD_LETTERS, base, months).join(revived.select("msg_id"), "msg_id", "left_anti")
        letters = store.write(DEAD_LETTERS, remaining, set(), months) if months else {}
        return {EVENTS.name: store.append(EVENTS, _as_stored(found[0]), base).days,
                DEAD_LETTERS.name: {month: letters.get(month, []) for month in months}}

    _commit(store, work)
    return found[0].select(*BRONZE_FIELDS, "cause")
