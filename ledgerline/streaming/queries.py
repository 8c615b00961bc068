"""Stream-ingest queries over a data folder's message table.

The streaming ingest reads the folder's message table as its source and
runs until every message is processed; the queries return what the ingest
wrote.  The batch-only views (parse, late events, window copies) apply the
same rules to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.streaming import event_table, events as rules
from ledgerline.streaming.ingest import (StreamPaths, read_bronze, read_day_counts,
                                         read_dead_letters, run_ingest)


def stream_paths(root: str, bus: str | None = None, bus_base: str | None = None) -> StreamPaths:
    return StreamPaths(bus=bus or f"{root}/bus", bronze=f"{root}/bronze",
                       dead_letters=f"{root}/dead_letters", day_counts=f"{root}/day_counts",
                       checkpoints=f"{root}/checkpoints", bus_base=bus_base)


def ingest_folder(spark: SparkSession, folder: str) -> StreamPaths:
    """Run the ingest over a folder's message table to completion.

    The table file itself is the stream source: a file source needs a
    folder or a glob, and the one-character class matches exactly the
    table's file.
    """
    folder = folder.rstrip("/")
    paths = stream_paths(work_dir(spark, "stream"), bus=f"{folder}/txn_messages.parque[t]",
                         bus_base=folder)
    for q in run_ingest(spark, paths):
        q.awaitTermination()
    return paths


def stream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The stream bronze table after ingesting every message."""
    return read_bronze(spark, ingest_folder(spark, folder).bronze)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter table after ingesting every message."""
    return read_dead_letters(spark, ingest_folder(spark, folder).dead_letters)


def stream_event_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running event counts per day and channel after ingesting every message."""
    return read_day_counts(spark, ingest_folder(spark, folder).day_counts)


def stream_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message as typed event fields."""
    return rules.valid_events(tables.messages(spark, folder))


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events that arrive too late for their window."""
    return rules.late_events(rules.valid_events(tables.messages(spark, folder)))


def stream_window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each event per one-minute window, lateness ignored."""
    return rules.window_copies(rules.valid_events(tables.messages(spark, folder)))


def stream_event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Events recovered from the stored messages after the ingest dropped them."""
    folder, root = folder.rstrip("/"), work_dir(spark, "event-table")
    event_table.start_ingest(spark, f"{folder}/txn_messages.parque[t]", f"{root}/tables", f"{root}/checkpoint",
                             bus_base=folder).awaitTermination()
    return event_table.recover_events(spark, f"{root}/tables", tables.messages(spark, folder))
