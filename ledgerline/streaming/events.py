"""Stream-bronze rules expressed on DataFrames.

The same functions run on a streaming DataFrame inside the ingest job and
on a batch DataFrame of the whole message table, which gives the final
content of the stream bronze table for downstream batch jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.events import (EVENT_FIELDS, is_late, lateness_micros,
                                         parse_events, window_end, window_start)
from ledgerline.functions.rows import ranking_struct, unpack
from ledgerline.functions.times import utc_date
from ledgerline.operators.latest import deal_by_key

BRONZE_FIELDS = ("event_id", "transaction_id", "account_id", "customer_id", "amount",
                 "currency", "transaction_type", "channel", "merchant", "event_ts")

# Stored messages that one task parses and sorts at a time.
MESSAGES_PER_TASK = 100_000


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields, ``is_valid`` and ``reason``."""
    return parse_events(messages)


def valid_events(messages: DataFrame) -> DataFrame:
    """Valid messages as typed events (redeliveries and repeats stay)."""
    return (parsed_messages(messages).filter("is_valid")
            .select("msg_id", "publish_ts", *EVENT_FIELDS))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Valid events of a stored message table that came in time (redeliveries and repeats stay).

    Parsing is most of the work, and events are sorted where they were parsed.  So messages
    are first spread evenly over tasks of a bounded size, however the files are cut.
    """
    usual = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, -(-messages.count() // MESSAGES_PER_TASK))
    spread = messages.repartition(parts, F.monotonically_increasing_id())
    return valid_events(spread).filter(~is_late("publish_ts", "event_ts"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that fail validation, with the original bytes and a reason."""
    return (parsed_messages(messages).filter(~F.col("is_valid"))
            .select("msg_id", "publish_ts", "payload", "reason"))


def late_events(events: DataFrame) -> DataFrame:
    """Valid events published more than 300 s after their minute window ended."""
    late = lateness_micros("publish_ts", "event_ts")
    return (events.filter(is_late("publish_ts", "event_ts"))
            .select("msg_id", "event_id", "event_ts", "publish_ts",
                    window_end("event_ts").alias("window_end"),
                    (late.cast("decimal(18,0)") / F.lit(1_000_000))
                    .cast("decimal(18,6)").alias("lateness_seconds")))


def with_window(events: DataFrame) -> DataFrame:
    return (events.withColumn("window_start", window_start("event_ts"))
            .withColumn("window_end", window_end("event_ts")))


def first_accepted(messages: DataFrame) -> DataFrame:
    """The ``first_copies`` of a stored message table's accepted events.

    Events are dealt by id and minute before they are ranked, large tables to more tasks:
    an event has few copies in a minute, and the usual number of tasks would each
    sort more whole events as the table grows.
    """
    events = with_window(accepted_events(messages))
    return first_copies(deal_by_key(events, ["event_id", "window_start"], messages.count()))


def first_copies(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One event per (event_id, minute window): the first in stream order,
    i.e. the smallest (publish_ts, msg_id).

    ``min`` of a ranking struct aggregates partially before the shuffle, so
    an event repeated many times is reduced on the map side.  ``carry`` names
    more columns to keep.
    """
    payload = ["msg_id", "publish_ts", *EVENT_FIELDS, *carry]
    windowed = events if "window_start" in events.columns else with_window(events)
    ranked = (windowed
              .groupBy("event_id", "window_start")
              .agg(F.min(ranking_struct(["publish_ts", "msg_id"], payload)).alias("_r"),
                   F.count(F.lit(1)).alias("copies")))
    return ranked.select("window_start", "copies", *unpack("_r", payload))


def window_copies(events: DataFrame) -> DataFrame:
    """Per (event_id, window): the first message and how many rows it absorbed."""
    firsts = first_copies(events)
    return firsts.select("event_id", "window_start",
                         window_end("event_ts").alias("window_end"),
                         F.col("msg_id").alias("first_msg_id"), "copies")


def stream_bronze_rows(messages: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Final content of the stream bronze table for a message table.

    Valid, not late, one row per (event_id, window), the first in stream
    order.  ``ingest_ts`` defaults to the processing time.
    """
    kept = first_accepted(messages)
    ts = ingest_ts if ingest_ts is not None else F.current_timestamp()
    return kept.select(*BRONZE_FIELDS, ts.alias("ingest_ts"))


def with_event_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_ts"))
