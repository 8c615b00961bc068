"""Where every landed transaction row and every bus message ended up.

Each row gets an identity, its file and its place in that file, and carries it through the steps
that build the fact table.  So copies of a row are told apart, and a row's outcome is the furthest
step that it was seen at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.events import is_late
from ledgerline.functions.money import to_money
from ledgerline.functions.times import utc_date
from ledgerline.plans import silver
from ledgerline.plans.bronze import latest_accounts, latest_transactions
from ledgerline.sources import tables
from ledgerline.streaming.events import first_copies, parsed_messages


def with_identity(table: DataFrame) -> DataFrame:
    """A table read from Parquet files with each row's identity as ``_row``; a task that runs again gives the same."""
    return table.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_row"))


def row_outcomes(txns: DataFrame, accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per transaction row and message: ``feed``, ``input_date``, ``amount`` and ``outcome``.

    ``txns`` and ``messages`` need a unique ``_row``.  Outcomes of a transaction row:

    * SUPERSEDED: another row or copy is the latest of its transaction;
    * ORPHANED: it is the latest, but its account is NULL or unknown;
    * STORED: it is in the fact table.

    And of a message:

    * REJECTED: it is no valid event;
    * LATE: it came too late for its window, or has no publish time that could prove otherwise;
    * REPEATED: another copy of the event came first;
    * OUTRANKED: the fact table has another row for its transaction;
    * STORED: it is in the fact table.  Of events that look the same there, the one published first counts.
    """
    parsed = parsed_messages(messages)
    on_time = F.coalesce(~is_late("publish_ts", "event_ts"), F.lit(False))
    latest = latest_transactions(txns)
    events = first_copies(parsed.where(F.col("is_valid") & on_time), ["_row"])

    # The fact build, with the rows' identities.  Rows that are equal in it are first reduced to one.
    origin = F.struct("publish_ts", "msg_id", "_row").alias("_origin")
    batch = latest.withColumn("_origin", F.struct(F.lit(None).cast("timestamp").alias("publish_ts"),
                                                  F.lit(None).cast(messages.schema["msg_id"].dataType).alias("msg_id"), "_row"))
    unified = silver.union_feeds(
        silver.batch_feed(silver.enrich_with_owner(batch, latest_accounts(accounts), ["_origin"]), ["_origin"]),
        silver.stream_feed(events.select("*", origin), ["_origin"]), ["_origin"])
    distinct = unified.groupBy(*silver.UNIFIED).agg(F.min("_origin").alias("_origin"))
    facts = silver.prefer_batch(distinct, ["_origin"]).select("_origin._row")

    def seen(rows: DataFrame, step: int, outcome) -> DataFrame:
        return rows.select("_row", F.struct(F.lit(step).alias("step"), outcome.alias("outcome")).alias("_seen"))

    money = to_money("amount").alias("amount")
    first = F.when(~F.col("is_valid"), "REJECTED").when(on_time, "REPEATED").otherwise("LATE")
    landed = txns.select("_row", F.struct(F.lit("BATCH").alias("feed"), F.col("ingestion_date").alias("input_date"), money).alias("_input"),
                         F.struct(F.lit(0).alias("step"), F.lit("SUPERSEDED").alias("outcome")).alias("_seen"))
    published = parsed.select("_row", F.struct(F.lit("STREAMING").alias("feed"), utc_date("publish_ts").alias("input_date"), money).alias("_input"),
                              F.struct(F.lit(0).alias("step"), first.alias("outcome")).alias("_seen"))
    steps = (landed.unionByName(published)
             .unionByName(seen(latest, 1, F.lit("ORPHANED")), allowMissingColumns=True)
             .unionByName(seen(events, 1, F.lit("OUTRANKED")), allowMissingColumns=True)
             .unionByName(seen(facts, 2, F.lit("STORED")), allowMissingColumns=True))
    return (steps.groupBy("_row").agg(F.max("_input").alias("_input"), F.max("_seen").alias("_seen"))
            .select("_input.*", "_seen.outcome"))


def transaction_flow_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact amounts by feed, day of input and outcome, so that each landed row is accounted for."""
    outcomes = row_outcomes(with_identity(tables.transactions(spark, folder)), tables.accounts(spark, folder),
                            with_identity(tables.messages(spark, folder)))
    return (outcomes.groupBy("feed", "input_date", "outcome")
            .agg(F.count("*").alias("input_rows"), F.sum("amount").cast("decimal(38,9)").alias("amount")))
