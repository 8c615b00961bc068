"""Silver: the transaction fact table and the type-2 customer and account
dimensions.

The fact merges two feeds.  Batch transactions (latest row per id) get their
owner through the account's latest row; the stream feed is the stream
bronze table.  Per transaction id the batch row wins over the stream row,
then the newest transaction time.  Dimensions are replayed over the daily
loads (one load per ingestion day, at 10:00 UTC).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.functions.money import to_money
from ledgerline.functions.rows import ranking_struct, unpack
from ledgerline.functions.times import lit_instant
from ledgerline.operators.history import versions_null_safe
from ledgerline.operators.latest import deal_by_key, states_by_load
from ledgerline.plans.bronze import latest_accounts, latest_transactions
from ledgerline.sources import tables
from ledgerline.streaming.events import stream_bronze_rows

DEFAULT_RUN_TS = "2026-01-01T10:00:00Z"

UNIFIED = ("transaction_id", "account_id", "customer_id", "transaction_type", "amount",
           "currency", "channel", "merchant", "status", "transaction_ts", "source_system",
           "source_priority")
FACT = ("transaction_id", "account_id", "customer_id", "transaction_type", "amount",
        "currency", "channel", "merchant", "status", "transaction_ts", "source_system",
        "silver_load_ts")

CUSTOMER_TRACKED = ("first_name", "last_name", "email", "phone", "kyc_status")
CUSTOMER_CARRIED = ("first_name", "last_name", "date_of_birth", "email", "phone", "kyc_status")
ACCOUNT_TRACKED = ("account_type", "status", "customer_id")
ACCOUNT_CARRIED = ("customer_id", "account_type", "currency", "status", "opened_date")


# ---------------------------------------------------------------- fact build
# Each step takes the names of more columns to ``carry`` along with its rows.

def enrich_with_owner(txn_latest: DataFrame, account_latest: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Batch transactions with the owning customer of their account.

    Inner join on ``account_id``: NULL or unknown accounts drop out.  The
    account side has one short row per account and is hashed, so that the transactions
    needn't be sorted; the settlement account's many
    transactions form a skewed partition that adaptive execution splits.
    """
    owners = account_latest.select("account_id", "customer_id").hint("shuffle_hash")
    return (txn_latest.join(owners, "account_id", "inner")
            .select("transaction_id", "account_id", "customer_id", "transaction_type",
                    to_money("amount").alias("amount"), "channel", "status",
                    "transaction_ts", *carry))


def batch_feed(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Enriched batch transactions in the unified twelve-column shape."""
    return enriched.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        "account_id", "customer_id", "transaction_type", "amount",
        F.lit(None).cast("string").alias("currency"), "channel",
        F.lit(None).cast("string").alias("merchant"), "status", "transaction_ts",
        F.lit("BATCH").alias("source_system"), F.lit(1).alias("source_priority"), *carry)


def stream_feed(stream_bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Stream bronze events in the unified shape: event time is the
    transaction time and the status is unknown."""
    return stream_bronze.select(
        "transaction_id", "account_id", "customer_id", "transaction_type",
        to_money("amount").alias("amount"), "currency", "channel", "merchant",
        F.lit(None).cast("string").alias("status"),
        F.col("event_ts").alias("transaction_ts"),
        F.lit("STREAMING").alias("source_system"), F.lit(2).alias("source_priority"), *carry)


def union_feeds(batch: DataFrame, stream: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Bag union of both feeds; nothing is removed."""
    return batch.select(*UNIFIED, *carry).unionByName(stream.select(*UNIFIED, *carry))


def fact_rank(carry: Sequence[str] = ()) -> Column:
    """Ranks the rows of a transaction; the fact table holds the greatest."""
    rest = [c for c in UNIFIED if c not in ("source_priority", "transaction_ts")]
    return ranking_struct([-F.col("source_priority"), "transaction_ts", *rest], [*UNIFIED, *carry])


def prefer_batch(unified: DataFrame, carry: Sequence[str] = (), rows: int = 0) -> DataFrame:
    """One row per transaction id: smallest source priority (batch), then the
    greatest transaction time (NULL lowest), then the greatest row.

    The whole winning row is kept.  Rows are dealt by id before they are ranked:
    nearly every id has a single row, so ranking them where they were joined would only
    sort whole rows once more, in tasks that may hold all of a busy account.  With about how
    many ``rows`` there are, large tables are dealt to more tasks.
    """
    return _greatest(deal_by_key(unified, "transaction_id", rows), carry)


def one_per_transaction(stream: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Streamed rows of which ``prefer_batch`` can keep any: the greatest of each
    transaction id.  Many events may name the same id, or none; they are reduced
    before the shuffle."""
    return _greatest(stream, carry)


def _greatest(rows: DataFrame, carry: Sequence[str]) -> DataFrame:
    ranked = rows.groupBy("transaction_id").agg(F.max(fact_rank(carry)).alias("_r"))
    return ranked.select(*unpack("_r", [*UNIFIED, *carry]))


def fact_source(txns: DataFrame, accounts: DataFrame, stream_bronze: DataFrame, streamed: int = 0) -> DataFrame:
    """Deduplicated unified transactions: the source of the fact upsert.

    ``streamed`` is about how many rows the stream has, if that is known.
    """
    enriched = enrich_with_owner(latest_transactions(txns), latest_accounts(accounts))
    return prefer_batch(union_feeds(batch_feed(enriched), one_per_transaction(stream_feed(stream_bronze))),
                        rows=txns.count() + streamed)


def to_fact(source: DataFrame, run_ts: Column) -> DataFrame:
    return source.select(*[c for c in FACT if c != "silver_load_ts"],
                         run_ts.alias("silver_load_ts"))


# ------------------------------------------------------- queries over folders

def _stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return stream_bronze_rows(tables.messages(spark, folder))


def transaction_owner_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Batch transactions with their account's owner; unknown accounts drop."""
    return enrich_with_owner(latest_transactions(tables.transactions(spark, folder)),
                             latest_accounts(tables.accounts(spark, folder)))


def union_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds in one shape, before deduplication."""
    return union_feeds(batch_feed(transaction_owner_enrich(spark, folder)),
                       stream_feed(_stream_bronze(spark, folder)))


def batch_over_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id, batch over stream, newest time next."""
    return fact_source(tables.transactions(spark, folder), tables.accounts(spark, folder),
                       _stream_bronze(spark, folder), tables.messages(spark, folder).count())


def fact_transactions(spark: SparkSession, folder: str,
                      run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The fact table after upserting every load: one row per transaction id."""
    return to_fact(batch_over_stream_dedup(spark, folder), lit_instant(run_ts))


def fact_transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table as the upsert leaves it (load time 2026-01-01 10:00 UTC)."""
    return fact_transactions(spark, folder)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch transactions the fact build drops: NULL or unknown account."""
    latest = latest_transactions(tables.transactions(spark, folder))
    known = tables.accounts(spark, folder).select("account_id").distinct()
    unknown = latest.join(known, "account_id", "left_anti")
    return unknown.select(
        "transaction_id", "account_id", to_money("amount").alias("amount"),
        "transaction_ts",
        F.when(F.col("account_id").isNull(), "NULL_ACCOUNT")
        .otherwise("UNKNOWN_ACCOUNT").alias("reason"))


def stream_batch_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids reported by both feeds, and which feed the fact keeps."""
    latest = latest_transactions(tables.transactions(spark, folder))
    known = tables.accounts(spark, folder).select("account_id").distinct() \
        .withColumn("_known", F.lit(True))
    batch = (latest.join(known, "account_id", "left")
             .select(F.col("transaction_id").cast("string").alias("transaction_id"),
                     F.col("transaction_ts").alias("batch_ts"),
                     F.col("_known").isNotNull().alias("_survives")))
    stream = (_stream_bronze(spark, folder).groupBy("transaction_id")
              .agg(F.max("event_ts").alias("stream_ts"), F.count(F.lit(1)).alias("stream_rows")))
    both = batch.join(stream, "transaction_id", "inner")
    return both.select("transaction_id", "batch_ts", "stream_ts", "stream_rows",
                       F.when(F.col("_survives"), "BATCH").otherwise("STREAMING")
                       .alias("winner"))


# ---------------------------------------------------------------- dimensions

def customer_states(customers: DataFrame) -> DataFrame:
    return states_by_load(deal_by_key(customers, "customer_id", customers.count()), ["customer_id"])


def account_states(accounts: DataFrame) -> DataFrame:
    return states_by_load(deal_by_key(accounts, "account_id", accounts.count()), ["account_id"])


def customer_history(customers: DataFrame) -> DataFrame:
    """Type-2 customer dimension replayed over every daily load."""
    return versions_null_safe(customer_states(customers), "customer_id", CUSTOMER_TRACKED,
                              CUSTOMER_CARRIED, "customer", "customer_sk")


def account_history(accounts: DataFrame) -> DataFrame:
    """Type-2 account dimension replayed over every daily load."""
    return versions_null_safe(account_states(accounts), "account_id", ACCOUNT_TRACKED,
                              ACCOUNT_CARRIED, "account", "account_sk")


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions: names, email, phone and KYC status are tracked."""
    return customer_history(tables.customers(spark, folder))


def dim_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions: type, status and owner are tracked."""
    return account_history(tables.accounts(spark, folder))


def dimension_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate key of every customer version."""
    return dim_customer_history(spark, folder).select(
        "customer_id", "effective_start_ts", "customer_sk")
