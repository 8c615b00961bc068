"""Reports on how customers, accounts and transactions change across loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.money import to_money
from ledgerline.functions.rows import differs_null_safe
from ledgerline.functions.times import lit_date, load_time
from ledgerline.operators.asof import asof_join
from ledgerline.operators.history import next_load_days, versions_by_fold
from ledgerline.operators.latest import earliest_per_key, latest_per_key
from ledgerline.operators.merge import match_split
from ledgerline.plans import silver
from ledgerline.plans.bronze import latest_accounts, latest_customers
from ledgerline.sources import tables

MICROS_PER_DAY = 86_400_000_000


def tracked_changes(states: DataFrame, key: str, tracked) -> DataFrame:
    """Per key and load with rows for it: did a tracked attribute change since
    the key's previous load (NULL-safe)?  NULL at the key's first load."""
    w = Window.partitionBy(key).orderBy("load_date")
    first = F.lag(F.lit(True)).over(w).isNull()
    diff = differs_null_safe([F.col(c) for c in tracked], [F.lag(c).over(w) for c in tracked])
    return states.select(key, "load_date", F.when(~first, diff).alias("changed"))


def customer_tracked_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each customer's tracked attributes changed at each of its loads."""
    states = silver.customer_states(tables.customers(spark, folder))
    return tracked_changes(states, "customer_id", silver.CUSTOMER_TRACKED)


def merge_match_split(spark: SparkSession, folder: str,
                      load_date: dt.date | str = "2025-06-02") -> DataFrame:
    """Split one load's account source rows into matched (and changed) and new.

    The target's current versions carry the state of each key as of the
    previous loads, so they are the latest rows landed before ``load_date``.
    """
    accounts = tables.accounts(spark, folder)
    day = lit_date(load_date)
    source = latest_per_key(accounts.filter(F.col("ingestion_date") <= day), ["account_id"])
    current = latest_per_key(accounts.filter(F.col("ingestion_date") < day), ["account_id"])
    return match_split(source, current, "account_id", silver.ACCOUNT_TRACKED)


def kyc_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How KYC status moved between consecutive customer versions."""
    dim = silver.dim_customer_history(spark, folder)
    w = Window.partitionBy("customer_id").orderBy("effective_start_ts")
    pairs = dim.select("customer_id", F.lag("kyc_status").over(w).alias("from_status"),
                       F.col("kyc_status").alias("to_status"),
                       F.lag(F.lit(True)).over(w).alias("_has_prev"))
    moves = pairs.filter(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (moves.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("customer_id").alias("customers")))


def txn_status_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch transactions whose status changed after first landing."""
    txns = tables.transactions(spark, folder)
    cols = txns.columns
    first = earliest_per_key(txns, ["transaction_id"]).select(
        "transaction_id", F.col("status").alias("first_status"),
        F.col("updated_at").alias("_first_at"))
    final = latest_per_key(txns, ["transaction_id"]).select(
        "transaction_id", F.col("status").alias("final_status"),
        F.col("updated_at").alias("_final_at"))
    versions = (txns.groupBy("transaction_id")
                .agg(F.count_distinct(F.struct(*cols)).alias("versions")))
    both = first.join(final, "transaction_id").join(versions, "transaction_id")
    gap = F.unix_micros("_final_at") - F.unix_micros("_first_at")
    return (both.filter(~F.col("first_status").eqNullSafe(F.col("final_status")))
            .select("transaction_id", "first_status", "final_status", "versions",
                    F.floor(gap / MICROS_PER_DAY).cast("bigint").alias("days_to_revision")))


def current_accounts_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with its accounts; customers without one keep a NULL row."""
    cust = latest_customers(tables.customers(spark, folder)).select("customer_id")
    acc = (latest_accounts(tables.accounts(spark, folder))
           .filter(F.col("customer_id").isNotNull())
           .select("customer_id", "account_id", to_money("balance").alias("balance")))
    return cust.join(acc, "customer_id", "left")


def dim_account_close_only(spark: SparkSession, folder: str) -> DataFrame:
    """Account history under the literal merge: a changed key is closed in one
    load (plain ``!=``, so NULLs never differ) and reinserted at the next."""
    accounts = tables.accounts(spark, folder)
    states = silver.account_states(accounts)
    loads = next_load_days(accounts.select(F.col("ingestion_date").alias("load_date")).distinct())
    out = versions_by_fold(states, "account_id", silver.ACCOUNT_TRACKED,
                           silver.ACCOUNT_CARRIED, changed="plain",
                           reinsert="next_load", next_load=loads)
    return out.select("account_id", "customer_id", "account_type", "status",
                      "effective_start_ts", "effective_end_ts", "is_current")


def dim_customer_not_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history where changes to or from NULL are not changes."""
    states = silver.customer_states(tables.customers(spark, folder))
    out = versions_by_fold(states, "customer_id", silver.CUSTOMER_TRACKED,
                           silver.CUSTOMER_TRACKED, changed="plain", reinsert="same_load")
    return out.select("customer_id", *silver.CUSTOMER_TRACKED, "effective_start_ts",
                      "effective_end_ts", "is_current")


def fact_account_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact transaction with the account version in effect at its time."""
    fact = silver.fact_transactions(spark, folder).select(
        "transaction_id", "account_id", "transaction_ts")
    accounts = tables.accounts(spark, folder)
    dim = silver.account_history(accounts).select(
        "account_id", "effective_start_ts", "effective_end_ts",
        F.col("status").alias("status_then"), F.col("customer_id").alias("owner_then"))
    return asof_join(fact, dim, "account_id", "transaction_ts", "effective_start_ts",
                     "effective_end_ts", ["status_then", "owner_then"],
                     horizon=_last_version_start(accounts))


def fact_customer_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact transaction with the customer version in effect at its time."""
    fact = silver.fact_transactions(spark, folder).select(
        "transaction_id", "customer_id", "transaction_ts")
    customers = tables.customers(spark, folder)
    dim = silver.customer_history(customers).select(
        "customer_id", "effective_start_ts", "effective_end_ts",
        F.col("kyc_status").alias("kyc_status_then"))
    return asof_join(fact, dim, "customer_id", "transaction_ts", "effective_start_ts",
                     "effective_end_ts", ["kyc_status_then"],
                     horizon=_last_version_start(customers))


def _last_version_start(changes: DataFrame) -> F.Column:
    """No dimension version starts after the last landing day's 10:00 load
    (one aggregate over a single column)."""
    return load_time(F.lit(changes.agg(F.max("ingestion_date")).first()[0]))
