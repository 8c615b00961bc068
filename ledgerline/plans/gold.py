"""Gold: dated marts over the fact table, the dimensions and bronze balances.

Every mart summarises the whole history on each run.  Stored marts are
partitioned by their date; rerunning a date replaces only that date's
folder (dynamic partition overwrite), so nothing doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.money import to_money
from ledgerline.functions.times import lit_date, utc_date
from ledgerline.plans import silver
from ledgerline.plans.bronze import latest_accounts, latest_customers
from ledgerline.sources import tables

DEFAULT_RUN_DATE = "2026-01-01"
HIGH_VALUE_THRESHOLD = 100000


def transaction_summary(fact: DataFrame) -> DataFrame:
    """Count and exact total per UTC day and channel as stored (case,
    spaces and NULL are groups of their own); no status or sign applied."""
    return (fact.groupBy(utc_date("transaction_ts").alias("transaction_date"), "channel")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("amount").alias("total_amount")))


def high_value_accounts(fact: DataFrame, run_date, threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per account, count and total of transactions strictly above the
    threshold, labelled ``HIGH_VALUE_TXNS``.  NULL amounts never qualify."""
    return (fact.filter(F.col("amount") > F.lit(threshold))
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("suspicious_txn_count"),
                 F.sum("amount").alias("suspicious_amount"))
            .select("account_id", "suspicious_txn_count", "suspicious_amount",
                    F.lit("HIGH_VALUE_TXNS").alias("flag_reason"),
                    lit_date(run_date).alias("snapshot_date")))


def account_balances(accounts: DataFrame, account_dim: DataFrame, run_date) -> DataFrame:
    """Balance of every account from its latest landed row (not derived from
    transactions), with the current dimension version's key."""
    current = account_dim.filter("is_current").select("account_id", "account_sk")
    latest = latest_accounts(accounts)
    return (latest.join(current, "account_id", "left")
            .select("account_sk", "account_id", "customer_id",
                    to_money("balance").alias("balance"),
                    lit_date(run_date).alias("balance_date")))


def customer_profile(customers: DataFrame, accounts: DataFrame, fact: DataFrame,
                     customer_dim: DataFrame, run_date, fan_out: bool = False) -> DataFrame:
    """One row per customer: name, KYC status, accounts, balance, last activity.

    Accounts and facts are aggregated per customer before the joins, so each
    join is one row to one row and nothing multiplies.  With ``fan_out`` the
    balance is instead multiplied by the customer's fact rows (at least one),
    which is what summing after joining transactions yields.
    """
    cust = latest_customers(customers)
    acc = (latest_accounts(accounts).filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct("account_id").alias("total_accounts"),
                F.sum(to_money("balance")).alias("total_balance")))
    act = (fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.max("transaction_ts").alias("last_transaction_ts"),
                F.count(F.lit(1)).alias("_fact_rows")))
    current = customer_dim.filter("is_current").select("customer_id", "customer_sk")
    out = (cust.join(acc, "customer_id", "left").join(act, "customer_id", "left")
           .join(current, "customer_id", "left"))
    balance = F.col("total_balance")
    if fan_out:
        balance = (balance * F.greatest(F.coalesce(F.col("_fact_rows"), F.lit(0)), F.lit(1))
                   ).cast("decimal(38,9)")
    return out.select(
        "customer_sk", "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "kyc_status",
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("bigint").alias("total_accounts"),
        balance.alias("total_balance"), "last_transaction_ts",
        lit_date(run_date).alias("snapshot_date"))


# ------------------------------------------------------- queries over folders

def daily_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and amount per day and channel over the whole fact table."""
    return transaction_summary(silver.fact_transactions(spark, folder))


def fraud_indicators_snapshot(spark: SparkSession, folder: str,
                              run_date: dt.date | str = DEFAULT_RUN_DATE,
                              threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """High-value transaction counts and totals per account, dated."""
    return high_value_accounts(silver.fact_transactions(spark, folder), run_date, threshold)


def daily_account_balance_snapshot(spark: SparkSession, folder: str,
                                   run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Dated balance of every account, from its latest landed row."""
    accounts = tables.accounts(spark, folder)
    return account_balances(accounts, silver.account_history(accounts), run_date)


def customer_360_snapshot(spark: SparkSession, folder: str,
                          run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Dated customer mart: name, KYC, accounts, balance, last transaction."""
    customers = tables.customers(spark, folder)
    return customer_profile(customers, tables.accounts(spark, folder),
                            silver.fact_transactions(spark, folder),
                            silver.customer_history(customers), run_date)


def customer_360_fan_out(spark: SparkSession, folder: str,
                         run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The customer mart with balances summed after joining transactions."""
    customers = tables.customers(spark, folder)
    return customer_profile(customers, tables.accounts(spark, folder),
                            silver.fact_transactions(spark, folder),
                            silver.customer_history(customers), run_date,
                            fan_out=True).drop("customer_sk")


# log2 of the HLL sketch's register count: a standard error of about 0.4% on
# large groups; small groups are kept as exact coupon lists.
HLL_LG_K = 16


def approx_distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct transacting accounts per day and channel.

    DataSketches HLL sketches are built per partition and merged, so account
    ids are never shuffled; a group with few accounts stays in the sketch's
    exact list mode, so small counts are not rounded off by register
    collisions.  The sketches are mergeable (``hll_union_agg``) for rollups.
    """
    fact = silver.fact_transactions(spark, folder)
    return (fact.groupBy(utc_date("transaction_ts").alias("transaction_date"), "channel")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.hll_sketch_agg("account_id", HLL_LG_K).alias("_sketch"))
            .select("transaction_date", "channel", "transactions",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("approx_accounts")))


def approx_amount_quantiles_by_channel(spark: SparkSession, folder: str,
                                       threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Approximate median and 99th percentile amount per channel.

    Greenwald-Khanna summaries (``percentile_approx``) with accuracy 10,000,
    i.e. a rank error of at most 0.01% of the group; each value returned is
    an amount present in the group.
    """
    fact = silver.fact_transactions(spark, folder).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], 10000)
    return (fact.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"),
                 F.count_if(F.col("amount") > F.lit(threshold)).alias("above_threshold"))
            .select("channel", "rows",
                    F.col("_q")[0].cast("decimal(38,9)").alias("p50"),
                    F.col("_q")[1].cast("decimal(38,9)").alias("p99"),
                    "above_threshold"))
