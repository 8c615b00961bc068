"""Bronze: latest landed row per key, and the landing-to-bronze load.

Bronze tables are append-only: every load appends the latest row per key
of the landing data with a load stamp.  Every consumer reads bronze through
``latest_per_key``, so repeated loads never change what downstream sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.money import text_to_money
from ledgerline.operators.latest import deal_by_key, latest_per_key
from ledgerline.sources import tables


def latest_customers(customers: DataFrame) -> DataFrame:
    return latest_per_key(deal_by_key(customers, "customer_id", customers.count()), ["customer_id"])


def latest_accounts(accounts: DataFrame) -> DataFrame:
    return latest_per_key(deal_by_key(accounts, "account_id", accounts.count()), ["account_id"])


def latest_transactions(txns: DataFrame) -> DataFrame:
    return latest_per_key(deal_by_key(txns, "transaction_id", txns.count()), ["transaction_id"])


def customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed row per customer, as every consumer reads it."""
    return latest_customers(tables.customers(spark, folder))


def account_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed row per account, with its current balance."""
    return latest_accounts(tables.accounts(spark, folder))


def txn_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed row per batch transaction: later status changes win."""
    return latest_transactions(tables.transactions(spark, folder))


def money_text_to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transaction amounts (exact text) restored as decimals.

    Malformed text fails the query instead of becoming NULL.
    """
    latest = txn_latest(spark, folder)
    as_text = latest.select("transaction_id", F.col("amount").cast("string").alias("amount"))
    return as_text.select("transaction_id", text_to_money("amount").alias("amount"))
