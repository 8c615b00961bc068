"""Declared schemas and storage layouts of the pipeline's tables.

Source change tables keep money as ``decimal(15,2)``; landing and bronze keep
it as exact text; silver and gold use ``decimal(38,9)``, which holds every
source value.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
SOURCE_MONEY = T.DecimalType(15, 2)


_SIMPLE = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
           "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
           "binary": T.BinaryType(), "double": T.DoubleType()}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """A flat, all-nullable schema from ``"name type, name type"`` (the
    types used by the pipeline's tables); needs no running Spark."""
    fields = []
    for part in re.split(r",(?![^()]*\))", spec):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(kind.strip())))
    return T.StructType(fields)


CUSTOMER_CHANGES = _schema(
    "customer_id bigint, first_name string, last_name string, date_of_birth date, "
    "email string, phone string, kyc_status string, created_at timestamp, "
    "updated_at timestamp, ingestion_date date")

ACCOUNT_CHANGES = _schema(
    "account_id bigint, customer_id bigint, account_type string, balance decimal(15,2), "
    "currency string, status string, opened_date date, created_at timestamp, "
    "updated_at timestamp, ingestion_date date")

TXN_CHANGES = _schema(
    "transaction_id bigint, account_id bigint, transaction_type string, "
    "amount decimal(15,2), transaction_ts timestamp, channel string, status string, "
    "created_at timestamp, updated_at timestamp, ingestion_date date")

TXN_MESSAGES = _schema("msg_id bigint, publish_ts timestamp, payload binary")

# Declared schema of every change table a bronze load may read.
SOURCE_SCHEMAS = {
    "customer_changes": CUSTOMER_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "txn_changes": TXN_CHANGES,
}

# Money column of each change table, stored as exact text from landing on.
MONEY_COLUMNS = {
    "customer_changes": None,
    "account_changes": "balance",
    "txn_changes": "amount",
}

STREAM_BRONZE = _schema(
    "event_id string, transaction_id string, account_id bigint, customer_id bigint, "
    "amount decimal(38,9), currency string, transaction_type string, channel string, "
    "merchant string, event_ts timestamp, ingest_ts timestamp")

DIM_CUSTOMER = _schema(
    "customer_sk string, customer_id bigint, first_name string, last_name string, "
    "date_of_birth date, email string, phone string, kyc_status string, "
    "effective_start_ts timestamp, effective_end_ts timestamp, is_current boolean")

DIM_ACCOUNT = _schema(
    "account_sk string, account_id bigint, customer_id bigint, account_type string, "
    "currency string, status string, opened_date date, effective_start_ts timestamp, "
    "effective_end_ts timestamp, is_current boolean")

FACT_TRANSACTIONS = _schema(
    "transaction_id string, account_id bigint, customer_id bigint, "
    "transaction_type string, amount decimal(38,9), currency string, channel string, "
    "merchant string, status string, transaction_ts timestamp, source_system string, "
    "silver_load_ts timestamp")

CUSTOMER_360 = _schema(
    "customer_sk string, customer_id bigint, full_name string, kyc_status string, "
    "total_accounts bigint, total_balance decimal(38,9), last_transaction_ts timestamp, "
    "snapshot_date date")

DAILY_ACCOUNT_BALANCE = _schema(
    "account_sk string, account_id bigint, customer_id bigint, balance decimal(38,9), "
    "balance_date date")

DAILY_TRANSACTION_SUMMARY = _schema(
    "transaction_date date, channel string, total_transactions bigint, "
    "total_amount decimal(38,9)")

FRAUD_INDICATORS = _schema(
    "account_id bigint, suspicious_txn_count bigint, suspicious_amount decimal(38,9), "
    "flag_reason string, snapshot_date date")

AUDIT_LOG = _schema(
    "run_id string, source_table string, target_table string, status string, "
    "records_read bigint, records_written bigint, start_ts timestamp, end_ts timestamp, "
    "error_message string, created_at timestamp")

QUALITY_RESULT = _schema(
    "source_table string, column_name string, rule_type string, severity string, "
    "rows_checked bigint, violations bigint")


@dataclass(frozen=True)
class Layout:
    """How a table is stored: one folder per value of ``partition``, rows
    sorted by ``cluster`` inside each file so Parquet statistics can skip data."""

    partition: str
    cluster: tuple[str, ...] = ()


LAYOUTS = {
    "bronze_customers": Layout("load_date", ("customer_id",)),
    "bronze_accounts": Layout("load_date", ("account_id",)),
    "bronze_transactions": Layout("load_date", ("transaction_id",)),
    "bronze_streaming_transactions": Layout("event_date", ("account_id", "channel")),
    "dim_customer": Layout("start_date", ("customer_id",)),
    "dim_account": Layout("start_date", ("account_id",)),
    "fact_transactions": Layout("transaction_date", ("account_id", "customer_id")),
    "customer_360": Layout("snapshot_date", ("customer_id",)),
    "daily_account_balance": Layout("balance_date", ("account_id",)),
    "daily_transaction_summary": Layout("transaction_date", ("channel",)),
    "fraud_indicators": Layout("snapshot_date"),
}
