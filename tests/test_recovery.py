"""Cases that once lost or invented rows: repeated extracts, odd payloads, far dates, ties."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.events import window_end, window_start
from ledgerline.functions.times import utc_date
from ledgerline.sources import tables
from ledgerline.streaming import events as rules
from tests.test_events import BASE, PUB


def test_payloads_hold_exactly_one_object(spark):
    # Made-up bus messages around one valid event.
    text = json.dumps(BASE)
    cases = {text + "\n": True, "\t" + text + " \r\n": True, text + text: False, text + "," + text: False,
             text + " junk}": False, text + "],{}": False, text + "]": False, "[" + text + "]": False,
             json.dumps({**BASE, "amount": True}): False, json.dumps({**BASE, "amount": 7}): True}
    df = spark.createDataFrame([(i, PUB, t.encode()) for i, t in enumerate(cases)], "msg_id bigint, publish_ts timestamp, payload binary")
    got = {r.msg_id: r.is_valid for r in rules.parsed_messages(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_days_and_minutes_of_far_dates(spark):
    row = spark.sql("SELECT TIMESTAMP'2999-12-31 23:59:59.999999 UTC' AS t, TIMESTAMP'1969-12-31 23:59:59.5 UTC' AS u").select(
        utc_date("t"), utc_date("u"), F.unix_micros(window_start("t")) % 60_000_000, F.unix_micros(window_end("t")) - F.unix_micros("t")).first()
    assert tuple(row) == (dt.date(2999, 12, 31), dt.date(1969, 12, 31), 0, 1)


def test_events_before_the_first_load_count_from_it(spark, tmp_path):
    from ledgerline.plans.history import customer_360_history, fact_upsert_replay

    day = dt.date(2025, 3, 1)
    when = dt.datetime(2025, 2, 28, tzinfo=dt.timezone.utc)
    write = lambda name, row, schema: spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("customer_changes", (7, "A", "B", None, "a@b", "1", "VERIFIED", when, when, day),
          "customer_id long, first_name string, last_name string, date_of_birth date, email string, phone string, kyc_status string, created_at timestamp, updated_at timestamp, ingestion_date date")
    write("account_changes", (5, 7, "SAVINGS", Decimal(1), "INR", "ACTIVE", day, when, when, day),
          "account_id long, customer_id long, account_type string, balance decimal(15,2), currency string, status string, opened_date date, created_at timestamp, updated_at timestamp, ingestion_date date")
    write("txn_changes", (1, 5, "DEBIT", Decimal(2), when, "ATM", "SUCCESS", when, when, day),
          "transaction_id long, account_id long, transaction_type string, amount decimal(15,2), transaction_ts timestamp, channel string, status string, created_at timestamp, updated_at timestamp, ingestion_date date")
    write("txn_messages", (1, PUB, json.dumps(BASE).encode()), "msg_id long, publish_ts timestamp, payload binary")      # in January
    assert {r.transaction_id for r in fact_upsert_replay(spark, str(tmp_path)).collect()} == {"1", "txn_1"}
    assert customer_360_history(spark, str(tmp_path)).count() == 1
