"""The stored warehouse against a rebuild from all rows, repeated runs and runs that fail."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.times import lit_instant
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import gold, silver, warehouse
from ledgerline.plans.maintenance import daily_batch_chain
from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.sources.store import StaleCommit, TableStore
from ledgerline.streaming.events import stream_bronze_rows
from tests.helpers import bag

DATES = ("2025-06-20", "2026-01-02")


@pytest.fixture(scope="module")
def runs(spark, odd_dir):
    folder = odd_dir
    root = work_dir(spark, "warehouse-test")
    read = lambda name: tables.read_table(spark, folder, name)
    reports = []
    for date in DATES:
        changes = warehouse.run_warehouse(spark, root, read, date)
        reports.append(warehouse.run_report(spark, root, date, changes).collect())
    return root, read, reports


def stored(spark, root, table, *but):
    return bag(TableStore(spark, root).read(table).select([c for c in table.schema.fieldNames() if c not in but]).collect())


def test_tables_equal_a_rebuild(spark, runs):
    root, read, _ = runs
    customers, accounts, txns = map(read, ("customer_changes", "account_changes", "txn_changes"))
    for table, name, key, tracked, carried, entity in (
            (warehouse.CUSTOMER_DIM, "customer_changes", "customer_id", silver.CUSTOMER_TRACKED, silver.CUSTOMER_CARRIED, "customer"),
            (warehouse.ACCOUNT_DIM, "account_changes", "account_id", silver.ACCOUNT_TRACKED, silver.ACCOUNT_CARRIED, "account")):
        days = [F.lit(dt.date.fromisoformat(d)) for d in DATES]
        states = [latest_per_key(read(name).where(F.col("ingestion_date") <= day), [key]).withColumn("load_date", day) for day in days]
        history = silver.versions_null_safe(states[0].union(states[1]), key, tracked, carried, entity, table.keys[0])
        assert stored(spark, root, table) == bag(history.select(table.schema.fieldNames()).collect())
    bronze = stream_bronze_rows(read("txn_messages").where(F.col("publish_ts") < lit_instant("2026-01-02T10:00:00Z")))
    source = silver.to_fact(silver.fact_source(txns, accounts, bronze), lit_instant("2026-01-02T10:00:00Z")).drop("silver_load_ts")
    facts = stored(spark, root, warehouse.FACT, "silver_load_ts")
    assert not bag(source.collect()) - facts                  # ids that left the source stay as last upserted
    assert stored(spark, root, warehouse.SUMMARY) == bag(gold.transaction_summary(TableStore(spark, root).read(warehouse.FACT)).collect())
    fact = TableStore(spark, root).read(warehouse.FACT)
    last = lambda table: Counter({r: n for r, n in stored(spark, root, table).items() if dt.date(2026, 1, 2) in r})
    assert last(warehouse.FRAUD) == bag(gold.high_value_accounts(fact, DATES[-1]).collect())
    profile = gold.customer_profile(customers, accounts, fact, TableStore(spark, root).read(warehouse.CUSTOMER_DIM), DATES[-1])
    assert last(warehouse.CUSTOMERS) == bag(profile.select(warehouse.CUSTOMERS.schema.fieldNames()).collect())


def test_reports_add_up(runs):
    _, _, reports = runs
    held = Counter()
    for report in reports:
        total = {r.table_name: r.amount_total for r in report}
        assert total["fact_transactions"] == total["daily_transaction_summary"]
        for r in report:
            held[r.table_name] += r.added
            assert r.stored_rows <= held[r.table_name]        # summaries can lose an emptied group
            assert r.table_name == "daily_transaction_summary" or r.stored_rows == held[r.table_name]


def test_repeated_failed_and_outdated_runs_change_nothing(spark, runs):
    root, read, _ = runs
    store = TableStore(spark, root)
    before = store.current()
    again = warehouse.run_warehouse(spark, root, read, DATES[-1])
    assert {(c.added, c.changed, len(c.days)) for c in again.values()} == {(0, 0, 0)}
    assert store.current().tables == before.tables

    def broken(name):
        if name == "txn_messages":
            raise OSError("made-up failure")
        return read(name).withColumn(read(name).columns[1], F.lit(None))

    with pytest.raises(OSError):
        warehouse.run_warehouse(spark, root, broken, "2026-01-03")
    assert store.current().tables == before.tables and store.read(warehouse.FACT).count() > 0
    with pytest.raises(StaleCommit):
        store.commit(before, {})
    with pytest.raises(ValueError):
        warehouse.run_warehouse(spark, root, read, DATES[0])


def test_a_day_filter_reads_only_that_day(spark, runs):
    fact = TableStore(spark, runs[0]).read(warehouse.FACT)
    day = fact.where("transaction_date is not null").first().transaction_date
    one = fact.where(F.col("transaction_date") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert one.count() and re.search(r"PartitionFilters: \[[^]]*transaction_date", plan)


def test_daily_runs_continue_on_stored_tables(spark, small_dir):
    root = work_dir(spark, "daily-test")
    first, second = (daily_batch_chain(spark, small_dir, f"2025-{day}T10:00:00Z", root).collect() for day in ("06-01", "06-20"))
    written = {r.table_name: r.rows_written for r in first}
    more = {r.table_name: r.rows_written for r in second}
    assert 0 < more["fact_transactions"] < written["fact_transactions"]
    store = TableStore(spark, f"{root}/warehouse")
    landed = spark.read.parquet(f"{root}/landing/txn_changes").select("transaction_id").distinct().count()
    assert store.read(warehouse.LATEST["txn_changes"]).count() == landed
