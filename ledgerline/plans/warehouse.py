"""The warehouse kept between runs: each run adds what changed since the one before.

A run reads only change rows that landed, and messages that were published, since the last
run.  It keeps the latest row of each key and every accepted event, merges the dimensions, puts
into the fact table only transactions that such a change can concern, and writes the marts from
the stored tables.  All tables become current in one commit, so a run that fails leaves the last one's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.events import window_start
from ledgerline.functions.times import instant, lit_date, lit_instant, utc_date
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.merge import version_changes
from ledgerline.plans import gold, silver
from ledgerline.schemas import (CUSTOMER_360, DAILY_ACCOUNT_BALANCE, DAILY_TRANSACTION_SUMMARY, DIM_ACCOUNT,
                                DIM_CUSTOMER, FACT_TRANSACTIONS, FRAUD_INDICATORS, LAYOUTS, SOURCE_SCHEMAS,
                                STREAM_BRONZE, Layout)
from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.sources.store import Change, Commit, StoredTable, TableStore, join_null_safe
from ledgerline.streaming.events import BRONZE_FIELDS, first_accepted

RUN_DATES = ("2025-07-01", "2025-10-01", "2026-01-02")


def _month(ts: str) -> Callable[[], Column]:
    return lambda: F.trunc(utc_date(ts), "month")


def _latest(source: str, key: str) -> StoredTable:
    """The latest row of each key; without days, as rows of all ages change."""
    return StoredTable(f"latest_{source}", SOURCE_SCHEMAS[source], (key,), Layout("part", (key,)), lambda: F.lit("all"), day_type=T.StringType())


LATEST = {name: _latest(name, key) for name, key in (("customer_changes", "customer_id"), ("account_changes", "account_id"))}
#: Transactions and events lie under the month they happened, so that a run rewrites few folders.
LATEST["txn_changes"] = StoredTable("latest_txn_changes", SOURCE_SCHEMAS["txn_changes"], ("transaction_id",),
                                    Layout("transaction_month", ("account_id",)), _month("transaction_ts"))
EVENTS = StoredTable("accepted_events", STREAM_BRONZE, ("event_id", "event_ts"), Layout("event_month", ("account_id", "channel")), _month("event_ts"), ("ingest_ts",))
CUSTOMER_DIM = StoredTable("dim_customer", DIM_CUSTOMER, ("customer_sk",), LAYOUTS["dim_customer"], lambda: utc_date("effective_start_ts"))
ACCOUNT_DIM = StoredTable("dim_account", DIM_ACCOUNT, ("account_sk",), LAYOUTS["dim_account"], lambda: utc_date("effective_start_ts"))
FACT = StoredTable("fact_transactions", FACT_TRANSACTIONS, ("transaction_id",), LAYOUTS["fact_transactions"], lambda: utc_date("transaction_ts"), ("silver_load_ts",))
#: Marts keep their date as a column, so their folders name it otherwise.  Summaries are few rows a day and share a folder for each month.
CUSTOMERS = StoredTable("customer_360", CUSTOMER_360, ("snapshot_date", "customer_id"), Layout("run_day", ("customer_id",)), lambda: F.col("snapshot_date"))
BALANCES = StoredTable("daily_account_balance", DAILY_ACCOUNT_BALANCE, ("balance_date", "account_id"), Layout("run_day", ("account_id",)), lambda: F.col("balance_date"))
FRAUD = StoredTable("fraud_indicators", FRAUD_INDICATORS, ("snapshot_date", "account_id"), Layout("run_day", ("account_id",)), lambda: F.col("snapshot_date"))
SUMMARY = StoredTable("daily_transaction_summary", DAILY_TRANSACTION_SUMMARY, ("transaction_date", "channel"),
                      Layout("transaction_month", ("transaction_date", "channel")), lambda: F.trunc("transaction_date", "month"))

#: Money column of each table that a run reports on.
REPORTED = {CUSTOMER_DIM: None, ACCOUNT_DIM: None, FACT: "amount", CUSTOMERS: "total_balance",
            BALANCES: "balance", SUMMARY: "total_amount", FRAUD: "suspicious_amount"}

SourceReader = Callable[[str], DataFrame]


class _Run:
    """One run's view of the store: what is written so far, over the commit that it started from."""

    def __init__(self, store: TableStore):
        self.store, self.base, self.changes, self._open = store, store.current(), {}, {}

    def read(self, table: StoredTable) -> DataFrame:
        if table.name not in self._open:
            self._open[table.name] = self.store.read(table, self.now())
        return self._open[table.name]

    def now(self) -> Commit:
        """The state that this run would commit by now."""
        merged = {**self.base.tables}
        for name, change in self.changes.items():
            merged[name] = {d: f for d, f in {**merged.get(name, {}), **change.days}.items() if f}
        return Commit(self.base.number, merged, self.base.notes)

    def keep(self, table: StoredTable, change: Change) -> Change:
        self.changes[table.name] = change
        self._open.pop(table.name, None)
        return change

    def commit(self, notes: dict[str, str]) -> Commit:
        return self.store.commit(self.base, {n: c.days for n, c in self.changes.items()}, notes)


def _merge_dimension(run: _Run, table: StoredTable, key: str, changed: DataFrame, tracked, carried, entity: str, run_ts) -> None:
    """Close and open versions for the keys whose latest source row may have changed."""
    current = run.read(table).where("is_current").select(*table.schema.fieldNames())
    run.keep(table, run.store.upsert(table, version_changes(current, changed, key, tracked, carried, run_ts, table.keys[0], entity), run.base))


def _summary_folder(fact_folder: str) -> str:
    """The folder with the summary of the facts in one of theirs."""
    day = fact_folder.split("=")[1]
    return f"{SUMMARY.layout.partition}={day[:7] + '-01' if day[:4].isdigit() else day}"


def run_warehouse(spark: SparkSession, root: str, read_source: SourceReader, run_date: dt.date | str) -> dict[str, Change]:
    """Bring the warehouse under ``root`` up to ``run_date``, 10:00 UTC, and return what changed by table.

    Change rows with an ``ingestion_date`` up to the run's date count, and messages published before its
    time.  The day of the last run is read again, which changes nothing if no more rows have landed;
    so a run may be repeated.  A run before the last one's date is refused.  In the fact table,
    ``silver_load_ts`` is the last run that changed the row.
    """
    day = instant(f"{run_date}T10:00:00Z").date()
    run_ts = lit_instant(f"{day}T10:00:00Z")
    run = _Run(TableStore(spark, root))
    since = run.base.notes.get("run_date")
    if since and str(day) < since:
        raise ValueError(f"the warehouse has already been brought up to {since}")

    touched, scratch = {}, work_dir(spark, "warehouse-run")
    for name, table in LATEST.items():
        landed = read_source(name).where(F.col("ingestion_date") <= lit_date(str(day)))
        landed = landed.select(*table.schema.fieldNames())
        if since:
            landed = landed.where(F.col("ingestion_date") >= lit_date(since))
            known = join_null_safe(run.read(table).select(*landed.columns), landed.select(*table.keys).distinct(), table.keys, "left_semi")
            landed = known.select(*landed.columns).unionByName(landed)
        latest_per_key(landed, table.keys).write.parquet(f"{scratch}/{name}")
        touched[name] = spark.read.schema(table.schema).parquet(f"{scratch}/{name}")
    owners = run.read(LATEST["account_changes"]).select("account_id", F.col("customer_id").alias("_owner"), F.lit(True).alias("_known"))
    moved = (touched["account_changes"].join(owners, "account_id", "left")
             .where(F.col("_known").isNull() | ~F.col("customer_id").eqNullSafe(F.col("_owner"))).select("account_id"))
    moved.write.parquet(f"{scratch}/moved")                                 # before the stored owners change
    _merge_dimension(run, CUSTOMER_DIM, "customer_id", touched["customer_changes"], silver.CUSTOMER_TRACKED, silver.CUSTOMER_CARRIED, "customer", run_ts)
    _merge_dimension(run, ACCOUNT_DIM, "account_id", touched["account_changes"], silver.ACCOUNT_TRACKED, silver.ACCOUNT_CARRIED, "account", run_ts)
    for name, table in LATEST.items():
        run.keep(table, run.store.upsert(table, touched[name], run.base))

    # Events: the first copy of each, unless an earlier run has one.
    messages = read_source("txn_messages").where(F.col("publish_ts") < run_ts)
    if since:
        messages = messages.where(F.col("publish_ts") >= lit_instant(f"{since}T10:00:00Z"))
    events = first_accepted(messages)
    stored = run.read(EVENTS).select("event_id", window_start("event_ts").alias("window_start"))
    fresh = join_null_safe(events, stored, ["event_id", "window_start"], "left_anti").select(*BRONZE_FIELDS, run_ts.alias("ingest_ts"))
    fresh.write.parquet(f"{scratch}/events")
    fresh = spark.read.parquet(f"{scratch}/events")
    run.keep(EVENTS, run.store.append(EVENTS, fresh, run.base))

    # Facts: transactions with new rows, of accounts with a new owner, or with new events; at first, all.
    own, accounts, streamed = run.read(LATEST["txn_changes"]), run.read(LATEST["account_changes"]), run.read(EVENTS)
    if since:
        moved = spark.read.parquet(f"{scratch}/moved")
        as_text = F.col("transaction_id").cast("string").alias("transaction_id")
        concerned = (touched["txn_changes"].select(as_text).unionByName(own.join(moved, "account_id", "left_semi").select(as_text))
                     .unionByName(fresh.select("transaction_id")).distinct())
        own = join_null_safe(own.withColumn("_text", F.col("transaction_id").cast("string")), concerned.withColumnRenamed("transaction_id", "_text"), ["_text"], "left_semi")
        streamed = join_null_safe(streamed, concerned, ["transaction_id"], "left_semi")
    source = silver.prefer_batch(silver.union_feeds(silver.batch_feed(silver.enrich_with_owner(own, accounts)), silver.one_per_transaction(silver.stream_feed(streamed))))
    facts = run.keep(FACT, run.store.upsert(FACT, silver.to_fact(source, run_ts), run.base))

    # Marts, from what is stored.
    fact, customers = run.read(FACT), run.read(LATEST["customer_changes"])
    run.keep(CUSTOMERS, run.store.replace(CUSTOMERS, gold.customer_profile(customers, accounts, fact, run.read(CUSTOMER_DIM), str(day)), run.base))
    run.keep(BALANCES, run.store.replace(BALANCES, gold.account_balances(accounts, run.read(ACCOUNT_DIM), str(day)), run.base))
    run.keep(FRAUD, run.store.replace(FRAUD, gold.high_value_accounts(fact, str(day)), run.base))
    # Only months whose facts changed can have another summary.
    months = {_summary_folder(day) for day in facts.days}
    concerned = [day for day in run.now().tables.get(FACT.name, {}) if _summary_folder(day) in months]
    run.keep(SUMMARY, run.store.replace(SUMMARY, gold.transaction_summary(run.store.read(FACT, run.now(), concerned)), run.base, months))
    run.commit({"run_date": str(day)})
    return run.changes


def run_report(spark: SparkSession, root: str, run_date: str, changes: dict[str, Change]) -> DataFrame:
    """What a run changed in each table, and what the tables hold since."""
    store, out = TableStore(spark, root), None
    for table, money in REPORTED.items():
        change = changes[table.name]
        total = F.sum(money).cast("decimal(38,9)") if money else F.lit(None).cast("decimal(38,9)")
        row = store.read(table).agg(F.count("*").alias("stored_rows"), total.alias("amount_total")).select(
            lit_date(run_date).alias("run_date"), F.lit(table.name).alias("table_name"), F.lit(change.added).cast("long").alias("added"),
            F.lit(change.changed).cast("long").alias("changed"), "stored_rows", "amount_total")
        out = row if out is None else out.unionByName(row)
    return out


def warehouse_incremental_runs(spark: SparkSession, folder: str, run_dates: Sequence[str] = RUN_DATES) -> DataFrame:
    """Run the warehouse at each date on what the previous run stored, and report every run."""
    root, out = work_dir(spark, "warehouse"), None
    for date in run_dates:
        changes = run_warehouse(spark, root, lambda name: tables.read_table(spark, folder, name), date)
        report = run_report(spark, root, date, changes)
        out = report if out is None else out.unionByName(report)
    return out
