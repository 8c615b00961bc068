"""Table maintenance runs: stored layouts, reruns, and the daily chain.

Each function works in a fresh folder under the session's shared
checkpoint folder and reports what the stored tables hold afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerline.functions.times import instant, lit_instant, load_time, utc_date
from ledgerline.operators.merge import scd2_merge, upsert
from ledgerline.plans import gold, silver
from ledgerline.plans.bronze import latest_accounts, latest_customers
from ledgerline.plans.extract import read_watermarks, run_extract
from ledgerline.plans.load import load_bronze
from ledgerline.plans.warehouse import run_warehouse
from ledgerline.schemas import (CUSTOMER_360, DAILY_ACCOUNT_BALANCE, DAILY_TRANSACTION_SUMMARY,
                                FACT_TRANSACTIONS, FRAUD_INDICATORS, LAYOUTS, MONEY_COLUMNS,
                                SOURCE_MONEY, SOURCE_SCHEMAS)
from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.sources.landing import landing_schema, read_landing, read_stored, write_table

MART_SCHEMAS = {
    "customer_360": CUSTOMER_360,
    "daily_account_balance": DAILY_ACCOUNT_BALANCE,
    "daily_transaction_summary": DAILY_TRANSACTION_SUMMARY,
    "fraud_indicators": FRAUD_INDICATORS,
}


def store_fact(fact: DataFrame, path: str, rows: int = 0) -> DataFrame:
    """Write the fact table partitioned by UTC transaction day and clustered
    by account and customer; return it read back.  ``rows`` is about how many it has."""
    layout = LAYOUTS["fact_transactions"]
    write_table(fact, path, layout, day_expr=utc_date("transaction_ts"), mode="overwrite", rows=rows)
    return read_stored(fact.sparkSession, path, FACT_TRANSACTIONS, layout)


def _built_fact(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The fact table of a data folder, built and stored."""
    rows = tables.transactions(spark, folder).count() + tables.messages(spark, folder).count()
    return store_fact(silver.fact_transactions(spark, folder), path, rows)


def store_mart(df: DataFrame, path: str, mart: str, replace: bool = True) -> None:
    """Write a mart by its date; ``replace`` swaps only the written dates'
    folders, otherwise the rows are appended (the literal insert)."""
    layout = LAYOUTS[mart]
    write_table(df.select(*MART_SCHEMAS[mart].fieldNames()), path, layout,
                mode="append", replace_written_days=replace)


def read_mart(spark: SparkSession, path: str, mart: str) -> DataFrame:
    schema = MART_SCHEMAS[mart]
    layout = LAYOUTS[mart]
    day = schema[layout.partition].dataType
    data = [f for f in schema.fields if f.name != layout.partition]
    full = T.StructType([*data, T.StructField(layout.partition, day)])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def partitioned_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table with its layout and report rows per day folder."""
    stored = _built_fact(spark, folder, work_dir(spark, "fact"))
    return (stored.groupBy(utc_date("transaction_ts").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_distinct("account_id").alias("distinct_accounts")))


def build_marts(customers: DataFrame, accounts: DataFrame, fact: DataFrame, run_date,
                customer_dim: DataFrame | None = None,
                account_dim: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four marts of one run date from the run's inputs."""
    customer_dim = customer_dim if customer_dim is not None else silver.customer_history(customers)
    account_dim = account_dim if account_dim is not None else silver.account_history(accounts)
    return {
        "customer_360": gold.customer_profile(customers, accounts, fact, customer_dim, run_date),
        "daily_account_balance": gold.account_balances(accounts, account_dim, run_date),
        "daily_transaction_summary": gold.transaction_summary(fact),
        "fraud_indicators": gold.high_value_accounts(fact, run_date),
    }


def gold_rerun_replace(spark: SparkSession, folder: str,
                       run_date: dt.date | str = "2026-01-01") -> DataFrame:
    """Write the four marts twice for one date; the second run replaces."""
    root = work_dir(spark, "gold")
    fact = _built_fact(spark, folder, f"{root}/fact")
    marts = build_marts(tables.customers(spark, folder), tables.accounts(spark, folder), fact,
                        run_date)
    counts = {m: [] for m in marts}
    for _ in range(2):
        for m, df in marts.items():
            store_mart(df, f"{root}/{m}", m)
            counts[m].append(read_mart(spark, f"{root}/{m}", m).count())
    return spark.createDataFrame(
        [(m, c[0], c[1]) for m, c in counts.items()],
        "mart string, rows_after_first bigint, rows_after_second bigint")


def gold_append_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The literal gold insert: the daily summary appended twice."""
    root = work_dir(spark, "gold-append")
    summary = gold.transaction_summary(_built_fact(spark, folder, f"{root}/fact"))
    for _ in range(2):
        store_mart(summary, f"{root}/summary", "daily_transaction_summary", replace=False)
    stored = read_mart(spark, f"{root}/summary", "daily_transaction_summary")
    return (stored.groupBy("transaction_date", "channel")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.max("total_transactions").alias("total_transactions")))


def _compare_states(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """Rows of two states of a table and how many are in only one of them, from one pass over both."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = (before.select("*", one.alias("_before"), none.alias("_after"))
            .unionByName(after.select("*", none.alias("_before"), one.alias("_after"))))
    counts = both.groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    totals = [F.sum("_before"), F.sum("_after"), F.sum(F.abs(F.col("_before") - F.col("_after")))]
    return tuple(counts.agg(*[F.coalesce(t, none) for t in totals]).first())


def silver_rerun_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the last load a second time, with the same load time, to the
    stored dimensions and fact, and count what changed."""
    root = work_dir(spark, "silver-rerun")
    customers, accounts = tables.customers(spark, folder), tables.accounts(spark, folder)
    txns = tables.transactions(spark, folder)
    rows = []
    for name, changes, history, key, tracked, carried, sk, entity, latest in (
            ("dim_customer", customers, silver.customer_history, "customer_id",
             silver.CUSTOMER_TRACKED, silver.CUSTOMER_CARRIED, "customer_sk", "customer",
             latest_customers),
            ("dim_account", accounts, silver.account_history, "account_id",
             silver.ACCOUNT_TRACKED, silver.ACCOUNT_CARRIED, "account_sk", "account",
             latest_accounts)):
        path = f"{root}/{name}"
        history(changes).write.parquet(path)
        before = spark.read.parquet(path)
        last_day = changes.agg(F.max("ingestion_date")).first()[0]
        after = scd2_merge(before, latest(changes), key, tracked, carried,
                           load_time(F.lit(last_day)), sk, entity)
        rows.append((name, *_compare_states(before, after)))
    fact_path = f"{root}/fact"
    run_ts = lit_instant(silver.DEFAULT_RUN_TS)
    source = silver.to_fact(silver.fact_source(txns, accounts, silver._stream_bronze(spark, folder)),
                            run_ts)
    source.write.parquet(fact_path)
    before = spark.read.parquet(fact_path)
    source.write.parquet(f"{root}/fact-again")              # built anew, once for all its uses
    after = upsert(before, spark.read.parquet(f"{root}/fact-again"), ["transaction_id"])
    rows.append(("fact_transactions", *_compare_states(before, after)))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")


def daily_batch_chain(spark: SparkSession, folder: str,
                      run_ts: dt.datetime | str = "2026-01-01T10:00:00Z",
                      root: str | None = None) -> DataFrame:
    """A daily run end to end: extract, bronze, silver and gold, each layer
    after the previous one finished.  Returns rows written per table.

    ``root`` holds landing, bronze and the warehouse between runs: a run extracts
    what changed since the last one's watermarks and adds it to the stored tables.
    Without it, the run starts from nothing in a fresh folder.
    """
    root = root or work_dir(spark, "daily")
    known = tables.path_exists(spark, f"{root}/cdc_state")
    state = read_watermarks(spark, f"{root}/cdc_state") if known else tables.read_table(spark, folder, "cdc_state")
    run_extract(spark, state, lambda n: tables.read_table(spark, folder, n), run_ts,
                f"{root}/landing", f"{root}/cdc_state")

    def landed(name: str) -> DataFrame:
        """Landed rows of a table, money restored to the source type; messages as the bus has them."""
        if name == "txn_messages":
            return tables.messages(spark, folder)
        df = read_landing(spark, f"{root}/landing/{name}", landing_schema(SOURCE_SCHEMAS[name]))
        money = MONEY_COLUMNS.get(name)
        return df.withColumn(money, F.col(money).cast(SOURCE_MONEY)) if money else df

    config = tables.read_table(spark, folder, "load_config")
    audit = load_bronze(spark, config, landed, run_ts, f"{root}/bronze", f"{root}/audit")
    changes = run_warehouse(spark, f"{root}/warehouse", landed, instant(run_ts).date())
    out = [("bronze", r.target_table, r.records_written) for r in audit.collect()]
    out += [("gold" if name in MART_SCHEMAS else "silver", name, change.added + change.changed)
            for name, change in changes.items()]
    return spark.createDataFrame(out, "layer string, table_name string, rows_written bigint")
