"""The maintained daily summary against the fact table rebuilt and upserted load by load."""

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.functions.times import lit_instant
from ledgerline.plans import restated, silver
from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.sources.store import TableStore
from ledgerline.streaming.events import stream_bronze_rows
from tests.helpers import bag


def summary(facts):
    groups = defaultdict(list)
    for day, channel, amount in facts.values():
        groups[day, channel].append(amount)
    return {g: (len(a), sum(x for x in a if x is not None) if any(x is not None for x in a) else None) for g, a in groups.items()}


def test_log_and_stored_summary_equal_a_replay(spark, odd_dir):
    """Rows land by quarter here, so that there are few loads to replay."""
    quarter = F.last_day(F.add_months(F.trunc("ingestion_date", "quarter"), 2))
    txns, accounts = (read(spark, odd_dir).withColumn("ingestion_date", quarter) for read in (tables.transactions, tables.accounts))
    messages = tables.messages(spark, odd_dir)
    path = work_dir(spark, "restated-test")
    restated.summary_changes(restated.fact_changes(txns, accounts, messages)).write.parquet(f"{path}/log")
    log = spark.read.parquet(f"{path}/log")

    loads = sorted(r[0] for r in txns.select("ingestion_date").union(accounts.select("ingestion_date")).distinct().collect())
    facts, before, expected = {}, {}, []
    for load in loads:
        landed = F.col("ingestion_date") <= F.lit(load)
        bronze = stream_bronze_rows(messages.where(F.col("publish_ts") < lit_instant(f"{load}T10:00:00Z")))
        source = silver.fact_source(txns.where(landed), accounts.where(landed), bronze)
        for r in source.select("transaction_id", F.to_date("transaction_ts").alias("day"), "channel", "amount").collect():
            facts[r.transaction_id] = (r.day, r.channel, r.amount)
        now = summary(facts)
        expected += [(load, *g, *now.get(g, (0, None)), *before.get(g, (0, None)))
                     for g in now.keys() | before.keys() if now.get(g) != before.get(g)]
        before = now
    assert len(loads) > 3 and any(r[3] == 0 for r in expected) and bag(log.collect()) == bag(expected)

    store = TableStore(spark, f"{path}/tables")
    restated.refresh_summary(store, log.where(F.col("load_date") < F.lit(loads[-1])))
    first = store.current().tables[restated.SUMMARY.name]
    restated.refresh_summary(store, log.where(F.col("load_date") == F.lit(loads[-1])))
    second = store.current().tables[restated.SUMMARY.name]
    stored = store.read(restated.SUMMARY).select(*restated.SUMMARY.schema.fieldNames()).collect()
    assert bag(stored) == bag([(*g, *t) for g, t in before.items()])
    touched = {f"summary_day={r[1]}" if r[1] else "summary_day=__HIVE_DEFAULT_PARTITION__" for r in expected if r[0] == loads[-1]}
    assert {day for day in first.keys() | second.keys() if first.get(day) != second.get(day)} == touched
    assert first.keys() - touched                              # days that the last load left alone
    assert bag(store.read(restated.LOG).select(*restated.LOG_SCHEMA.fieldNames()).collect()) == bag(expected)
