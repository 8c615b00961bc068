"""The incremental type-2 merge applied load by load equals the replay."""

from pyspark.sql import functions as F

from helpers import bag
from ledgerline.functions.times import load_time
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.merge import scd2_merge, upsert
from ledgerline.plans import silver
from ledgerline.sources import tables


def test_merge_per_load_equals_replay(spark, odd_dir):
    acc = tables.accounts(spark, odd_dir)
    days = sorted(r[0] for r in acc.select("ingestion_date").distinct().collect())[:6]
    dim = None
    for day in days:
        source = latest_per_key(acc.filter(F.col("ingestion_date") <= F.lit(day)), ["account_id"])
        if dim is None:
            dim = silver.account_history(acc.filter(F.col("ingestion_date") <= F.lit(day)))
        else:
            dim = scd2_merge(dim, source, "account_id", silver.ACCOUNT_TRACKED,
                             silver.ACCOUNT_CARRIED, load_time(F.lit(day)), "account_sk",
                             "account")
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    replay = silver.account_history(acc.filter(F.col("ingestion_date") <= F.lit(days[-1])))
    assert bag(dim.collect()) == bag(replay.select(*dim.columns).collect())
    again = scd2_merge(dim, source, "account_id", silver.ACCOUNT_TRACKED, silver.ACCOUNT_CARRIED,
                       load_time(F.lit(days[-1])), "account_sk", "account")
    assert bag(again.collect()) == bag(dim.collect())


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("1", 10), ("2", 20)], "k string, v int")
    source = spark.createDataFrame([("2", 21), ("3", 30)], "k string, v int")
    assert sorted(upsert(target, source, ["k"]).collect()) == [("1", 10), ("2", 21), ("3", 30)]
