"""Ranking rows: what is held in memory for it, and which row wins."""

from pyspark.sql import functions as F

from ledgerline.functions.rows import ranking_struct
from ledgerline.operators import latest
from ledgerline.plans import bronze, silver


def test_a_ranked_row_holds_each_column_once(spark):
    rows = spark.createDataFrame([(1, 2, "a"), (1, 1, "b")], "a int, b int, c string")
    ranked = rows.select(ranking_struct(["b"], rows.columns).alias("r"))
    assert ranked.schema["r"].dataType.fieldNames() == ["b", "a", "c"]
    assert ranked.agg(F.max("r.c"), F.max("r").alias("r")).first().r.c == "a"


def test_batch_wins_and_rows_are_dealt_by_id_first(spark):
    rows = spark.range(6).select(*[
        {"transaction_id": F.when(F.col("id") < 4, (F.col("id") % 2).cast("string")),
         "source_priority": F.when(F.col("id") < 2, 1).otherwise(2), "amount": F.col("id").cast("decimal(38,9)"),
         "transaction_ts": F.timestamp_seconds("id")}.get(c, F.lit(None).cast("string")).alias(c) for c in silver.UNIFIED])
    kept = silver.prefer_batch(rows)
    assert {(r.transaction_id, int(r.amount)) for r in kept.collect()} == {("0", 0), ("1", 1), (None, 5)}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_COL") > 0


def test_large_tables_are_dealt_to_more_tasks_before_whole_rows_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    landed = spark.range(3000).selectExpr("id % 1000 AS transaction_id", "id AS account_id", "timestamp_seconds(id) AS updated_at", "date'2024-01-01' AS ingestion_date")
    found = bronze.latest_transactions(landed)
    assert found.rdd.getNumPartitions() == 30
    assert sorted((r.transaction_id, r.account_id) for r in found.collect()) == [(i, i + 2000) for i in range(1000)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    above, below = plan.split("Exchange hashpartitioning")          # one exchange, and only after it a sort of whole rows
    assert "SortAggregate" in above and "Aggregate" not in below and "Sort" not in below
