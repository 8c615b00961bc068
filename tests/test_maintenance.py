"""Storing large tables, and comparing one before and after a repeated load."""

from pyspark.sql import functions as F

from ledgerline.operators import latest
from ledgerline.plans import maintenance
from ledgerline.plans.maintenance import _compare_states
from ledgerline.schemas import FACT_TRANSACTIONS


def test_large_fact_tables_are_sorted_and_written_by_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    made = {"account_id": F.col("id"), "transaction_ts": F.lit("2024-01-01T10:00:00Z")}
    fact = spark.range(1000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_TRANSACTIONS])
    stored = maintenance.store_fact(fact, str(tmp_path / "fact"), 1000)
    files = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(files) == 10 and sum(files) == 1000 and max(files) < 300


def test_states_are_compared_as_bags(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    after = spark.createDataFrame([(1, None), (2, "c")], "a int, b string")
    assert _compare_states(before, after) == (3, 2, 3)
    assert _compare_states(before, before) == (3, 3, 0)
    assert _compare_states(before.limit(0), before.limit(0)) == (0, 0, 0)
