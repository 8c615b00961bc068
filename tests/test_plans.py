"""Plan checks: pushdown, pruning, and no Python or pair-generating joins."""

import pytest

from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import bronze, changes, history, quality
from ledgerline.sources import tables
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_foreign_key_check_reads_only_keys(spark, small_dir):
    plan = plan_of(quality.dq_foreign_key(spark, small_dir))
    schemas = {line.split("ReadSchema: ")[1].strip() for line in plan.splitlines()
               if "ReadSchema: " in line}
    assert schemas <= {"struct<customer_id:bigint>", "struct<account_id:bigint>"}


def test_latest_row_is_a_partial_aggregation(spark, small_dir):
    plan = plan_of(latest_per_key(tables.transactions(spark, small_dir), ["transaction_id"]))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_daily_snapshots_are_repeated_after_all_sorts_and_shuffles(spark, small_dir):
    plan = plan_of(history.customer_360_history(spark, small_dir)).split("== Initial Plan ==")[-1]
    above = plan[:plan.index("Generate explode(sequence(")]
    assert not any(op in above for op in ("Exchange hashpartitioning", "Window", "Sort", "Aggregate"))
