"""Quality rules against direct counts."""

from ledgerline.plans import quality
from ledgerline.sources import tables


def test_rules_counts(spark, odd_dir):
    res = {(r.source_table, r.column_name, r.rule_type): r
           for r in quality.dq_rules_run(spark, odd_dir).collect()}
    txn = tables.transactions(spark, odd_dir).collect()
    cust = tables.customers(spark, odd_dir).collect()
    r = res[("txn_changes", "amount", "RANGE")]
    assert r.rows_checked == sum(t.amount is not None for t in txn)
    assert r.violations == sum(t.amount is not None and t.amount <= 0 for t in txn)
    r = res[("customer_changes", "customer_id", "UNIQUE")]
    assert r.violations == len(cust) - len({c.customer_id for c in cust})
    r = res[("txn_changes", "account_id", "NOT_NULL")]
    assert (r.rows_checked, r.violations) == (len(txn), sum(t.account_id is None for t in txn))
    assert all(x.passed == (x.violations == 0) for x in res.values() if x.violations is not None)
