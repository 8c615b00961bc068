"""Approximate reports stay within their stated error against exact values."""

from pyspark.sql import functions as F

from ledgerline.functions.times import utc_date
from ledgerline.plans import gold, silver


def test_distinct_accounts_within_five_percent(spark, odd_dir):
    fact = silver.fact_transactions_upsert(spark, odd_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in fact.groupBy(
        utc_date("transaction_ts"), "channel").agg(
        F.count(F.lit(1)), F.count_distinct("account_id")).collect()}
    got = gold.approx_distinct_accounts_daily(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, accounts = exact[(r.transaction_date, r.channel)]
        assert r.transactions == rows
        assert abs(r.approx_accounts - accounts) <= 0.05 * accounts
        assert (r.approx_accounts == 0) == (accounts == 0)


def test_quantiles_within_one_percent_rank(spark, odd_dir):
    fact = silver.fact_transactions_upsert(spark, odd_dir).filter(F.col("amount").isNotNull())
    amounts = {}
    for r in fact.select("channel", "amount").collect():
        amounts.setdefault(r.channel, []).append(r.amount)
    got = gold.approx_amount_quantiles_by_channel(spark, odd_dir).collect()
    assert {r.channel for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.channel])
        n = len(values)
        assert r.rows == n
        assert r.above_threshold == sum(v > 100000 for v in values)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) \
                <= 0.01 * n + 1
