"""Every landed row has one outcome, checked against the tables that the steps produce."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import bronze, flow, silver
from ledgerline.sources import tables
from ledgerline.streaming import queries as stream
from ledgerline.streaming.events import dead_letters, stream_bronze_rows


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_outcomes_add_up_to_the_tables(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = flow.transaction_flow_reconciliation(spark, folder).collect()
    assert len({(r.feed, r.input_date, r.outcome) for r in rows}) == len(rows)

    def held(feed, *outcomes):
        return sum(r.input_rows for r in rows if r.feed == feed and (not outcomes or r.outcome in outcomes))

    txns, messages = tables.transactions(spark, folder), tables.messages(spark, folder)
    assert held("BATCH") == txns.count() and held("STREAMING") == messages.count()
    assert held("BATCH", "ORPHANED", "STORED") == bronze.txn_latest(spark, folder).count()
    assert held("BATCH", "ORPHANED") == silver.orphan_transactions(spark, folder).count()
    assert held("STREAMING", "REJECTED") == dead_letters(messages).count()
    assert held("STREAMING", "LATE") == stream.stream_late_events(spark, folder).count()
    assert held("STREAMING", "OUTRANKED", "STORED") == stream_bronze_rows(messages).count()
    assert all(r.amount is None for r in rows if r.outcome == "REJECTED")

    facts = {r.source_system: r for r in silver.fact_transactions_upsert(spark, folder)
             .groupBy("source_system").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).collect()}
    for feed, fact in facts.items():
        assert held(feed, "STORED") == fact.n
        assert sum(r.amount or 0 for r in rows if r.feed == feed and r.outcome == "STORED") == fact.amount


def test_equal_rows_have_one_stored_copy(spark, tmp_path):
    """Made-up rows: a transaction landed twice unchanged, and one event sent under two event ids."""
    event = ('{"event_id": "%s", "transaction_id": "x", "account_id": 1, "customer_id": 1, "amount": 5, "currency": "EUR", '
             '"transaction_type": "T", "channel": "C", "merchant": "M", "event_ts": "2025-01-%sZ"}')
    day = "02T23:59:00"
    sent = [(1, "2025-01-03T00:00:01Z", event % ("b", day)), (2, "2025-01-02T23:59:30Z", event % ("a", day)),
            (3, "2025-01-03T00:00:03Z", event % ("a", day)), (4, "2025-01-04T00:00:00Z", event % ("c", day)), (5, "2025-01-04T00:00:00Z", "{")]
    schema = tables.SOURCE_SCHEMAS["txn_changes"]
    txn = spark.range(2).select(*[F.lit(1 if f.name in ("transaction_id", "account_id", "amount") else None).cast(f.dataType).alias(f.name)
                                  for f in schema])
    account = spark.range(1).select(*[F.lit(1 if f.name == "account_id" else None).cast(f.dataType).alias(f.name)
                                      for f in tables.SOURCE_SCHEMAS["account_changes"]])
    messages = spark.createDataFrame(sent, "msg_id long, publish_ts string, payload string")
    messages = messages.select(*[F.col(f.name).cast(f.dataType) for f in tables.TXN_MESSAGES if f.name in messages.columns])
    for name, rows in (("txn_changes", txn), ("account_changes", account), ("txn_messages", messages)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.feed, r.input_date and r.input_date.day, r.outcome): (r.input_rows, r.amount)
             for r in flow.transaction_flow_reconciliation(spark, str(tmp_path)).collect()}
    assert found == {("BATCH", None, "SUPERSEDED"): (1, 1), ("BATCH", None, "STORED"): (1, 1),
                     ("STREAMING", 2, "STORED"): (1, 5), ("STREAMING", 3, "OUTRANKED"): (1, 5), ("STREAMING", 3, "REPEATED"): (1, 5),
                     ("STREAMING", 4, "LATE"): (1, 5), ("STREAMING", 4, "REJECTED"): (1, None)}
