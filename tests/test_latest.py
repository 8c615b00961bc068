"""Latest row per key against a brute-force choice, including made-up ties."""

import datetime as dt
from decimal import Decimal

from helpers import bag
from ledgerline.operators.latest import earliest_per_key, latest_per_key, states_by_load

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
SCHEMA = "k bigint, v string, amt decimal(15,2), updated_at timestamp, ingestion_date date"
ROWS = [
    (1, "a", Decimal("1.00"), T0, D1),
    (1, "b", Decimal("1.00"), T0, D1),      # tie on watermark and day: greater row wins
    (1, "b", Decimal("1.00"), T0, D1),      # exact repeat
    (2, "x", None, None, D2),               # NULL watermark loses
    (2, "y", Decimal("-3.10"), T0, D1),
    (3, None, None, None, D1),
    (3, "z", None, None, D1),
]


def test_latest_breaks_ties_by_whole_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.k: (r.v, r.amt) for r in latest_per_key(df, ["k"]).collect()}
    assert got == {1: ("b", Decimal("1.00")), 2: ("y", Decimal("-3.10")), 3: ("z", None)}


def test_earliest_ranks_null_watermark_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.k: r.v for r in earliest_per_key(df, ["k"]).collect()}
    assert got == {1: "a", 2: "y", 3: None}


def test_states_by_load_is_latest_as_of_each_day(spark, odd_dir):
    from ledgerline.sources import tables
    acc = tables.accounts(spark, odd_dir)
    rows = acc.collect()
    got = bag(states_by_load(acc, ["account_id"]).collect())

    def rank(r):
        return ((r.updated_at is not None, r.updated_at or T0), r.ingestion_date,
                tuple((v is not None, v if v is not None else 0) for v in
                      (r.account_id, r.customer_id, r.account_type, r.balance, r.currency,
                       r.status, r.opened_date, r.created_at, r.updated_at,
                       r.ingestion_date)))

    by_key = {}
    for r in rows:
        by_key.setdefault(r.account_id, []).append(r)
    expected = []
    for key, rs in by_key.items():
        for day in sorted({r.ingestion_date for r in rs}):
            best = max((r for r in rs if r.ingestion_date <= day), key=rank)
            expected.append((day, *best))
    assert got == bag(expected)
