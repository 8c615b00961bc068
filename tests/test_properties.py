"""Property tests on made-up rows: order does not matter, a hot key is fine."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings, strategies as st

from ledgerline.operators.latest import latest_per_key

SCHEMA = "k bigint, v string, amt decimal(15,2), updated_at timestamp, ingestion_date date"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

rows = st.lists(st.tuples(
    st.sampled_from([1, 2, 3]),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é"])),
    st.one_of(st.none(), st.decimals(min_value=-5, max_value=5, places=2)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: T0 + dt.timedelta(hours=h))),
    st.integers(0, 2).map(lambda d: dt.date(2025, 1, 1) + dt.timedelta(days=d))),
    min_size=1, max_size=25)


def brute_force(data):
    def rank(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[3], r[4], *r))
    best = {}
    for r in data:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


def normalise(r):
    ts = r[3].replace(tzinfo=dt.timezone.utc) if r[3] is not None and r[3].tzinfo is None else r[3]
    return (r[0], r[1], r[2], ts, r[4])


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms(use_true_random=False))
def test_latest_per_key_is_order_free(spark, data, rnd):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    got = [normalise(tuple(r)) for r in
           latest_per_key(spark.createDataFrame(shuffled, SCHEMA), ["k"]).orderBy("k").collect()]
    assert got == brute_force(data)


def test_hot_key_holding_a_third_of_rows(spark):
    rnd = random.Random(7)
    data = [(0 if i % 3 == 0 else i, f"v{rnd.randint(0, 9)}", Decimal(i % 100),
             T0 + dt.timedelta(minutes=rnd.randint(0, 50)), dt.date(2025, 1, 1 + i % 5))
            for i in range(3000)]
    df = spark.createDataFrame(data, SCHEMA).repartition(8)
    got = {r.k: normalise(tuple(r)) for r in latest_per_key(df, ["k"]).collect()}
    expected = {r[0]: r for r in brute_force(data)}
    assert got == expected
