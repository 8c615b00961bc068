"""Event validation, lateness and per-window deduplication."""

import datetime as dt
import json
import re
from decimal import Decimal

import duckdb

from ledgerline.operators import latest
from ledgerline.sources import tables
from ledgerline.streaming import events as rules

BASE = {"event_id": "evt_1", "transaction_id": "txn_1", "account_id": 5, "customer_id": 7,
        "transaction_type": "DEBIT", "channel": "UPI", "amount": 10.5, "currency": "INR",
        "merchant": "Shop", "event_ts": "2025-01-01T10:00:30Z"}
PUB = dt.datetime(2025, 1, 1, 10, 0, 31, tzinfo=dt.timezone.utc)


def message(i, body=None, raw=None, pub=PUB):
    payload = raw if raw is not None else json.dumps(body).encode()
    return (i, pub, payload)


def test_validation_rules(spark):
    # Made-up bus messages, one per rule.
    cases = [
        (True, message(1, BASE)),
        (True, message(2, {**BASE, "merchant": None})),
        (True, message(3, {**BASE, "amount": "12.30"})),
        (True, message(4, {**BASE, "event_ts": "2025-01-01T15:30:30+05:30", "extra": {"a": 1}})),
        (True, message(5, {**BASE, "event_ts": "2025-01-01T10:00:30"})),
        (False, message(6, raw=b'{"event_id": "e\xff\xfe"}')),
        (False, message(7, raw=b'[{"event_id": "x"}]')),
        (False, message(8, raw=json.dumps(BASE).encode()[:40])),
        (False, message(9, {k: v for k, v in BASE.items() if k != "merchant"})),
        (False, message(10, {**BASE, "event_ts": "1720317662"})),
        (False, message(11, {**BASE, "event_ts": None})),
        (False, message(12, {**BASE, "amount": "n/a"})),
        (False, message(13, {**BASE, "account_id": "5"})),
        (False, message(14, {**BASE, "channel": 3})),
    ]
    df = spark.createDataFrame([c[1] for c in cases],
                               "msg_id bigint, publish_ts timestamp, payload binary")
    got = {r.msg_id: (r.is_valid, r.reason) for r in rules.parsed_messages(df).collect()}
    for ok, (i, _, _) in cases:
        assert got[i][0] is ok, (i, got[i])
        assert (got[i][1] is None) is ok
    parsed = {r.msg_id: r for r in rules.valid_events(df).collect()}
    assert parsed[3].amount == Decimal("12.300000000")
    assert parsed[4].event_ts == dt.datetime(2025, 1, 1, 10, 0, 30)
    assert parsed[5].event_ts == dt.datetime(2025, 1, 1, 10, 0, 30)


def test_late_and_first_copy(spark):
    late_pub = dt.datetime(2025, 1, 1, 10, 6, 1, tzinfo=dt.timezone.utc)
    rows = [message(1, BASE, pub=PUB + dt.timedelta(seconds=5)),
            message(2, {**BASE, "merchant": "Other"}, pub=PUB),   # earlier copy wins
            message(3, BASE, pub=late_pub),                        # 301 s after window end
            message(4, {**BASE, "event_ts": "2025-01-01T10:01:30Z"}, pub=PUB)]
    df = spark.createDataFrame(rows, "msg_id bigint, publish_ts timestamp, payload binary")
    bronze = rules.stream_bronze_rows(df).collect()
    assert sorted((r.event_ts.minute, r.merchant) for r in bronze) == [(0, "Other"), (1, "Shop")]
    late = rules.late_events(rules.valid_events(df)).collect()
    assert [(r.msg_id, r.lateness_seconds) for r in late] == [(3, Decimal("301.000000"))]


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")
REQ = ["event_id", "transaction_id", "account_id", "customer_id", "amount", "currency",
       "transaction_type", "channel", "merchant", "event_ts"]


def brute_force_valid(payload):
    try:
        o = json.loads(payload.decode("utf-8"), parse_float=Decimal)
    except Exception:
        return None
    if not isinstance(o, dict) or any(k not in o for k in REQ):
        return None
    ts = o["event_ts"]
    if not isinstance(ts, str) or not ISO.match(ts):
        return None
    if any(not (o[k] is None or (isinstance(o[k], int) and not isinstance(o[k], bool)))
           for k in ("account_id", "customer_id")):
        return None
    a = o["amount"]
    if isinstance(a, str):
        try:
            Decimal(a)
        except Exception:
            return None
    elif a is not None and (isinstance(a, bool) or not isinstance(a, (int, Decimal))):
        return None
    if any(not (o[k] is None or isinstance(o[k], str))
           for k in ("event_id", "transaction_id", "currency", "transaction_type", "channel",
                     "merchant")):
        return None
    return o


def test_valid_messages_match_brute_force(spark, odd_dir):
    rows = duckdb.connect().execute(
        f"SELECT msg_id, payload FROM '{odd_dir}/txn_messages.parquet'").fetchall()
    expected = sorted(m for m, p in rows if brute_force_valid(p) is not None)
    got = sorted(r.msg_id for r in rules.valid_events(tables.messages(spark, odd_dir))
                 .select("msg_id").collect())
    assert got == expected
    dead = rules.dead_letters(tables.messages(spark, odd_dir)).count()
    assert dead == len(rows) - len(expected)


def test_messages_of_one_file_part_are_parsed_in_tasks_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rules, "MESSAGES_PER_TASK", 100)
    # Made-up bus messages, each sent twice.
    rows = [message(i, {**BASE, "event_id": f"evt_{i % 1000}"}) for i in range(2000)]
    df = spark.createDataFrame(rows, "msg_id bigint, publish_ts timestamp, payload binary").coalesce(1)
    parsed = rules.accepted_events(df).rdd.glom().map(len).collect()
    assert len(parsed) == 20 and sum(parsed) == 2000 and max(parsed) < 200
    plan = rules.stream_bronze_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert rules.stream_bronze_rows(df).count() == 1000


def test_events_of_large_tables_are_ranked_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    # Made-up bus messages, each sent twice.
    rows = [message(i, {**BASE, "event_id": f"evt_{i % 1000}"}) for i in range(2000)]
    found = rules.stream_bronze_rows(spark.createDataFrame(rows, "msg_id bigint, publish_ts timestamp, payload binary"))
    kept = found.select("event_id").rdd.glom().map(len).collect()
    assert len(kept) == 20 and sum(kept) == 1000 and max(kept) < 100
