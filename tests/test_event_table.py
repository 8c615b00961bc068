"""The stored event table: any order, cuts, repeats, compactions and backfills give the same events."""

import datetime as dt
import json

import pytest

from ledgerline.sources import tables
from ledgerline.sources.store import TableStore
from ledgerline.streaming import event_table
from ledgerline.streaming.events import BRONZE_FIELDS, dead_letters, stream_bronze_rows
from tests.helpers import bag

START = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = "msg_id bigint, publish_ts timestamp, payload binary"


def message(number, event, published, happened=0, amount=1, **changed):
    """A made-up message; times are seconds after START."""
    body = {"event_id": event, "transaction_id": f"txn_{event}", "account_id": 1, "customer_id": 2, "amount": amount, "currency": "INR",
            "transaction_type": "DEBIT", "channel": "UPI", "merchant": None, "event_ts": (START + dt.timedelta(seconds=happened)).isoformat(), **changed}
    return number, START + dt.timedelta(seconds=published), bytearray(json.dumps(body).encode())


def held(spark, root):
    return {(r.event_id, r.event_ts.minute): r.msg_id for r in event_table.read_events(spark, root).collect()}


def folders(spark, root):
    return TableStore(spark, root).current().tables["events"]


def test_first_published_copy_wins_whatever_the_order(spark, tmp_path):
    root = str(tmp_path)
    take = lambda *rows: event_table.take_in(spark, root, spark.createDataFrame(list(rows), SCHEMA))
    early, late_copy, other = message(1, "a", 5), message(2, "a", 9, 1, amount=7), message(3, None, 20)
    take(late_copy, other)
    assert held(spark, root) == {("a", 0): 2, (None, 0): 3}
    take(early, message(4, None, 30), (9, START, bytearray(b"no json")))
    assert held(spark, root) == {("a", 0): 1, (None, 0): 3}
    before = folders(spark, root)
    take(late_copy, early, other, (9, START, bytearray(b"no json")))
    assert folders(spark, root) == before
    assert [r.msg_id for r in event_table.read_rejected(spark, root).collect()] == [9]


def test_compaction_leaves_readers_and_rows_alone(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    for i in range(3):
        event_table.take_in(spark, root, spark.createDataFrame([message(i, f"e{i}", i)], SCHEMA))
    assert [len(f) for f in folders(spark, root).values()] == [3]
    reader, rows = event_table.read_events(spark, root), bag(event_table.read_events(spark, root).collect())
    with monkeypatch.context() as broken:       # stops after writing, before the commit
        broken.setattr(TableStore, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            event_table.compact_events(spark, root)
    assert bag(event_table.read_events(spark, root).collect()) == rows
    assert event_table.compact_events(spark, root) == 1
    assert [len(f) for f in folders(spark, root).values()] == [1]
    assert bag(event_table.read_events(spark, root).collect()) == rows == bag(reader.collect())
    assert event_table.compact_events(spark, root) == 0
    event_table.take_in(spark, root, spark.createDataFrame([message(7, "e1", 8), message(8, "e8", 8)], SCHEMA))
    assert sorted(e for e, _ in held(spark, root)) == ["e0", "e1", "e2", "e8"]


def test_ingest_goes_on_when_a_compaction_commits_first(spark, tmp_path, monkeypatch):
    root, commit, raced = str(tmp_path), TableStore.commit, []
    for i in range(2):
        event_table.take_in(spark, root, spark.createDataFrame([message(i, f"e{i}", i)], SCHEMA))

    def slow(store, *args):
        if not raced:
            raced.append(True)
            event_table.compact_events(spark, root)
        return commit(store, *args)

    monkeypatch.setattr(TableStore, "commit", slow)
    event_table.take_in(spark, root, spark.createDataFrame([message(5, "e5", 5)], SCHEMA))
    assert sorted(e for e, _ in held(spark, root)) == ["e0", "e1", "e5"]


def test_recovery_adds_each_dropped_event_once(spark, tmp_path):
    root = str(tmp_path)
    seconds = int(START.timestamp())
    rows = [message(1, "kept", 5), message(2, "late", 900), message(3, "late", 901), message(4, "kept", 902),
            message(5, "text", 5000, event_ts=str(seconds)), message(6, "number", 5, event_ts=seconds),
            message(7, "kept", 5, event_ts=seconds), message(8, "millis", 5, event_ts=seconds * 1000),
            message(9, "fraction", 5, event_ts=seconds + 0.5), message(10, "line", 5, event_ts=f"{seconds}\n"),
            message(11, "bad", 5, event_ts=seconds, amount="much")]
    messages = spark.createDataFrame(rows, SCHEMA)
    event_table.take_in(spark, root, messages)
    assert held(spark, root) == {("kept", 0): 1}
    found = event_table.recover_events(spark, root, messages).collect()
    assert {(r.event_id, r.cause) for r in found} == {("late", "LATE"), ("text", "EPOCH"), ("number", "EPOCH")} and len(found) == 3
    assert held(spark, root) == {("kept", 0): 1, ("late", 0): 2, ("text", 0): 5, ("number", 0): 6}
    assert {r.msg_id for r in event_table.read_rejected(spark, root).collect()} == {7, 8, 9, 10, 11}
    assert event_table.recover_events(spark, root, messages).count() == 0


def test_odd_messages_in_mixed_deliveries_equal_one_pass(spark, odd_dir, tmp_path):
    root, messages = f"{tmp_path}/tables", tables.messages(spark, odd_dir)
    for i in (2, 0, 1):
        messages.where(f"pmod(msg_id, 3) = {i}").write.mode("append").parquet(f"{tmp_path}/bus")
        event_table.start_ingest(spark, f"{tmp_path}/bus", root, f"{tmp_path}/checkpoint", max_files=2).awaitTermination()
    assert bag(event_table.read_events(spark, root).select(*BRONZE_FIELDS).collect()) == bag(stream_bronze_rows(messages).select(*BRONZE_FIELDS).collect())
    assert {r.msg_id for r in event_table.read_rejected(spark, root).collect()} == {r.msg_id for r in dead_letters(messages).collect()}
