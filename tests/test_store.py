"""Writes to stored tables: what they leave, and what they report."""

import datetime as dt

from pyspark.sql import functions as F, types as T

from ledgerline.schemas import Layout
from ledgerline.sources.store import Commit, StoredTable, TableStore

SCHEMA = T.StructType().add("id", "long").add("day", "date").add("note", "string")
TABLE = StoredTable("visits", SCHEMA, ("id",), Layout("visit_day", ("id",)), lambda: F.col("day"))
FIRST, SECOND = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def test_writes_report_what_changed_and_leave_no_drafts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *found: spark.createDataFrame(found, TABLE.schema)
    held = lambda at: {tuple(r)[:3] for r in store.read(TABLE, at).collect()}

    change = store.upsert(TABLE, rows((1, FIRST, "a"), (2, FIRST, "b"), (3, None, "c")), Commit())
    assert (change.added, change.changed, len(change.days)) == (3, 0, 2)
    base = store.commit(store.current(), {TABLE.name: change.days})
    assert held(base) == {(1, FIRST, "a"), (2, FIRST, "b"), (3, None, "c")}

    assert store.upsert(TABLE, rows((2, FIRST, "b")), base).days == {}
    change = store.upsert(TABLE, rows((3, SECOND, "c"), (4, SECOND, "d"), (1, FIRST, "a")), base)
    assert (change.added, change.changed) == (1, 1) and not change.days["visit_day=__HIVE_DEFAULT_PARTITION__"]
    base = store.commit(base, {TABLE.name: change.days})
    assert held(base) == {(1, FIRST, "a"), (2, FIRST, "b"), (3, SECOND, "c"), (4, SECOND, "d")}

    change = store.replace(TABLE, rows((1, FIRST, "a"), (2, FIRST, "b"), (4, SECOND, "e")), base)
    assert (change.added, change.changed, set(change.days)) == (0, 1, {"visit_day=2025-01-02"})
    assert not list((tmp_path / "drafts").iterdir())


def test_a_first_write_runs_the_rows_without_comparing_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TableStore, "_compare", None)
    rows = spark.createDataFrame([(1, FIRST, "a")], TABLE.schema)
    assert TableStore(spark, str(tmp_path)).upsert(TABLE, rows, Commit()).added == 1
    assert TableStore(spark, str(tmp_path)).replace(TABLE, rows, Commit()).added == 1
