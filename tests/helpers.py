"""Shared comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(value):
    """A comparable form: instants as UTC microseconds, decimals normalised."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                   / dt.timedelta(microseconds=1))
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("customer_changes", "account_changes", "txn_changes", "txn_messages",
              "load_config", "cdc_state", "quality_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
