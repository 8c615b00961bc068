"""Type-2 histories against a brute-force replay of every daily load."""

import datetime as dt

from ledgerline.plans import changes, silver
from ledgerline.sources import tables

TRACKED_A = ("account_type", "status", "customer_id")
OPEN = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
T0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at10(day):
    return dt.datetime(day.year, day.month, day.day, 10, tzinfo=dt.timezone.utc)


def utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def latest_states(rows, key, cols):
    """Per load day, each known key's latest row (brute force)."""
    def rank(r):
        return ((r.updated_at is not None, r.updated_at or T0), r.ingestion_date,
                tuple((getattr(r, c) is not None, getattr(r, c) if getattr(r, c) is not None
                       else 0) for c in cols))
    days = sorted({r.ingestion_date for r in rows})
    by_key = {}
    for r in rows:
        by_key.setdefault(getattr(r, key), []).append(r)
    for day in days:
        state = {}
        for k, rs in by_key.items():
            seen = [r for r in rs if r.ingestion_date <= day]
            if seen:
                state[k] = max(seen, key=rank)
        yield day, state


def replay(rows, key, cols, tracked, rule):
    """Versions as (key, start, end, current, tracked values)."""
    cur, out = {}, []
    pending = set()
    for day, state in latest_states(rows, key, cols):
        for k, r in state.items():
            vals = tuple(getattr(r, c) for c in tracked)
            if k not in cur:
                cur[k] = [at10(day), vals]
                continue
            old = cur[k][1]
            if rule == "null_safe":
                changed = old != vals
            else:
                changed = any(a is not None and b is not None and a != b
                              for a, b in zip(old, vals))
            if changed:
                out.append((k, cur[k][0], at10(day), False, old))
                if rule == "close_only":
                    del cur[k]
                    pending.add(k)
                else:
                    cur[k] = [at10(day), vals]
    out += [(k, s, OPEN, True, v) for k, (s, v) in cur.items()]
    return sorted(out, key=lambda x: (x[0], x[1]))


def spark_versions(df, key, tracked):
    return sorted(((getattr(r, key), utc(r.effective_start_ts),
                    OPEN if r.is_current else utc(r.effective_end_ts), r.is_current,
                    tuple(getattr(r, c) for c in tracked)) for r in df.collect()),
                  key=lambda x: (x[0], x[1]))


def test_account_history_null_safe(spark, odd_dir):
    acc = tables.accounts(spark, odd_dir)
    expected = replay(acc.collect(), "account_id", acc.columns, TRACKED_A, "null_safe")
    got = spark_versions(silver.account_history(acc), "account_id", TRACKED_A)
    assert got == expected


def test_customer_not_null_safe(spark, odd_dir):
    cust = tables.customers(spark, odd_dir)
    tracked = silver.CUSTOMER_TRACKED
    expected = replay(cust.collect(), "customer_id", cust.columns, tracked, "plain")
    got = spark_versions(changes.dim_customer_not_null_safe(spark, odd_dir), "customer_id",
                         tracked)
    assert got == expected


def test_account_close_only(spark, small_dir):
    acc = tables.accounts(spark, small_dir)
    rows = acc.collect()
    # Brute force of the literal merge: closed keys come back at the next load.
    cur, out = {}, []
    for day, state in latest_states(rows, "account_id", acc.columns):
        for k, r in state.items():
            vals = tuple(getattr(r, c) for c in TRACKED_A)
            if k not in cur:
                cur[k] = [at10(day), vals]
            elif any(a is not None and b is not None and a != b
                     for a, b in zip(cur[k][1], vals)):
                out.append((k, cur[k][0], at10(day), False, cur[k][1]))
                cur[k] = None
        cur = {k: v for k, v in cur.items() if v is not None}
    out += [(k, s, OPEN, True, v) for k, (s, v) in cur.items()]
    expected = sorted(out, key=lambda x: (x[0], x[1]))
    got = spark_versions(changes.dim_account_close_only(spark, small_dir), "account_id",
                         TRACKED_A)
    assert got == expected


def test_surrogate_keys_unique_and_stable(spark, small_dir):
    a = silver.dim_customer_history(spark, small_dir).select(
        "customer_id", "effective_start_ts", "customer_sk").collect()
    b = silver.dim_customer_history(spark, small_dir).select(
        "customer_id", "effective_start_ts", "customer_sk").collect()
    assert len({r.customer_sk for r in a}) == len(a)
    assert sorted(a) == sorted(b)


def test_one_current_version_and_abutting_ranges(spark, odd_dir):
    dim = silver.dim_customer_history(spark, odd_dir).collect()
    by_key = {}
    for r in dim:
        by_key.setdefault(r.customer_id, []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: r.effective_start_ts)
        assert sum(r.is_current for r in rs) == 1 and rs[-1].is_current
        for a, b in zip(rs, rs[1:]):
            assert a.effective_end_ts == b.effective_start_ts
