"""Time expressions that do not depend on the session time zone.

Every instant in the pipeline is UTC.  Spark's ``to_date`` and timestamp
literals follow the session zone, so these helpers compute UTC days and
instants from epoch arithmetic instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
# The open end of a type-2 validity range: 9999-12-31 00:00:00 UTC.
OPEN_END_MICROS = 253_402_214_400_000_000
# Daily loads run at 10:00 UTC.
LOAD_HOUR_MICROS = 10 * 3_600_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of an instant."""
    micros = F.unix_micros(col_(ts))
    start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    # Whole numbers throughout: a double can't hold the microseconds of far years.
    return F.date_from_unix_date(F.call_function("div", start, F.lit(MICROS_PER_DAY)).cast("int"))


def load_time(day: Column | str) -> Column:
    """The daily load instant of a day: that day at 10:00 UTC."""
    return F.timestamp_micros(F.unix_date(col_(day)).cast("long") * MICROS_PER_DAY
                              + LOAD_HOUR_MICROS)


def open_end() -> Column:
    """The ``9999-12-31 00:00:00`` end marker of a current dimension version."""
    return F.timestamp_micros(F.lit(OPEN_END_MICROS))


def instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def lit_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    v = instant(value)
    micros = int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def lit_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
