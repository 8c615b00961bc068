"""Money as exact text and back.

Landing and bronze store money as text so no engine rounds it; silver and
gold restore it as ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.schemas import MONEY


def money_text(col: Column | str) -> Column:
    """Exact decimal text: all fraction digits kept, a leading minus for
    negatives, no grouping or exponent (``189287.40``, ``-12.05``, ``0.00``).
    NULL stays NULL."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def text_to_money(col: Column | str) -> Column:
    """Restore money from text as ``decimal(38,9)``.

    Malformed text raises an error that fails the whole statement, instead
    of silently becoming NULL, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = c.try_cast(MONEY)
    return (F.when(c.isNull() | parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("malformed money text: "), c)))
            .cast(MONEY))


def to_money(col: Column | str) -> Column:
    """Widen a decimal money column to ``decimal(38,9)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)
