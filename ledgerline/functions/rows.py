"""Row comparisons used to pick one row among versions or copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def ranking_struct(order: Sequence[Column | str], payload: Sequence[str]) -> Column:
    """A struct whose ordering ranks rows: ``order`` fields first, then the
    whole row in ``payload`` order.

    Struct comparison in Spark ranks a NULL field below any value, compares
    strings by code point and decimals by value.  ``max`` of this struct is
    the latest row; because ``max`` aggregates partially before the shuffle,
    a key that holds a large share of the rows is reduced on the map side
    instead of landing whole in one task.

    Columns that ``order`` names are held once, as whole rows are sorted in
    memory: where the rest of the row decides, they are equal anyway.
    """
    fields = {}
    for i, c in enumerate(order):
        fields.setdefault(c if isinstance(c, str) else f"_o{i}", F.col(c) if isinstance(c, str) else c)
    for c in payload:
        fields.setdefault(c, F.col(c))
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def unpack(struct_col: str, payload: Sequence[str]) -> list[Column]:
    """Columns of the row held in a ranking struct."""
    return [F.col(f"{struct_col}.{c}").alias(c) for c in payload]


def differs_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, treating NULL as equal to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def differs_plain(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs with SQL ``!=``: a NULL on either side is
    never a difference."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | F.coalesce(a != b, F.lit(False))
    return out
