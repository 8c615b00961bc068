"""As-of join: attach the version of an entity in effect at an event's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

BUCKET_MICROS = 30 * 86_400_000_000


def _bucket(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / BUCKET_MICROS)


def asof_join(events: DataFrame, versions: DataFrame, key: str, ts: str,
              start: str, end: str, columns: Sequence[str], horizon=None) -> DataFrame:
    """Left-join each event to the version with ``start <= ts < end``.

    A range join on the key alone would pair every event of a key with every
    version of that key.  Instead both sides are cut into 30-day buckets:
    events fall in one bucket, and each version is repeated in the buckets
    its validity range overlaps, up to the bucket of ``horizon``.  The
    equi-join on (key, bucket) then pairs an event only with the one or two
    versions alive in its month, and a key that carries a large share of the
    events is spread over many buckets and tasks.

    ``horizon`` must be at or after every version's start (by default the
    latest start, found with one small aggregation over ``versions``).
    Events after it fall in its bucket, where only a version still open at
    the horizon can cover them.  Adds ``has_version`` and ``columns``.
    """
    if horizon is None:
        horizon = versions.agg(F.max(start)).first()[0]
    if horizon is None:
        return events.select("*", *[F.lit(None).alias(c) for c in columns],
                             F.lit(False).alias("has_version"))
    last = _bucket(horizon if isinstance(horizon, F.Column) else F.lit(horizon))
    hi = F.least(_bucket(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")), last)
    spread = versions.select(
        F.col(key).alias("_vk"), F.col(start).alias("_vs"), F.col(end).alias("_ve"),
        *[F.col(c).alias(f"_v_{c}") for c in columns],
        F.explode(F.sequence(_bucket(F.col(start)), F.greatest(hi, _bucket(F.col(start)))))
        .alias("_vb"))
    left = events.withColumn("_eb", F.least(_bucket(F.col(ts)), last))
    cond = ((left[key] == spread["_vk"]) & (left["_eb"] == spread["_vb"])
            & (spread["_vs"] <= left[ts]) & (left[ts] < spread["_ve"]))
    joined = left.join(spread, cond, "left")
    return joined.select(*events.columns,
                         *[F.col(f"_v_{c}").alias(c) for c in columns],
                         F.col("_vk").isNotNull().alias("has_version"))
