"""Type-2 (versioned) dimensions replayed over daily loads.

Input is ``states_by_load``: the latest source row of each key at every load
that landed rows for it.  A key keeps no row in a load where it landed
nothing, and its source row then is unchanged, so only these loads can start
a version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.keys import version_key
from ledgerline.functions.rows import differs_null_safe
from ledgerline.functions.times import load_time, open_end


def versions_null_safe(states: DataFrame, key: str, tracked: Sequence[str],
                       carried: Sequence[str], entity: str, sk_name: str) -> DataFrame:
    """Type-2 history where a change closes the current version and opens the
    next in the same load.

    A version starts at a key's first load, and at any later load where a
    tracked column differs from the previous load's state, NULL equal to
    NULL and values compared exactly as stored.  Because every change opens
    a version at once, the current version always carries the previous
    state's tracked values, so a ``lag`` over the key's loads is the whole
    comparison.  Untracked columns never start a version; each version
    carries the source row's values of its start.
    """
    by_load = Window.partitionBy(key).orderBy("load_date")
    prev = [F.lag(c).over(by_load) for c in tracked]
    is_first = F.lag(F.lit(True)).over(by_load).isNull()
    starts = (states
              .withColumn("_new", is_first | differs_null_safe([F.col(c) for c in tracked], prev))
              .filter("_new")
              .withColumn("effective_start_ts", load_time("load_date")))
    nxt = F.lead("effective_start_ts").over(Window.partitionBy(key).orderBy("effective_start_ts"))
    cols = [key, *carried]
    return (starts
            .withColumn("effective_end_ts", F.coalesce(nxt, open_end()))
            .withColumn("is_current", nxt.isNull())
            .select(version_key(entity, key, "effective_start_ts").alias(sk_name), *cols,
                    "effective_start_ts", "effective_end_ts", "is_current"))


def _struct_ddl(df: DataFrame, cols: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{c}: {types[c]}" for c in cols)


def versions_by_fold(states: DataFrame, key: str, tracked: Sequence[str],
                     carried: Sequence[str], changed: str = "plain",
                     reinsert: str = "same_load",
                     next_load: DataFrame | None = None) -> DataFrame:
    """Type-2 history where each load is compared with the current version.

    Used for the literal merge rules, where the current version can lag
    behind the source: with ``changed='plain'`` a tracked column counts as
    changed only when both sides are non-NULL and differ (SQL ``!=``), so a
    version keeps its old value across changes to or from NULL.  With
    ``reinsert='next_load'`` a changed key is only closed; it gets a new
    current version at the next load of the whole pipeline (``next_load``
    maps each load day to the following one), with the state of that day.

    The per-key sequence is folded with Spark's ``aggregate`` higher-order
    function over the key's per-load states, sorted by day.  A key has at
    most one state per load day, so the folded array is bounded by the
    number of loads, not by the number of source rows.
    """
    vals = list(dict.fromkeys([*carried]))
    states = states.select(key, "load_date", *vals)
    if reinsert == "next_load":
        if next_load is None:
            raise ValueError("next_load days are required to reinsert at the next load")
        states = states.join(F.broadcast(next_load), "load_date", "left")
    else:
        states = states.withColumn("next_load", F.lit(None).cast("date"))
    by_key = Window.partitionBy(key).orderBy("load_date")
    states = states.withColumn("next_key_load", F.lead("load_date").over(by_key))

    val_ddl = _struct_ddl(states, vals)
    elem = F.struct(F.col("load_date").alias("d"), F.col("next_load").alias("nl"),
                    F.col("next_key_load").alias("nk"), F.struct(*vals).alias("v"))
    seq = (states.groupBy(key)
           .agg(F.array_sort(F.collect_list(elem)).alias("seq")))

    version_t = f"struct<start: date, finish: date, v: struct<{val_ddl}>>"
    acc_t = f"struct<cur: {version_t}, done: array<{version_t}>>"

    def differs(cur: Column, new: Column) -> Column:
        out = F.lit(False)
        for c in tracked:
            a, b = cur[c], new[c]
            if changed == "plain":
                out = out | F.coalesce(a != b, F.lit(False))
            else:
                out = out | ~a.eqNullSafe(b)
        return out

    def version(start: Column, v: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(None).cast("date").alias("finish"),
                        v.alias("v")).cast(version_t)

    def step(acc: Column, x: Column) -> Column:
        cur = acc["cur"]
        no_current = cur.isNull()
        is_change = ~no_current & differs(cur["v"], x["v"])
        closed = F.struct(cur["start"].alias("start"), x["d"].alias("finish"),
                          cur["v"].alias("v")).cast(version_t)
        if reinsert == "next_load":
            reopen_now = x["nl"].isNotNull() & (x["nk"].isNull() | (x["nl"] < x["nk"]))
            after_change = F.when(reopen_now, version(x["nl"], x["v"]))
        else:
            after_change = version(x["d"], x["v"])
        new_cur = (F.when(no_current, version(x["d"], x["v"]))
                   .when(is_change, after_change)
                   .otherwise(cur))
        new_done = F.when(is_change, F.array_append(acc["done"], closed)).otherwise(acc["done"])
        return F.struct(new_cur.alias("cur"), new_done.alias("done")).cast(acc_t)

    def finish(acc: Column) -> Column:
        return F.when(acc["cur"].isNull(), acc["done"]).otherwise(
            F.array_append(acc["done"], acc["cur"]))

    init = F.struct(F.lit(None).cast(version_t).alias("cur"),
                    F.array().cast(f"array<{version_t}>").alias("done")).cast(acc_t)
    folded = seq.select(key, F.explode(F.aggregate("seq", init, step, finish)).alias("ver"))
    return folded.select(
        key, *[F.col(f"ver.v.{c}").alias(c) for c in vals if c != key],
        load_time("ver.start").alias("effective_start_ts"),
        F.coalesce(load_time("ver.finish"), open_end()).alias("effective_end_ts"),
        F.col("ver.finish").isNull().alias("is_current"))


def next_load_days(load_days: DataFrame) -> DataFrame:
    """Map each load day to the following load day (NULL for the last).

    The input holds one row per distinct load day, a set bounded by the
    calendar, so the global ordering window here stays small."""
    w = Window.orderBy("load_date")
    return load_days.select("load_date", F.lead("load_date").over(w).alias("next_load"))
