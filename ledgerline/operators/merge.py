"""Merging a new source state into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.keys import version_key
from ledgerline.functions.rows import differs_null_safe
from ledgerline.functions.times import open_end


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next state of a table after an upsert: source rows replace target rows
    with the same key, new keys are inserted, nothing is deleted.

    The source must hold one row per key.  The anti join and the union are
    one shuffle on the key; the result is written to a new location and
    becomes the next run's target.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def match_split(source: DataFrame, current: DataFrame, key: str,
                tracked: Sequence[str]) -> DataFrame:
    """Classify source keys against the current rows of a target.

    ``matched`` says whether the target has a current row for the key;
    ``changed`` whether a tracked column differs (NULL-safe), NULL when not
    matched.  One left join with a match marker; keys only in the target
    give no row.
    """
    cur = current.select(key, *[F.col(c).alias(f"_t_{c}") for c in tracked],
                         F.lit(True).alias("_hit"))
    joined = source.join(cur, key, "left")
    matched = F.col("_hit").isNotNull()
    diff = differs_null_safe([F.col(c) for c in tracked],
                             [F.col(f"_t_{c}") for c in tracked])
    return joined.select(key, matched.alias("matched"),
                         F.when(matched, diff).alias("changed"))


def scd2_merge(target: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
               carried: Sequence[str], run_ts, sk_name: str, entity: str) -> DataFrame:
    """Next state of a type-2 dimension after one load.

    ``source`` holds one row per key.  Keys without a current row are
    inserted; current rows whose tracked columns differ (NULL-safe) are
    closed at ``run_ts`` and the new version inserted in the same load;
    unchanged and absent keys stay as they are.  Replaying a load that is
    already applied changes nothing.
    """
    current = target.filter("is_current")
    history = target.filter(~F.col("is_current"))
    marks = match_split(source.select(key, *tracked), current, key, tracked)
    changed_keys = marks.filter("changed").select(key)
    new_keys = marks.filter(~F.col("matched")).select(key)
    closed = (current.join(changed_keys, key, "left_semi")
              .withColumn("effective_end_ts", run_ts)
              .withColumn("is_current", F.lit(False)))
    kept = current.join(changed_keys, key, "left_anti")
    inserted = (source.join(changed_keys.unionByName(new_keys), key, "left_semi")
                .select(key, *carried)
                .withColumn("effective_start_ts", run_ts)
                .withColumn("effective_end_ts", open_end())
                .withColumn("is_current", F.lit(True))
                .withColumn(sk_name, version_key(entity, key, "effective_start_ts")))
    cols = target.columns
    return (history.select(*cols).unionByName(kept.select(*cols))
            .unionByName(closed.select(*cols)).unionByName(inserted.select(*cols)))


def version_changes(current: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
                    carried: Sequence[str], run_ts, sk_name: str, entity: str) -> DataFrame:
    """Only the rows that one load changes in a type-2 dimension: closed and opened versions.

    ``current`` holds the dimension's current versions and ``source`` one row per key that may have
    changed.  A version opened at ``run_ts`` itself isn't closed again but takes the new values, so
    that a load can be repeated with corrected rows.
    """
    held = current.select(F.col(key).alias("_key"), F.struct(*current.columns).alias("_old"))
    both = source.join(held, F.col(key) == F.col("_key"), "left")
    same_load = F.col("_old.effective_start_ts") == run_ts
    differs = differs_null_safe([F.col(c) for c in tracked], [F.col(f"_old.{c}") for c in tracked])
    moved = both.where(F.col("_old").isNull() | differs)
    closed = (moved.where(F.col("_old").isNotNull() & ~same_load).select("_old.*")
              .withColumn("effective_end_ts", run_ts).withColumn("is_current", F.lit(False)))
    opened = (moved.select(key, *[c for c in carried if c != key]).withColumn("effective_start_ts", run_ts)
              .withColumn("effective_end_ts", open_end()).withColumn("is_current", F.lit(True))
              .withColumn(sk_name, version_key(entity, key, "effective_start_ts")))
    return closed.select(*current.columns).unionByName(opened.select(*current.columns))
