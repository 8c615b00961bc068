"""Pick one row per key among versions and copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.rows import ranking_struct, unpack

# Order that decides which landed row of a key is the latest: greatest
# watermark (NULL lowest), then the latest landing day; the whole row in
# table order breaks remaining ties.
LATEST_ORDER = ("updated_at", "ingestion_date")

# Whole rows that one task sorts at a time.
ROWS_PER_TASK = 500_000


def more_tasks(spark: SparkSession, rows: int) -> list[int]:
    """How many tasks a repartition of about ``rows`` whole rows needs, or nothing
    where Spark's usual number of them will do."""
    parts = -(-rows // ROWS_PER_TASK)
    return [parts] if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def deal_by_key(df: DataFrame, key: str | Sequence[str], rows: int) -> DataFrame:
    """Bring the rows of each key together, in tasks that don't grow with the table.

    ``rows`` is about how many there are.  For keys with few rows each this comes before
    ranking them: a partial aggregation would reduce little, but sort all rows of a file split.
    """
    keys = [key] if isinstance(key, str) else key
    return df.repartition(*more_tasks(df.sparkSession, rows), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the whole row.

    Exact repeats collapse into one.  Implemented as ``max`` of a ranking
    struct, which Spark aggregates partially on the map side, so a key with a
    huge number of versions never lands whole in one task.
    """
    payload = df.columns
    ranked = df.groupBy(*keys).agg(F.max(ranking_struct(order, payload)).alias("_r"))
    return ranked.select(*unpack("_r", payload))


def earliest_per_key(df: DataFrame, keys: Sequence[str],
                     order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULL ranked greatest), then
    the smallest whole row."""
    payload = df.columns
    rank = []
    for c in order:
        rank.extend([F.col(c).isNull(), F.col(c)])
    ranked = df.groupBy(*keys).agg(F.min(ranking_struct(rank, payload)).alias("_r"))
    return ranked.select(*unpack("_r", payload))


def states_by_load(df: DataFrame, keys: Sequence[str], load_col: str = "ingestion_date",
                   order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """The latest row of each key as of every load that landed rows for it.

    A load is a value of ``load_col``; the state of a key at load ``D`` is
    ``latest_per_key`` over its rows with ``load_col <= D``.  Rows are first
    reduced to one per (key, load) with a partial aggregation, so each key
    keeps at most one row per load day before the running window; the
    window's partitions are therefore bounded by the number of load days,
    however many rows a key has.

    Returns ``load_date`` plus the winning row's columns, one row per
    (key, load day with rows for the key).
    """
    payload = df.columns
    per_load = (df.groupBy(*keys, F.col(load_col).alias("load_date"))
                .agg(F.max(ranking_struct(order, payload)).alias("_r")))
    running = Window.partitionBy(*keys).orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_load.withColumn("_r", F.max("_r").over(running))
            .select("load_date", *unpack("_r", payload)))


def state_as_of(df: DataFrame, keys: Sequence[str], as_of: F.Column,
                load_col: str = "ingestion_date",
                order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """``latest_per_key`` over the rows landed on or before a given day."""
    return latest_per_key(df.filter(F.col(load_col) <= as_of), keys, order)
