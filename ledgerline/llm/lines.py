"""Removal of lines that recur across documents, with an index that grows batch by batch.

The index is a set of *runs*: Parquet folders sorted by line hash, each with the number of
documents that hold a line and the largest id among them.  A batch adds a run of its own at
level 0; when a level has FANOUT runs they are merged into one of the next level, so a
line is rewritten only as often as there are levels.  Documents are then anti-joined with
the runs.  Lines that differ in case of A-Z or in white space at their ends are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir

FANOUT = 3


def _key(line: bytes, least: int) -> bytes | None:
    line = line.strip().lower()              # of bytes: ASCII white space and letters only
    if len(line) < least or len(line.decode()) < least:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class LineRuns:
    """Levelled runs of line hashes in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.made = spark, folder, 0
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.made}"
        self.made += 1
        rows.groupBy("key").agg(F.sum("holders").alias("holders"), F.max("last").alias("last")) \
            .repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add the distinct lines (key, id) of documents that no earlier batch held."""
        self._write(lines.groupBy("key", "id").agg(F.lit(1).cast("long").alias("holders"), F.first("id").alias("last")), 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*runs), level + 1)
            level += 1

    def shared(self, documents: int) -> DataFrame:
        """Lines held by at least so many documents: key, holders and last."""
        runs = self.spark.read.parquet(*(run for level in self.levels for run in level))
        return runs.groupBy("key").agg(F.sum("holders").alias("holders"), F.max("last").alias("last")).where(F.col("holders") >= documents)


def long_lines(texts: DataFrame, row_id: str, text: str, least: int) -> DataFrame:
    """(key, id) of each distinct line of a text with at least ``least`` characters."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = [], []
            for i, t in enumerate(batch.column(1)):
                own = {_key(line, least) for line in (t.as_py() or b"").split(b"\n")} - {None}
                keys += own
                at += [i] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column(0).take(pa.array(at, pa.int64()))], ["key", "id"])

    kind = texts.schema[row_id].dataType.simpleString()
    return texts.select(F.col(row_id), F.col(text).cast("string").cast("binary")).mapInArrow(find, f"key binary, id {kind}")


def drop_shared_lines(texts: DataFrame, row_id: str, text: str, least: int = 40, documents: int = 5, batches: int = 4) -> DataFrame:
    """Drop each long line that many documents share from all of them but the last.

    A line of at least ``least`` characters found under at least ``documents`` ids stays
    only where ``row_id`` is the largest of them; there all its repeats stay.  The texts pass
    through the index in ``batches`` parts by id.  Every row and column is kept; added are
    ``kept_text``, ``n_lines`` before dropping, and ``n_dropped``.  A null text is one empty
    line; rows with a null id count as one document with the least id.
    """
    spark = texts.sparkSession
    folder = work_dir(spark, "line-runs")
    lines = long_lines(texts, row_id, text, least)
    lines.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    stored = spark.read.schema(lines.schema.add("batch", "integer")).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for batch in range(batches):
        runs.add(stored.where(F.col("batch") == batch).drop("batch"))
    drops = (stored.drop("batch").join(runs.shared(documents), "key")
             .where(~F.col("id").eqNullSafe(F.col("last")))
             .groupBy("id").agg(F.collect_set("key").alias("_drops")).withColumnRenamed("id", "_id"))

    def cut(column: pa.Array, drops: pa.Array) -> pa.Array:
        kept, total, dropped = [], [], []
        for t, gone in zip(column, drops):
            lines = (t.as_py() or b"").split(b"\n")
            gone = set(gone.as_py() or ())
            stay = [line for line in lines if _key(line, least) not in gone] if gone else lines
            kept.append(b"\n".join(stay))
            total.append(len(lines))
            dropped.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                          ["kept_text", "n_lines", "n_dropped"])

    cut_lines = F.arrow_udf(cut, "kept_text string, n_lines long, n_dropped long")
    return (texts.join(drops, F.col(row_id).eqNullSafe(F.col("_id")), "left")
            .withColumn("_cut", cut_lines(F.col(text).cast("string").cast("binary"), "_drops")).select(*(texts[c] for c in texts.columns), "_cut.*"))
