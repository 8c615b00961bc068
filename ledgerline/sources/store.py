"""Tables that are kept between runs and change together.

A store holds each table as folders, one or more for each day of its layout.  Runs only add
folders.  Which folders count is listed in *commits*, small numbered files; the newest one is the
state of all tables.  So readers see a run whole or not at all, a run that fails leaves
everything as it was, and a day that didn't change keeps its folder from commit to commit.

One writer works on a store at a time: a commit on top of an outdated one is refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from ledgerline.functions.rows import differs_null_safe
from ledgerline.schemas import Layout
from ledgerline.sources.tables import path_exists


@dataclass(frozen=True)
class StoredTable:
    """What a store needs to know of a table: its columns, its key, and how it is laid out.

    ``day`` computes the partition value that the layout names.  ``stamps`` are columns that tell of
    the run and not of the row: a row that differs only there counts as unchanged.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    layout: Layout
    day: Callable[[], Column]
    stamps: tuple[str, ...] = ()
    day_type: T.DataType = T.DateType()


@dataclass(frozen=True)
class Change:
    """What a write did to a table: its new folders by day, and how many keys are new or have new values."""

    days: dict[str, list[str]]
    added: int = 0
    changed: int = 0


@dataclass(frozen=True)
class Commit:
    """A state of all tables: folders by table and day, and what the run noted for the next one."""

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class StaleCommit(Exception):
    """Another run has committed since this one began."""


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys, NULL equal to NULL; the right side's keys are named ``_key0`` and so on."""
    right = right.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(keys)})
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & left[k].eqNullSafe(right[f"_key{i}"])
    return left.join(right, match, how)


def days_of(table: StoredTable, rows: DataFrame) -> set[str]:
    """The days under which a table stores rows, named as in a commit; no more than there are calendar days."""
    return _days(rows.select(table.day().cast(table.day_type).alias(table.layout.partition)), table)


class TableStore:
    """The tables below ``root``, a folder on storage that all machines share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _names(self, path: str) -> list[str]:
        if not path_exists(self.spark, path):
            return []
        system, where = self._file_system(path)
        return sorted(s.getPath().getName() for s in system.listStatus(where))

    def current(self) -> Commit:
        """The newest commit, or an empty one."""
        names = [n for n in self._names(f"{self.root}/commits") if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return Commit()
        system, where = self._file_system(f"{self.root}/commits/{names[-1]}")
        stream = system.open(where)
        try:
            return Commit(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def commit(self, base: Commit, changes: dict[str, dict[str, list[str]]], notes: dict[str, str] | None = None) -> Commit:
        """Make ``changes`` to ``base`` the current state: new folders for days of tables, none for a day that is gone."""
        if self.current().number != base.number:
            raise StaleCommit(f"commit {base.number} is no longer the newest one in {self.root}")
        tables = dict(base.tables)
        for name, days in changes.items():
            tables[name] = {day: folders for day, folders in ({**tables.get(name, {}), **days}).items() if folders}
        new = Commit(base.number + 1, tables, {**base.notes, **(notes or {})})
        draft = f"{self.root}/commits/.{uuid.uuid4().hex}"
        system, where = self._file_system(draft)
        stream = system.create(where, False)
        stream.write(bytearray(json.dumps(new.__dict__).encode()))
        stream.close()
        if not system.rename(where, self._file_system(f"{self.root}/commits/{new.number:09d}.json")[1]):
            raise StaleCommit(f"commit {new.number} exists in {self.root}")
        return new

    def read(self, table: StoredTable, at: Commit | None = None, days: Iterable[str] | None = None) -> DataFrame:
        """A table with its partition column; a filter on that column reads only the folders it needs.

        ``days`` limits the read to some days, named as in the commit.
        """
        held = (at or self.current()).tables.get(table.name, {})
        folders = [f for day in (held if days is None else set(days) & held.keys()) for f in held[day]]
        schema = T.StructType([*table.schema.fields, T.StructField(table.layout.partition, table.day_type)])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table.name}").parquet(
            *(f"{self.root}/{table.name}/{f}" for f in folders)).select(*schema.fieldNames())

    def write(self, table: StoredTable, rows: DataFrame, days: set[str], unsure: Iterable[str] = ()) -> dict[str, list[str]]:
        """Write rows to new folders, which nobody reads before a commit names them.

        Returns the folders of ``days``, which have rows, and of those days in ``unsure`` that turn out to.
        """
        written = self._write(table, rows)[0]
        return {day: written[day] for day in days | (set(unsure) & written.keys())}

    def _write(self, table: StoredTable, rows: DataFrame) -> tuple[dict[str, list[str]], int]:
        """The new folders of rows by day, and how many rows they hold.

        A day's rows are clustered as the layout says.  As nothing is visible yet, tasks write
        straight to the final folder.
        """
        part, target, seen = table.layout.partition, f"write=w{uuid.uuid4().hex}", Observation()
        order = [part, *table.layout.cluster]
        (self._laid_out(table, rows).repartitionByRange(*order).sortWithinPartitions(*order)
         .observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(part).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .parquet(f"{self.root}/{table.name}/{target}"))
        written = {day: [f"{target}/{day}"] for day in self._names(f"{self.root}/{table.name}/{target}") if day.startswith(f"{part}=")}
        return written, seen.get["rows"] if written else 0

    @contextmanager
    def _drafts(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Keeps rows that are used several times in files, in as few parts as their size asks for, until the end of the block."""
        root = f"{self.root}/drafts/d{uuid.uuid4().hex}"

        def keep(rows: DataFrame) -> DataFrame:
            path = f"{root}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            return self.spark.read.schema(rows.schema).parquet(path)

        try:
            yield keep
        finally:
            system, where = self._file_system(root)
            system.delete(where, True)

    def append(self, table: StoredTable, rows: DataFrame, at: Commit) -> Change:
        """Add rows to a table; days keep the folders they have."""
        held = at.tables.get(table.name, {})
        written, added = self._write(table, rows)
        return Change({day: held.get(day, []) + folders for day, folders in written.items()}, added)

    def upsert(self, table: StoredTable, rows: DataFrame, at: Commit) -> Change:
        """Insert rows with new keys and replace those whose values differ; write only the days concerned.

        ``rows`` holds each key once.  First only keys and days of the table are read, to find the
        days to compare, as a row may move from one day to another.
        """
        if not at.tables.get(table.name):
            return Change(*self._write(table, rows))
        keys, part, held = list(table.keys), table.layout.partition, self.read(table, at)
        with self._drafts() as keep:
            new = keep(self._laid_out(table, rows))
            moving = join_null_safe(held.select(*keys, part), new.select(*keys), keys, "left_semi")
            days = _days(new.select(part).unionByName(moving.select(part)), table)
            delta = keep(self._compare(table, new, held.where(_day(table).isin(*days))).where("_is_new or _differs"))
            found = delta.agg(F.count_if("_is_new").alias("added"), F.count_if("_differs").alias("changed"),
                              F.array_union(F.collect_set(_day(table)), F.collect_set("_from")).alias("days")).first()
            if not found.days:
                return Change({})
            kept = join_null_safe(held.where(_day(table).isin(*found.days)), delta.select(*keys), keys, "left_anti")
            written, _ = self._write(table, kept.unionByName(delta.select(*kept.columns)))
            return Change({day: written.get(day, []) for day in found.days}, found.added, found.changed)

    def replace(self, table: StoredTable, rows: DataFrame, at: Commit, days: Iterable[str] = ()) -> Change:
        """Give the days of ``rows``, and ``days`` besides, exactly these rows; days that have them already keep their folders."""
        written, count = self._write(table, rows)
        held = (written.keys() | set(days)) & at.tables.get(table.name, {}).keys()
        if not held:
            return Change(written, count)
        new, old = self.read(table, Commit(tables={table.name: written})), self.read(table, at, held)
        found = self._compare(table, new, old).agg(
            F.count_if("_is_new").alias("added"), F.count_if("_differs").alias("changed"),
            F.collect_set(F.when(F.col("_is_new") | F.col("_differs"), _day(table))).alias("days")).first()
        differing = set(found.days) | _days(join_null_safe(old, new.select(*table.keys), list(table.keys), "left_anti"), table)
        return Change({day: written.get(day, []) for day in differing}, found.added, found.changed)

    def compact(self, table: StoredTable, at: Commit) -> Change:
        """Give each day that lies in several folders a single one, with the same rows in clustered order."""
        scattered = {day for day, folders in at.tables.get(table.name, {}).items() if len(folders) > 1}
        return Change(self.write(table, self.read(table, at, scattered), scattered) if scattered else {})

    def _laid_out(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        return rows.select(*table.schema.fieldNames(), table.day().cast(table.day_type).alias(table.layout.partition))

    def _compare(self, table: StoredTable, new: DataFrame, old: DataFrame) -> DataFrame:
        """New rows with whether their key is new, whether values differ, and the day they are stored under."""
        names = [c for c in table.schema.fieldNames() if c not in table.keys + table.stamps]
        held = old.select(*table.keys, F.struct(F.lit(0), *names).alias("_old"), _day(table).alias("_from"))
        found = join_null_safe(new, held, list(table.keys), "left")
        differs = differs_null_safe([F.col(c) for c in names], [F.col(f"_old.{c}") for c in names])
        return found.select(*new.columns, "_from", F.col("_old").isNull().alias("_is_new"), (F.col("_old").isNotNull() & differs).alias("_differs"))


def _day(table: StoredTable) -> Column:
    """The folder name of a row's day."""
    value = F.coalesce(F.col(table.layout.partition).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return F.concat(F.lit(f"{table.layout.partition}="), value)


def _days(rows: DataFrame, table: StoredTable) -> set[str]:
    """The days of rows, of which there are no more than calendar days."""
    return {r[0] for r in rows.select(_day(table)).distinct().collect()}
