"""The daily transaction summary, kept up to date by what changed in the fact table.

A load moves transactions between groups, a day and a channel each, or changes their amounts.  So a
changed transaction takes its old value out of one group and adds its new value to another, and no
other group needs a look.  The log of these changes tells which reported totals were restated, and when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from ledgerline.functions.money import to_money
from ledgerline.functions.times import utc_date
from ledgerline.operators.latest import states_by_load
from ledgerline.plans import silver
from ledgerline.plans.history import activation_day, last_load_day, load_days
from ledgerline.schemas import DAILY_TRANSACTION_SUMMARY, MONEY, Layout
from ledgerline.session import work_dir
from ledgerline.sources import tables
from ledgerline.sources.store import Change, StoredTable, TableStore, days_of, join_null_safe
from ledgerline.streaming.events import first_accepted

GROUP = ("transaction_date", "channel")
#: A folder for each day, so that a load rewrites the days it concerns and no others.
SUMMARY = StoredTable("daily_transaction_summary", DAILY_TRANSACTION_SUMMARY, GROUP, Layout("summary_day", ("channel",)),
                      lambda: F.col("transaction_date"))
LOG_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("transaction_date", T.DateType()), T.StructField("channel", T.StringType()),
    T.StructField("total_transactions", T.LongType()), T.StructField("total_amount", MONEY),
    T.StructField("previous_transactions", T.LongType()), T.StructField("previous_amount", MONEY)])
LOG = StoredTable("daily_summary_changes", LOG_SCHEMA, ("load_date", *GROUP), Layout("load_month", ("load_date", *GROUP)),
                  lambda: F.trunc("load_date", "month"))


def _value(ts: str) -> Column:
    """What the summary takes from a fact row."""
    return F.struct(utc_date(ts).alias("transaction_date"), F.col("channel"), to_money("amount").alias("amount"))


def fact_changes(txns: DataFrame, accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Each change of a transaction's fact row that concerns the summary: ``load_date``, ``old`` and ``new``.

    A row is looked at only at loads that can change it: when a version of the transaction lands, when
    its account becomes known, and when an event of it becomes visible.  Rows that leave the source
    stay in the fact table as they were.  A transaction has at most one row for each load in a window.
    """
    per_id = Window.partitionBy("transaction_id").orderBy("load_date")
    known = accounts.groupBy("account_id").agg(F.min("ingestion_date").alias("known_from"))
    versions = (states_by_load(txns, ["transaction_id"]).withColumn("until", F.lead("load_date").over(per_id))
                .join(known, "account_id", "left")
                .select(F.col("transaction_id").cast("string").alias("transaction_id"), "load_date", "until", "known_from",
                        _value("transaction_ts").alias("value")))
    at_once = F.coalesce(F.col("known_from") <= F.col("load_date"), F.lit(False))
    landing = versions.select("transaction_id", "load_date", F.struct(at_once.alias("present"), "value").alias("batch"))
    later = (versions.where((F.col("known_from") > F.col("load_date")) & (F.col("until").isNull() | (F.col("known_from") < F.col("until"))))
             .select("transaction_id", F.col("known_from").alias("load_date"), F.struct(F.lit(True).alias("present"), "value").alias("batch")))

    kept = first_accepted(messages)
    day, first_load = activation_day(load_days(txns, accounts), "publish_ts")
    visible = silver.stream_feed(kept.withColumn("day", day).join(first_load, "day"), ["load"])
    events = visible.select("transaction_id", F.col("load").alias("load_date"), silver.fact_rank().alias("event"))

    points = (landing.unionByName(later).unionByName(events, allowMissingColumns=True)
              .groupBy("transaction_id", "load_date").agg(F.max("batch").alias("batch"), F.max("event").alias("event")))
    so_far = per_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = (points.withColumn("batch", F.last("batch", ignorenulls=True).over(so_far)).withColumn("event", F.max("event").over(so_far))
              .select("transaction_id", "load_date", F.when(F.col("batch.present"), F.col("batch.value")).when(
                  F.col("event").isNotNull(), F.struct(utc_date("event.transaction_ts").alias("transaction_date"), "event.channel", "event.amount"))
                  .alias("new")))
    return (source.where(F.col("new").isNotNull()).withColumn("old", F.lag("new").over(per_id))
            .where(~F.col("new").eqNullSafe(F.col("old"))).select("load_date", "old", "new"))


def summary_changes(changes: DataFrame) -> DataFrame:
    """The groups whose totals differ after a load, with the totals before and after it.

    ``changes`` holds all changes since the first load.  They are added up by load and group before the
    running totals, so a group has at most one row for each load in a window.
    """
    def part(value: str, sign: int):
        amount = F.col(f"{value}.amount")
        return F.struct(F.col(value).isNotNull().alias("_is"), F.col(f"{value}.transaction_date"), F.col(f"{value}.channel"),
                        F.lit(sign).alias("rows"), (F.lit(sign) * amount.isNotNull().cast("int")).alias("valued"),
                        (amount if sign > 0 else -amount).cast(MONEY).alias("amount"))

    zero = F.lit(0).cast(MONEY)
    moved = (changes.select("load_date", F.inline(F.array(part("new", 1), part("old", -1)))).where("_is")
             .groupBy("load_date", *GROUP).agg(F.sum("rows").alias("rows"), F.sum("valued").alias("valued"),
                                               F.coalesce(F.sum("amount"), zero).cast(MONEY).alias("amount")))
    by_load = Window.partitionBy(*GROUP).orderBy("load_date")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moved.select("load_date", *GROUP, F.sum("rows").over(so_far).alias("total_transactions"),
                          F.when(F.sum("valued").over(so_far) > 0, F.sum("amount").over(so_far)).cast(MONEY).alias("total_amount"))
    return (totals.withColumn("previous_transactions", F.coalesce(F.lag("total_transactions").over(by_load), F.lit(0).cast("long")))
            .withColumn("previous_amount", F.lag("total_amount").over(by_load))
            .where((F.col("total_transactions") != F.col("previous_transactions"))
                   | ~F.col("total_amount").eqNullSafe(F.col("previous_amount")))
            .select(*LOG_SCHEMA.fieldNames()))


def refresh_summary(store: TableStore, log: DataFrame) -> Change:
    """Bring the stored summary up to the newest load in ``log``, and keep the log beside it.

    ``log`` holds the changes of one or more loads that follow those already stored, and is read several
    times.  Only days with a changed group are written; a group without transactions goes.  Both tables
    change in one commit.
    """
    base, names = store.current(), SUMMARY.schema.fieldNames()
    newest = log.groupBy(*GROUP).agg(F.max_by(F.struct("total_transactions", "total_amount"), "load_date").alias("_t")).select(*GROUP, "_t.*")
    days = days_of(SUMMARY, newest)
    others = join_null_safe(store.read(SUMMARY, base, days).select(*names), newest.select(*GROUP), GROUP, "left_anti")
    change = store.replace(SUMMARY, others.unionByName(newest.where("total_transactions > 0")), base, days)
    store.commit(base, {LOG.name: store.append(LOG, log, base).days, SUMMARY.name: change.days})
    return change


def daily_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Every restated total of the daily summary, load by load.

    The summary is first stored as of the load before the last and then refreshed by the last load.
    """
    txns, accounts = tables.transactions(spark, folder), tables.accounts(spark, folder)
    root = work_dir(spark, "daily-summary")
    summary_changes(fact_changes(txns, accounts, tables.messages(spark, folder))).write.parquet(f"{root}/computed")
    log, last = spark.read.parquet(f"{root}/computed"), F.lit(last_load_day(load_days(txns, accounts)))
    store = TableStore(spark, f"{root}/tables")
    for loads in (log.where(F.col("load_date") < last), log.where(F.col("load_date") == last)):
        refresh_summary(store, loads)
    return store.read(LOG).select(*LOG_SCHEMA.fieldNames())
