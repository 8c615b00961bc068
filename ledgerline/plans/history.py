"""History as each daily load saw it, computed in one pass instead of one
job per load.

A key's state changes only at loads that landed rows for it, so each state
holds over an interval of load days.  Expanding intervals to the load days
they cover gives per-load snapshots; closed-form interval arithmetic gives
per-key milestones (first appearance, last change) without expanding.

The set of load days is bounded by the calendar (one per day), so it is the
only side that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.money import to_money
from ledgerline.functions.times import lit_date, load_time, open_end, utc_date
from ledgerline.operators.asof import asof_join
from ledgerline.operators.latest import deal_by_key, states_by_load
from ledgerline.plans.silver import account_states, customer_states
from ledgerline.sources import tables
from ledgerline.streaming.events import first_accepted


def load_days(*frames: DataFrame) -> DataFrame:
    """Distinct load days (ingestion days) of the given change tables."""
    days = None
    for f in frames:
        d = f.select(F.col("ingestion_date").alias("load_date"))
        days = d if days is None else days.unionByName(d)
    return days.distinct()


def last_load_day(days: DataFrame):
    """The latest load day (one small aggregation)."""
    return days.agg(F.max("load_date")).first()[0]


def expand_to_loads(states: DataFrame, key: str, days: DataFrame, last=None) -> DataFrame:
    """Repeat each key state on every load day from its own load until the
    key's next load with rows (exclusive), or the last load day."""
    last = last if last is not None else last_load_day(days)
    nxt = F.lead("load_date").over(Window.partitionBy(key).orderBy("load_date"))
    until = F.coalesce(F.date_sub(nxt, 1), F.lit(last))
    spread = (states.withColumn("_until", until)
              .withColumn("as_of", F.explode(F.sequence("load_date", "_until")))
              .drop("_until"))
    return spread.join(F.broadcast(days.withColumnRenamed("load_date", "as_of")), "as_of")


def account_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Balance of every known account at each daily load."""
    accounts = tables.accounts(spark, folder)
    states = states_by_load(accounts, ["account_id"])
    out = expand_to_loads(states, "account_id", load_days(accounts))
    return out.select(F.col("as_of").alias("balance_date"), "account_id", "customer_id",
                      to_money("balance").alias("balance"))


# What happened earlier counts as of this day, so events from before the first
# load belong to the first load.
EPOCH = "1970-01-01"


def _first_load_on_or_after(days: DataFrame) -> DataFrame:
    """Map every calendar day from EPOCH to the last load day to the first load
    day on or after it (a calendar-bounded table)."""
    span = days.agg(F.least(F.min("load_date"), lit_date(EPOCH)).alias("lo"), F.max("load_date").alias("hi"))
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = cal.join(days.withColumn("day", F.col("load_date")), "day", "left")
    # From the last day back, the smallest load day so far: a running minimum, computed once a day.
    w = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("day", F.min("load_date").over(w).alias("load"))


def fact_upsert_replay(spark: SparkSession, folder: str) -> DataFrame:
    """When each transaction id first entered the fact table over the daily
    loads, from which feed, and how it ended.

    Batch presence: a transaction version (its rows as of a load) is in the
    fact source from the later of its own load and its account's first load,
    until the transaction's next version.  Stream presence: from the first
    load whose 10:00 run follows the kept message's publish time.  Batch
    wins where both are present.
    """
    txns, accounts = tables.transactions(spark, folder), tables.accounts(spark, folder)
    days = load_days(txns, accounts)
    last_load = last_load_day(days)
    prev_load = days.select(
        "load_date", F.lag("load_date").over(Window.orderBy("load_date")).alias("prev_load"))

    known = accounts.groupBy("account_id").agg(F.min("ingestion_date").alias("known_from"))
    versions = states_by_load(txns, ["transaction_id"]).select(
        "transaction_id", "load_date", "account_id")
    versions = versions.withColumn(
        "until", F.lead("load_date").over(Window.partitionBy("transaction_id").orderBy("load_date")))
    present = (versions.join(known, "account_id", "inner")
               .withColumn("start", F.greatest("load_date", "known_from"))
               .filter(F.col("until").isNull() | (F.col("start") < F.col("until"))))
    present = present.join(F.broadcast(prev_load.withColumnRenamed("load_date", "until")),
                           "until", "left")
    batch = (present.groupBy("transaction_id")
             .agg(F.min("start").alias("batch_first"),
                  F.max(F.when(F.col("until").isNull(), F.lit(last_load))
                        .otherwise(F.col("prev_load"))).alias("batch_last"))
             .select(F.col("transaction_id").cast("string").alias("transaction_id"),
                     "batch_first", "batch_last"))

    kept = first_accepted(tables.messages(spark, folder)).groupBy("transaction_id").agg(
        F.min("publish_ts").alias("first_publish"))
    pub_day = utc_date("first_publish")
    after = F.greatest(lit_date(EPOCH), F.when(F.col("first_publish") < load_time(pub_day), pub_day)
                       .otherwise(F.date_add(pub_day, 1)))
    stream = (kept.withColumn("day", after)
              .join(F.broadcast(_first_load_on_or_after(days)), "day", "inner")
              .select("transaction_id", F.col("load").alias("stream_first")))

    both = batch.join(stream, "transaction_id", "full")
    b_first, s_first = F.col("batch_first"), F.col("stream_first")
    first = F.least(b_first, s_first)
    batch_at_end = F.col("batch_last") == F.lit(last_load)
    ends = F.when(s_first.isNotNull(), F.lit(last_load)).otherwise(F.col("batch_last"))
    return both.select(
        "transaction_id", first.alias("first_load"),
        F.when(b_first.isNotNull() & (s_first.isNull() | (b_first <= s_first)), "BATCH")
        .otherwise("STREAMING").alias("first_source"),
        F.when(F.coalesce(batch_at_end, F.lit(False)) | s_first.isNull(), "BATCH")
        .otherwise("STREAMING").alias("final_source"),
        load_time(ends).alias("silver_load_ts"))


def activation_day(days: DataFrame, ts_col: str) -> tuple[F.Column, DataFrame]:
    """The first load whose 10:00 run comes after an instant: its calendar day
    (the instant's day before 10:00, else the next day) mapped to the first
    load day on or after it."""
    d = utc_date(ts_col)
    day = F.greatest(lit_date(EPOCH), F.when(F.col(ts_col) < load_time(d), d).otherwise(F.date_add(d, 1)))
    return day, F.broadcast(_first_load_on_or_after(days))


def _owner_ranges(accounts: DataFrame) -> DataFrame:
    """Who owns each account from ``load_date`` until before ``until`` (NULL: to the end).

    The first range starts on the day the account lands, so an account is known on
    a day exactly when a range covers it.
    """
    by_load = Window.partitionBy("account_id").orderBy("load_date")
    return (account_states(accounts).select("account_id", "load_date", "customer_id")
            .withColumn("_prev", F.lag(F.struct("customer_id")).over(by_load))
            .filter(~F.struct("customer_id").eqNullSafe(F.col("_prev")))
            .select("account_id", "load_date", "customer_id", F.lead("load_date").over(by_load).alias("until")))


def _batch_activity(txns: DataFrame, owners: DataFrame) -> DataFrame:
    """Times of batch transactions as (customer_id, x, next_x, ts): ``ts`` counts for
    the customer from load ``x`` until before load ``next_x`` (NULL: to the end).

    Only the latest time matters, so transactions are reduced to one row per account
    and days of validity before they meet the account's owners.  A busy account thus
    has no more rows than pairs of load days.
    """
    by_load = Window.partitionBy("transaction_id").orderBy("load_date")
    said = F.struct("account_id", "transaction_ts")
    versions = (states_by_load(deal_by_key(txns, "transaction_id", txns.count()), ["transaction_id"])
                .select("transaction_id", "load_date", "account_id", "transaction_ts")
                .withColumn("_prev", F.lag(said).over(by_load))
                .filter(~said.eqNullSafe(F.col("_prev")))
                .withColumn("v_until", F.lead("load_date").over(by_load)))
    latest = (versions.groupBy("account_id", F.col("load_date").alias("v_from"), "v_until")
              .agg(F.max("transaction_ts").alias("ts")))
    return (latest.join(owners, "account_id")
            .select("customer_id", F.greatest("v_from", "load_date").alias("x"),
                    F.least("v_until", "until").alias("next_x"), "ts")
            .filter(F.col("next_x").isNull() | (F.col("x") < F.col("next_x"))))


def _streamed_activity(messages: DataFrame, txns: DataFrame, owners: DataFrame, days: DataFrame,
                       last) -> DataFrame:
    """The same for every transaction id that the stream names.

    Such a transaction's fact row can change only on its own load days, the day
    its account first lands, the days its account changes owner, and the
    days a streamed copy becomes visible.  At those change points the row's
    (customer, time) is resolved; it holds until the next one.
    """
    w_t = Window.partitionBy("transaction_id").orderBy("x")
    kept = first_accepted(messages)
    named = kept.select("transaction_id").distinct().hint("shuffle_hash")
    landed = txns.withColumn("transaction_id", F.col("transaction_id").cast("string"))
    versions = states_by_load(landed.join(named, "transaction_id", "left_semi"), ["transaction_id"]).select(
        "transaction_id", F.col("load_date").alias("x"), "account_id",
        F.col("transaction_ts").alias("batch_ts"))

    # Change points: the transaction's own load days, the days its version's
    # account lands or changes owner, and the days a streamed copy shows.
    v_next = versions.withColumn("v_until", F.lead("x").over(w_t))
    at_owner = (v_next.join(owners.select("account_id", F.col("load_date").alias("o_day")),
                            "account_id")
                .filter((F.col("o_day") > F.col("x"))
                        & (F.col("v_until").isNull() | (F.col("o_day") < F.col("v_until"))))
                .select("transaction_id", F.col("o_day").alias("x")))
    act_day, first_load = activation_day(days, "event_ts")
    stream_rows = (kept.withColumn("day", act_day).join(first_load, "day")
                   .select("transaction_id", F.col("load").alias("x"),
                           F.struct(F.col("event_ts"), F.col("account_id"), F.col("customer_id"),
                                    F.col("transaction_type"), F.col("amount"),
                                    F.col("currency"), F.col("channel"), F.col("merchant"))
                           .alias("s")))
    version_t = "struct<account_id: bigint, batch_ts: timestamp>"
    tagged = (versions.select("transaction_id", "x",
                              F.struct("account_id", "batch_ts").cast(version_t).alias("_v"))
              .unionByName(at_owner, allowMissingColumns=True)
              .unionByName(stream_rows, allowMissingColumns=True))
    points = tagged.groupBy("transaction_id", "x").agg(F.max("_v").alias("_v"),
                                                       F.max("s").alias("s"))

    # At each point: the batch version in effect and the best stream copy
    # visible so far (windows per transaction: a handful of rows).
    upto = w_t.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = (points
                .withColumn("_v", F.last("_v", ignorenulls=True).over(upto))
                .withColumn("s", F.max("s").over(upto))
                .withColumn("next_x", F.lead("x").over(w_t))
                .select("transaction_id", "x", "next_x",
                        F.col("_v.account_id").alias("account_id"),
                        F.col("_v.batch_ts").alias("batch_ts"), "s",
                        load_time("x").alias("x_ts")))

    # Owner of the version's account at the point (bucketed as-of join: the
    # settlement account's many points spread over buckets).
    owner_ranges = owners.select(
        "account_id", F.col("customer_id").alias("owner"),
        load_time("load_date").alias("o_start"),
        F.coalesce(load_time("until"), open_end()).alias("o_end"))
    with_owner = asof_join(resolved, owner_ranges, "account_id", "x_ts", "o_start", "o_end",
                           ["owner"], horizon=load_time(F.lit(last)))
    batch_on = F.col("account_id").isNotNull() & F.col("has_version")
    segments = with_owner.select(
        "x", "next_x",
        F.when(batch_on, F.col("owner")).when(F.col("s").isNotNull(), F.col("s.customer_id"))
        .alias("customer_id"),
        F.when(batch_on, F.col("batch_ts")).when(F.col("s").isNotNull(), F.col("s.event_ts"))
        .alias("ts"))
    return segments.filter(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())


def customer_360_history(spark: SparkSession, folder: str) -> DataFrame:
    """The customer mart as each daily load would have written it.

    Loads are the landing days of the three change tables.  For each load,
    every customer known by then gets its latest name and KYC status, the
    count and total balance of the accounts whose latest row names it, and
    its latest transaction time in the fact table as of that load.

    Whatever changes a customer's row is first brought together per load: names,
    the +/- deltas that account states make, and transaction times.  Running totals
    are taken over these changes only; the rows that come out are repeated on the load
    days they hold for as the last step, so the many snapshot rows are never
    shuffled or sorted.
    """
    customers = tables.customers(spark, folder)
    accounts = tables.accounts(spark, folder)
    txns = tables.transactions(spark, folder)
    days = load_days(customers, accounts, txns)
    last = last_load_day(days)
    on_load_days = F.broadcast(days.withColumnRenamed("load_date", "as_of"))
    names = customer_states(customers).select(
        "customer_id", F.col("load_date").alias("as_of"),
        F.struct(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
                 "kyc_status").alias("profile"))

    # Account deltas: each account state adds itself to its owner and removes
    # the previous state from the previous owner.
    acc = account_states(accounts).select(
        "account_id", "load_date", "customer_id", to_money("balance").alias("balance"))
    w_a = Window.partitionBy("account_id").orderBy("load_date")
    acc = (acc.withColumn("p_owner", F.lag("customer_id").over(w_a))
           .withColumn("p_balance", F.lag("balance").over(w_a))
           .withColumn("p_exists", F.lag(F.lit(True)).over(w_a).isNotNull()))
    zero = F.lit(0).cast("decimal(38,9)")

    def delta(owner: str, balance: str, sign: int) -> F.Column:
        amount = F.coalesce(balance, zero)
        return F.struct(F.col(owner).alias("customer_id"), F.lit(sign).alias("d_n"),
                        (amount if sign > 0 else -amount).cast("decimal(38,9)").alias("d_bal"),
                        (sign * F.col(balance).isNotNull().cast("int")).alias("d_nn"))

    both = F.array(delta("customer_id", "balance", 1), F.when(F.col("p_exists"), delta("p_owner", "p_balance", -1)))
    deltas = (acc.select(F.col("load_date").alias("as_of"), F.inline(both))
              .filter(F.col("customer_id").isNotNull()))

    # Transaction times.  Those that end on the same day are cut where the next one
    # starts, each being the latest so far, so that they cover a day only once.
    owners = _owner_ranges(accounts)
    segments = (_batch_activity(txns, owners)
                .unionByName(_streamed_activity(tables.messages(spark, folder), txns, owners, days, last))
                .filter(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
                .groupBy("customer_id", "x", "next_x").agg(F.max("ts").alias("ts")))
    same_end = Window.partitionBy("customer_id", "next_x").orderBy("x")
    passing = F.col("next_x").isNotNull()
    times = (segments
             .withColumn("ts", F.max("ts").over(same_end))
             .withColumn("cut", F.coalesce(F.lead("x").over(same_end), "next_x"))
             .withColumn("as_of", F.explode(F.when(passing, F.sequence("x", "cut")).otherwise(F.array("x"))))
             .join(on_load_days, "as_of")
             .select("customer_id", "as_of", F.when(~passing, F.col("ts")).alias("p_ts"),
                     F.when(passing & (F.col("as_of") < F.col("cut")), F.col("ts")).alias("f_ts")))

    changes = (names.unionByName(deltas, allowMissingColumns=True)
               .unionByName(times, allowMissingColumns=True)
               .groupBy("customer_id", "as_of")
               .agg(F.max("profile").alias("profile"), F.max("p_ts").alias("p_ts"), F.max("f_ts").alias("f_ts"),
                    *[F.sum(c).alias(c) for c in ("d_n", "d_bal", "d_nn")]))
    by_day = Window.partitionBy("customer_id").orderBy("as_of")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = changes.select(
        "customer_id", F.col("as_of").alias("_from"), "f_ts",
        F.coalesce(F.date_sub(F.lead("as_of").over(by_day), 1), F.lit(last)).alias("_to"),
        F.last("profile", ignorenulls=True).over(so_far).alias("profile"),
        F.max("p_ts").over(so_far).alias("p_ts"),
        *[F.sum(F.coalesce(c, none)).over(so_far).alias(c)
          for c, none in (("d_n", F.lit(0)), ("d_bal", zero), ("d_nn", F.lit(0)))])
    rows = rows.filter(F.col("profile").isNotNull()).select(
        "_from", "_to", "customer_id", "profile.full_name", "profile.kyc_status",
        F.col("d_n").cast("bigint").alias("total_accounts"),
        F.when(F.col("d_nn") > 0, F.col("d_bal")).cast("decimal(38,9)").alias("total_balance"),
        F.greatest("p_ts", "f_ts").alias("last_transaction_ts"))
    return (rows.withColumn("as_of", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
            .join(on_load_days, "as_of").withColumnRenamed("as_of", "snapshot_date"))
