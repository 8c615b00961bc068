"""Data-quality rules: NOT_NULL, UNIQUE and RANGE from the declared rule
table, and foreign-key checks between the source tables.

All rules on one table are evaluated in a single aggregation pass over that
table; only one result row per table reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.functions.times import lit_instant
from ledgerline.schemas import QUALITY_RESULT, SOURCE_SCHEMAS
from ledgerline.session import work_dir
from ledgerline.sources import tables

RULE_TYPES = ("NOT_NULL", "UNIQUE", "RANGE")


def _metrics(rule, df: DataFrame, i: int) -> list[Column] | None:
    cols = df.columns
    if rule.column_name not in cols or rule.rule_type not in RULE_TYPES:
        return None
    c = F.col(rule.column_name)
    if rule.rule_type == "NOT_NULL":
        return [F.count(F.lit(1)).alias(f"c{i}"), F.count_if(c.isNull()).alias(f"v{i}")]
    if rule.rule_type == "UNIQUE":
        return [F.count(c).alias(f"c{i}"),
                (F.count(c) - F.count_distinct(c)).alias(f"v{i}")]
    if not rule.rule_value:
        return None
    try:
        predicate = F.expr(rule.rule_value)
        df.select(predicate).schema
    except Exception:
        return None
    return [F.count(c).alias(f"c{i}"), F.count_if(c.isNotNull() & ~predicate).alias(f"v{i}")]


def evaluate_rules(spark: SparkSession, rules: DataFrame, folder: str,
                   rule_types: tuple[str, ...] | None = None) -> DataFrame:
    """One result row per active rule (repeats stay): rows checked and
    violations; NULL for an unknown table, column, type or predicate."""
    active = rules.filter("is_active")
    if rule_types is not None:
        active = active.filter(F.col("rule_type").isin(*rule_types))
    listed = active.collect()
    results: dict[int, tuple] = {}
    by_table: dict[str, list[int]] = {}
    for i, r in enumerate(listed):
        by_table.setdefault(r.source_table, []).append(i)
    for table, idx in by_table.items():
        if table not in SOURCE_SCHEMAS or not tables.table_exists(spark, folder, table):
            continue
        df = tables.read_table(spark, folder, table)
        exprs = []
        for i in idx:
            m = _metrics(listed[i], df, i)
            if m:
                exprs.extend(m)
        if not exprs:
            continue
        row = df.agg(*exprs).first().asDict()
        for i in idx:
            if f"c{i}" in row:
                results[i] = (row[f"c{i}"], row[f"v{i}"])
    out = [(r.source_table, r.column_name, r.rule_type, r.severity,
            *results.get(i, (None, None))) for i, r in enumerate(listed)]
    return spark.createDataFrame(out, QUALITY_RESULT)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "quality_rules")


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts for every active NOT_NULL rule."""
    return evaluate_rules(spark, _rules(spark, folder), folder, ("NOT_NULL",))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per value for every active UNIQUE rule."""
    return evaluate_rules(spark, _rules(spark, folder), folder, ("UNIQUE",))


def dq_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing the stored predicate of every active RANGE rule."""
    return evaluate_rules(spark, _rules(spark, folder), folder, ("RANGE",))


def dq_rules_run(spark: SparkSession, folder: str,
                 run_ts: dt.datetime | str = "2026-01-01T10:00:00Z") -> DataFrame:
    """Every active rule evaluated in one run, stored with the run time."""
    res = evaluate_rules(spark, _rules(spark, folder), folder)
    res = res.withColumn("passed", F.when(F.col("violations").isNotNull(),
                                          F.col("violations") == 0))
    path = work_dir(spark, "quality")
    res.withColumn("run_ts", lit_instant(run_ts)).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("run_ts")


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key, and those whose key has no parent.

    Children are first counted per key (a partial aggregation, so a key
    holding a large share of rows is reduced before the shuffle); the join
    against the parent's distinct keys is then one row per key on each side.
    """
    per_key = (child.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("_n")))
    parents = (parent.select(F.col(parent_key).alias(key)).distinct()
               .withColumn("_has_parent", F.lit(True)))
    j = per_key.join(parents, key, "left")
    return j.agg(F.sum("_n").alias("rows_checked"),
                 F.sum(F.when(F.col("_has_parent").isNull(), F.col("_n")).otherwise(0))
                 .alias("violations"))


def dq_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without a known customer, transactions without a known account."""
    cust, acc, txn = (tables.customers(spark, folder), tables.accounts(spark, folder),
                      tables.transactions(spark, folder))
    checks = [("account_changes", "customer_id", acc, cust),
              ("txn_changes", "account_id", txn, acc)]
    out = None
    for table, col, child, parent in checks:
        part = orphan_counts(child, col, parent, col).select(
            F.lit(table).alias("source_table"), F.lit(col).alias("column_name"),
            F.lit("FOREIGN_KEY").alias("rule_type"), F.lit("ERROR").alias("severity"),
            F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out
