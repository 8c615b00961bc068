"""The quality gate between bronze and silver: records that break a rule of severity ERROR are set apart.

Each source is read once and each record judged by all of its rules in that pass.  Only UNIQUE
rules need other records: values that occur more than once are found by counting, and then
looked up, so that a frequent value is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.schemas import SOURCE_SCHEMAS
from ledgerline.session import work_dir
from ledgerline.sources import tables

RULE = ("column_name", "rule_type", "rule_value", "severity")
BROKEN = f"array<struct<{', '.join(f'{c}: string' for c in RULE)}>>"


def declared_rules(rules: DataFrame, source: str) -> list[Row]:
    """The active rules of a source (a small control table), each once; those that can't be applied are left out."""
    columns = SOURCE_SCHEMAS[source].fieldNames()
    found = rules.where(F.col("is_active") & (F.col("source_table") == source)).select(*RULE).distinct().collect()
    return [r for r in found if r.column_name in columns
            and (r.rule_type in ("NOT_NULL", "UNIQUE") or r.rule_type == "RANGE" and r.rule_value)]


def judge_records(records: DataFrame, rules: list[Row]) -> DataFrame:
    """Add ``broken``, the rules that a record breaks, and ``quarantined``, whether one of them is of severity ERROR."""
    columns = records.columns
    repeated = {}
    for name in sorted({r.column_name for r in rules if r.rule_type == "UNIQUE"}):
        mark = repeated[name] = f"_repeated_{name}"
        again = (records.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_value")).count()
                 .where("count > 1").select("_value", F.lit(True).alias(mark)))
        records = records.join(again, F.col(name) == F.col("_value"), "left").drop("_value")

    def breaks(rule: Row) -> Column:
        value = F.col(rule.column_name)
        if rule.rule_type == "NOT_NULL":
            return value.isNull()
        if rule.rule_type == "UNIQUE":
            return F.col(repeated[rule.column_name]).isNotNull()
        return value.isNotNull() & ~F.expr(rule.rule_value)

    marks = [F.when(breaks(r), F.struct(*(F.lit(r[c]).cast("string").alias(c) for c in RULE))) for r in rules]
    broken = F.array_compact(F.array(*marks)).cast(BROKEN) if marks else F.array().cast(BROKEN)
    return (records.withColumn("broken", broken).withColumn("quarantined", F.exists("broken", lambda r: F.coalesce(r["severity"] == "ERROR", F.lit(False))))
            .select(*columns, "broken", "quarantined"))


def pass_gate(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Judge the latest row of each key of every source, and write it to one of two tables.

    ``root/clean/<source>`` gets the records that may go on, ``root/quarantine/<source>`` the others,
    both as they are.  Returns one row for each record and rule that it breaks.
    """
    rules, out = tables.read_table(spark, folder, "quality_rules"), None
    for source, schema in SOURCE_SCHEMAS.items():
        key = schema.fieldNames()[0]
        latest = latest_per_key(tables.read_table(spark, folder, source), [key])
        judged_path = f"{root}/judged/{source}"
        judge_records(latest, declared_rules(rules, source)).write.partitionBy("quarantined").parquet(judged_path)
        judged = spark.read.schema(f"{latest._jdf.schema().toDDL()}, broken {BROKEN}, quarantined boolean").parquet(judged_path)
        for name, part in (("clean", ~F.col("quarantined")), ("quarantine", F.col("quarantined"))):
            judged.where(part).select(*latest.columns).write.parquet(f"{root}/{name}/{source}")
        report = judged.select(F.lit(source).alias("source_table"), F.col(key).cast("string").alias("record_key"), "quarantined",
                               F.explode("broken").alias("r")).select("source_table", "record_key", "r.*", "quarantined")
        out = report if out is None else out.unionByName(report)
    return out


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The rules that current records break, and which records are set apart for it."""
    return pass_gate(spark, folder, work_dir(spark, "gate"))
