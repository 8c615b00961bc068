"""From raw documents to training shards.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and the
folder with the labels and benchmark tables.  Stages are stored between each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import leaks, neardup, queries, sharding
from ledgerline.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return queries.judged(spark, docs, folder).where("verdict.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by four fifths of their shingles; of repeated rows, one."""
    groups = neardup.group_near_duplicates(docs, "doc_id", "text", percent=80).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    single = docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").withColumn("_text", F.xxhash64("text"))
    return single.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = leaks.find_passages(docs, "doc_id", "text", tests, "item_id", "text")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated as often as the target weights of languages ask for."""
    return queries.mixed(spark, docs, folder).where("mix.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``shard`` and ``slot``, in shards of near equal bytes."""
    return sharding.assign_shards(docs, F.octet_length("text") + 16, F.col("text"), F.col("doc_id"), queries.SHARDS)


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("benchmark passages", drop_leaks),
          ("mixing", mix_languages), ("sharding", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
