"""Named tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Change tables
are read under their declared schemas, so a column added at the source is
ignored and a missing one reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import SOURCE_SCHEMAS, TXN_MESSAGES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table; change tables and the message table under their schemas."""
    path = table_path(folder, name)
    if name in SOURCE_SCHEMAS:
        return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    if name == "txn_messages":
        return spark.read.schema(TXN_MESSAGES).parquet(path)
    return spark.read.parquet(path)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_changes")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_changes")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_changes")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_messages")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through the Hadoop file system so it
    works for any cluster storage."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a table of a data folder exists."""
    return path_exists(spark, table_path(folder, name))
