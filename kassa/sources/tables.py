"""Batch readers for the stores and the retained topic, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "txn_messages"
STORED_TXNS = "stored_txns"
INDEX_DOCS = "index_docs"
STORED_DAY_TOTALS = "stored_day_totals"
STORED_CATEGORY_TOTALS = "stored_category_totals"
STORED_MONTH_TOTALS = "stored_month_totals"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The retained topic: key, value, topic, partition, offset, timestamp, timestamp_type.

    ``partitions`` deals the messages out anew before they are decoded, for a
    small topic in fewer files than there are cores; by default it is the session
    setting ``kassa.message.partitions``, and without that the scan's own splits stay.
    """
    partitions = partitions or int(spark.conf.get("kassa.message.partitions", "0"))
    messages = read_table(spark, tables_dir, MESSAGES)
    return messages.repartition(partitions) if partitions else messages


def read_stored_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_TXNS)


def read_index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INDEX_DOCS)


def read_stored_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_DAY_TOTALS)


def read_stored_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_CATEGORY_TOTALS)


def read_stored_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_MONTH_TOTALS)
