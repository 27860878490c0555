"""Transactions rendered for the other stores: search documents, topic messages,
bulk-index lines and console lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions import timefmt
from kassa.functions.jsondoc import transaction_json
from kassa.functions.money import line_total, same_amount
from kassa.session import checkpoint_root


def encode_documents(txns: DataFrame, millis_as_written: bool = False) -> DataFrame:
    """One search document per transaction: index name, id and JSON source, nulls kept."""
    return txns.select(F.lit(S.INDEX_NAME).alias("index"),
                       F.col("transaction_id").alias("id"),
                       transaction_json(millis_as_written=millis_as_written).alias("source"))


def publish_messages(txns: DataFrame) -> DataFrame:
    """Keyed topic messages: key the UTF-8 id, value the producer's JSON."""
    return txns.select(
        F.encode("transaction_id", "UTF-8").alias("key"),
        F.encode(transaction_json(S.PRODUCER_FIELD_ORDER), "UTF-8").alias("value"))


def at_positions(messages: DataFrame, topic_partitions: int = 4, tasks: int | None = None) -> DataFrame:
    """Give (key, value) messages the place a broker would: a partition by key, an offset without gaps, and the time of publishing.

    The messages are dealt to tasks by a hash of key and value. Each task
    numbers its own; where its numbers start follows from how many the tasks before it hold,
    a table of one row per task and topic partition.
    """
    spark = messages.sparkSession
    checkpoint_root(spark)
    key = F.coalesce("key", F.lit("").cast("binary"))
    dealt = (messages.repartition(tasks or int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("key", "value"))
             .select("key", "value", F.pmod(F.hash(key), F.lit(topic_partitions)).alias("partition"), F.spark_partition_id().alias("_task"),
                     F.monotonically_increasing_id().alias("_row"), F.current_timestamp().alias("timestamp")).checkpoint())
    counts = dealt.groupBy("partition", "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("partition", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_row"))
    placed = dealt.withColumn("_number", number).join(F.broadcast(starts), ["partition", "_task"])
    return placed.select("key", "value", F.lit(S.TOPIC).alias("topic"), "partition", (F.col("_start") + F.col("_number") - 1).alias("offset"),
                         "timestamp", F.lit(1).alias("timestamp_type"))


def bulk_action(id_col: str = "transaction_id"):
    """The bulk API action line that indexes a document under its id."""
    return F.to_json(F.struct(F.struct(F.lit(S.INDEX_NAME).alias("_index"),
                                       F.col(id_col).alias("_id")).alias("index")))


def search_index_bulk(latest: DataFrame) -> DataFrame:
    """Bulk-indexing pairs: one action and one document source per transaction id."""
    return latest.select(F.col("transaction_id").alias("id"),
                         bulk_action().alias("action"),
                         transaction_json().alias("source"))


def _quoted(c: str):
    return F.concat(F.lit("'"), F.coalesce(F.col(c), F.lit("null")), F.lit("'"))


def _java_double(c: str):
    # Doubles print as Java does: 20.0, 5.5, 1.0E7.
    return F.col(c).cast("string")


def console_line():
    """The record line ``Transaction{transactionId='...', ...}`` of a transaction."""
    parts = [
        F.lit("Transaction{transactionId="), _quoted("transaction_id"),
        F.lit(", productId="), _quoted("product_id"),
        F.lit(", productName="), _quoted("product_name"),
        F.lit(", productPrice="), _java_double("product_price"),
        F.lit(", productQuantity="), F.col("product_quantity").cast("string"),
        F.lit(", productBrand="), _quoted("product_brand"),
        F.lit(", totalAmount="), _java_double("total_amount"),
        F.lit(", currency="), _quoted("currency"),
        F.lit(", customerId="), _quoted("customer_id"),
        F.lit(", transactionDate="), timefmt.format_java_timestamp(F.col("transaction_date")),
        F.lit(", payMethod="), _quoted("pay_method"),
        F.lit("}"),
    ]
    return F.concat(*parts)


def console_lines(decoded: DataFrame) -> DataFrame:
    """One printable record line per decoded message, keyed by its position."""
    return decoded.select("partition", "offset", console_line().alias("line"))


def line_totals(txns: DataFrame) -> DataFrame:
    """Each transaction's price times quantity to the cent, beside the total it carries."""
    expected = line_total("product_price", "product_quantity")
    return txns.select(
        "transaction_id", "product_price", "product_quantity", "total_amount",
        expected.alias("line_total"),
        same_amount("total_amount", expected).alias("matches"))


def upsert_index_documents(index_docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Index contents after indexing the latest version of each transaction.

    A replaced document takes the new source and version + 1; a new one starts
    at version 1; other documents are unchanged. ``seq_no`` of a written
    document is one past its previous value.
    """
    new = encode_documents(latest).select("id", F.col("source").alias("new_source"))
    joined = index_docs.join(new, "id", "full_outer")
    written = F.col("new_source").isNotNull()
    return joined.select(
        "id",
        F.when(written, F.lit(S.INDEX_NAME)).otherwise(F.col("index")).alias("index"),
        F.when(written, F.coalesce(F.col("version"), F.lit(0)) + 1)
         .otherwise(F.col("version")).cast("bigint").alias("version"),
        F.when(written, F.coalesce(F.col("seq_no"), F.lit(-1)) + 1)
         .otherwise(F.col("seq_no")).cast("bigint").alias("seq_no"),
        F.when(written, F.col("new_source")).otherwise(F.col("source")).alias("source"))


def without_document(index_docs: DataFrame, latest: DataFrame) -> DataFrame:
    """The latest transactions whose document is missing from the index or holds something else."""
    docs = index_docs.select(F.col("id").alias("transaction_id"), F.col("source").alias("_source"))
    return latest.withColumn("_source", transaction_json()).join(docs, ["transaction_id", "_source"], "left_anti").drop("_source")
