"""Data retention: erase the ids of customers who stopped buying from the transactions table, the search index and the topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.jsondoc import transaction_json
from kassa.operators import customers, decode, documents, latest

CUTOFF = dt.datetime(2025, 1, 1)
#: The customer in the JSON text of a document. Quotes inside a JSON string are escaped, so only the field itself matches.
CUSTOMER_FIELD = r'"customerId"\s*:\s*("([^"\\]|\\.)*"|[^",}\s]+)'


def erase_inactive_customers(spark: SparkSession, messages: DataFrame, stored: DataFrame, index_docs: DataFrame,
                             out_folder: str, cutoff: dt.datetime = CUTOFF) -> dict[str, str]:
    """Write ``transactions``, ``index`` and ``topic`` without customers who bought nothing from ``cutoff`` on; returns their paths.

    Messages keep their position, key and fields; those that name an erased customer are written anew.
    Rejected messages from before the cutoff are left out, as they may name anyone. Totals don't change, and
    stores rebuilt from the new topic don't bring an id back. Working tables hold the ids until the end of the run.
    """
    out = out_folder.rstrip("/")
    working: dict[str, DataFrame] = {}

    def worked_out(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/_{name}")
        working[name] = spark.read.parquet(f"{out}/_{name}")
        return working[name]

    try:
        parsed = worked_out("parsed", decode.parse_messages(messages, with_key=True, with_text=False, keep=["value", "topic", "timestamp_type"]))
        newest = worked_out("latest", latest.latest_transactions(decode.accepted(parsed, decode.SET_ASIDE)))
        table = worked_out("table", latest.upsert(stored.select(*S.TXN_COLUMNS), newest.select(*S.TXN_COLUMNS), S.TXN_KEY))
        inactive = worked_out("inactive", customers.inactive_customers(table, cutoff))

        changed = documents.without_document(index_docs, customers.forget_customers(newest, inactive).drop("is_forgotten"))
        index = documents.upsert_index_documents(index_docs, changed).withColumn("customer_id", F.get_json_object("source", "$.customerId"))
        no_customer = F.regexp_replace("source", CUSTOMER_FIELD, '"customerId":null')
        kept = parsed.where(F.col(decode.REASON).isNull() | (F.col("timestamp") >= F.lit(cutoff.replace(tzinfo=dt.timezone.utc))))
        value = F.when(F.col("is_forgotten"), F.encode(transaction_json(S.PRODUCER_FIELD_ORDER), "UTF-8")).otherwise(F.col("value"))
        after = {
            "transactions": customers.forget_customers(table, inactive).select(*S.TXN_COLUMNS),
            "index": customers.forget_customers(index, inactive).withColumn(
                "source", F.when(F.col("is_forgotten"), no_customer).otherwise(F.col("source"))).select(*index_docs.columns),
            "topic": customers.forget_customers(kept, inactive).withColumn("value", value).select(*S.MESSAGE_SCHEMA.names),
        }
        for name, rows in after.items():
            rows.write.parquet(f"{out}/{name}")
    finally:
        for name, rows in working.items():
            spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{out}/_{name}")
    return {name: f"{out}/{name}" for name in after}
