"""Rebuild every output store from the retained topic in one batch run.

For recovery after a lost stream checkpoint, or after a fix to the decoding:
the transactions table and the search index are re-upserted from the latest
version of every decoded message, and the three totals tables are recomputed
from all decoded messages. The topic is decoded once into a table in the
output folder; all five stores are derived from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import decode, documents, latest, totals

STORES = ["transactions", "sales_per_category", "sales_per_day", "sales_per_month", "index"]


def rebuild_stores(spark: SparkSession, messages: DataFrame, stored_txns: DataFrame,
                   index_docs: DataFrame, out_folder: str,
                   on_reject: str = decode.SET_ASIDE) -> dict[str, str]:
    """Write the five rebuilt stores (and the quarantine) under ``out_folder``; returns their paths."""
    out = out_folder.rstrip("/")
    parsed = decode.parse_messages(messages)
    decoded_path = f"{out}/_decoded"
    decode.accepted(parsed, on_reject).select(*decode.DECODED_COLUMNS).write.mode(
        "overwrite").parquet(decoded_path)
    decode.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    decoded = spark.read.parquet(decoded_path)
    newest = latest.latest_transactions(decoded)
    outputs = {
        "transactions": latest.upsert(stored_txns.select(*S.TXN_COLUMNS),
                                      newest.select(*S.TXN_COLUMNS), S.TXN_KEY),
        "sales_per_category": totals.sales_per_category(decoded),
        "sales_per_day": totals.sales_per_day(decoded),
        "sales_per_month": totals.sales_per_month(decoded),
        "index": documents.upsert_index_documents(index_docs, newest),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def store_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per rebuilt store: name, folder and row count."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("store"), F.lit(p).alias("path"), "rows")
             for n, p in paths.items()]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary
