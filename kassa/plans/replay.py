"""Replay of the quarantine: decode rejected messages whose meaning is clear, and bring every store to where they belong.

The stores end up as if the recovered messages had been accepted at their own
place in arrival order, so none of them replaces a later version. Another
replay finds every store as it should be and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import decode, documents, latest, totals


def replay_quarantine(spark: SparkSession, messages: DataFrame, stores: dict[str, DataFrame], out_folder: str) -> dict[str, str]:
    """Write the stores and the quarantine as they are after the replay under ``out_folder``; returns their paths.

    ``stores`` holds ``transactions``, ``category``, ``day``, ``month`` and ``index`` as they were.
    The topic is decoded once; only rejected messages are decoded again.
    """
    out = out_folder.rstrip("/")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    text = F.when(F.col(decode.REASON).isNotNull(), F.col(decode.VALUE_TEXT))
    parsed = written("_parsed", decode.parse_messages(messages, with_key=True).withColumn(decode.VALUE_TEXT, text))
    repaired = decode.decode_transactions(decode.repaired_messages(parsed), decode.SET_ASIDE)
    recovered = written("recovered", repaired)
    decoded = decode.accepted(parsed, decode.SET_ASIDE).select(*decode.DECODED_COLUMNS).unionByName(recovered)
    newest = written("_latest", latest.latest_transactions(decoded))
    after = {
        "transactions": latest.upsert(stores["transactions"].select(*S.TXN_COLUMNS), newest.select(*S.TXN_COLUMNS), S.TXN_KEY),
        "category": latest.upsert(stores["category"], totals.sales_per_category(decoded), S.CATEGORY_KEY),
        "day": latest.upsert(stores["day"], totals.sales_per_day(decoded), S.DAY_KEY),
        "month": latest.upsert(stores["month"], totals.sales_per_month(decoded), S.MONTH_KEY),
        "index": documents.upsert_index_documents(stores["index"], documents.without_document(stores["index"], newest)),
        "quarantine": decode.rejected(parsed).join(recovered.select(*S.MESSAGE_POSITION), S.MESSAGE_POSITION, "left_anti"),
    }
    for name, rows in after.items():
        written(name, rows)
    return {name: f"{out}/{name}" for name in after}
