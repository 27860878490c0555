"""Reconciliation of stored outputs against recomputed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa import schema as S
from kassa.functions import timefmt
from kassa.functions.jsondoc import transaction_json
from kassa.functions.money import amount_difference, same_amount


def reconcile_totals(stored: DataFrame, computed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose stored and computed totals disagree to the cent, with a status.

    status is ``missing_stored``, ``missing_computed`` or ``different``; a
    stored null total differs from any computed one.
    """
    keys = list(keys)
    s = stored.select(*keys, F.col("total_sales").alias("stored_total"), F.lit(True).alias("_s"))
    c = computed.select(*keys, F.col("total_sales").alias("computed_total"), F.lit(True).alias("_c"))
    j = s.join(c, keys, "full_outer")
    same_cents = same_amount(F.round("stored_total", 2), F.round("computed_total", 2))
    status = (F.when(F.col("_s").isNull(), F.lit("missing_stored"))
              .when(F.col("_c").isNull(), F.lit("missing_computed"))
              .when(F.col("stored_total").isNull() | ~same_cents, F.lit("different")))
    diff = F.round(amount_difference("computed_total", "stored_total"), 6)
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*keys, "stored_total", "computed_total", diff.alias("difference"), "status"))


# Fields of a search document as the documents store them.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("transactionId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productPrice", T.DoubleType()),
    T.StructField("productQuantity", T.DoubleType()),
    T.StructField("productBrand", T.StringType()),
    T.StructField("totalAmount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionDate", T.StringType()),
    T.StructField("payMethod", T.StringType()),
])


def compare_index(stored: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Every stored transaction and every document, joined on ``id``, with a ``status``: null where they agree.

    ``missing_document``: a stored id with no document; ``orphan_document``: a
    document with no stored row; ``stale_document``: the document's fields
    differ from the row. Document dates hold milliseconds printed behind three
    zeros, or a plain fraction; a date agrees if either reading does to the millisecond; numbers compare as doubles and
    null equals null.
    """
    docs = index_docs.select("id", "index", "version", "seq_no", "source", F.from_json("source", DOCUMENT_SCHEMA).alias("d"),
                             F.lit(True).alias("_doc"))
    rows = stored.select(F.col("transaction_id").alias("id"), *S.TXN_COLUMNS, F.lit(True).alias("_row"))
    j = rows.join(docs, "id", "full_outer")
    doc_time = timefmt.parse_wire_time("d.transactionDate", fraction_as_millis=True)
    written_time = timefmt.parse_wire_time("d.transactionDate", fraction_as_millis=False)
    row_time = F.date_trunc("millisecond", F.col("transaction_date")).cast("timestamp_ntz")
    same = [
        F.col("d.transactionId").eqNullSafe(F.col("transaction_id")),
        F.col("d.productId").eqNullSafe(F.col("product_id")),
        F.col("d.productName").eqNullSafe(F.col("product_name")),
        F.col("d.productPrice").eqNullSafe(F.col("product_price")),
        F.col("d.productQuantity").eqNullSafe(F.col("product_quantity").cast("double")),
        F.col("d.productBrand").eqNullSafe(F.col("product_brand")),
        F.col("d.totalAmount").eqNullSafe(F.col("total_amount")),
        F.col("d.currency").eqNullSafe(F.col("currency")),
        F.col("d.customerId").eqNullSafe(F.col("customer_id")),
        doc_time.eqNullSafe(row_time) | F.coalesce(
            F.date_trunc("millisecond", written_time).cast("timestamp_ntz") == row_time, F.lit(False)),
        F.col("d.payMethod").eqNullSafe(F.col("pay_method")),
    ]
    agree = F.col("d").isNotNull()
    for cond in same:
        agree = agree & cond
    status = (F.when(F.col("_doc").isNull(), F.lit("missing_document"))
              .when(F.col("_row").isNull(), F.lit("orphan_document"))
              .when(~agree, F.lit("stale_document")))
    return j.withColumns({"status": status, "has_document": F.col("_doc").isNotNull()}).drop("d", "_doc", "_row")


def reconcile_index_with_table(stored: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Ids where the search index and the transactions table disagree, with the ``status`` of :func:`compare_index`."""
    return compare_index(stored, index_docs).select("id", "status").filter(F.col("status").isNotNull())


def index_repairs(compared: DataFrame) -> DataFrame:
    """The requests that bring the index in line with the table: ``id``, ``operation`` and ``source``.

    Missing and stale documents are indexed anew and orphans deleted; where both agree, nothing is sent.
    """
    delete = F.col("status") == "orphan_document"
    return compared.filter(F.col("status").isNotNull()).select(
        "id", F.when(delete, "delete").otherwise("index").alias("operation"), F.when(~delete, transaction_json()).alias("source"))


def repaired_index(compared: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """The index once all repairs are applied, but for the ids in ``refused``, which stay as they were.

    A document that is indexed gets its next version and sequence number; one that agrees keeps all its columns.
    """
    state = compared
    if refused is not None:
        state = (state.join(refused.select("id", F.lit(True).alias("_refused")).distinct(), "id", "left")
                 .where("_refused is null or has_document").withColumn("status", F.when(F.col("_refused").isNull(), F.col("status"))))
    written = F.coalesce(F.col("status").isin("missing_document", "stale_document"), F.lit(False))
    return state.where(written | (F.col("has_document") & F.col("status").isNull())).select(
        "id", F.when(written, F.lit(S.INDEX_NAME)).otherwise(F.col("index")).alias("index"),
        F.when(written, F.greatest(F.coalesce("version", F.lit(0)), F.lit(0)) + 1).otherwise(F.col("version")).cast("bigint").alias("version"),
        F.when(written, F.coalesce("seq_no", F.lit(-1)) + 1).otherwise(F.col("seq_no")).cast("bigint").alias("seq_no"),
        F.when(written, transaction_json()).otherwise(F.col("source")).alias("source"))
