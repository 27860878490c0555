"""Batch jobs over a folder of tables, one function per report or store.

Every function takes a session and the folder holding the tables
(``txn_messages``, ``stored_txns``, ``index_docs`` and the three stored totals
tables, one Parquet file each) and returns a DataFrame; nothing is collected.
Inputs are the whole tables. Jobs that keep a store write it to a new folder
under the checkpoint folder and return what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa import schema as S
from kassa.operators import breakdowns, customers, decode, documents, history, latest, quality, reconcile, running, totals, trends
from kassa.session import scratch_path, use_utc
from kassa.sinks import files, transport
from kassa.sources import tables


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_messages(spark, tables_dir)


def decoded(spark: SparkSession, tables_dir: str, date_reading: str = decode.DECIMAL_READING) -> DataFrame:
    """Accepted messages of the retained topic; rejects are set aside (see :func:`decode_rejects_job`)."""
    return decode.decode_transactions(_messages(spark, tables_dir), decode.SET_ASIDE, date_reading)


def latest_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_transactions(decoded(spark, tables_dir))


def written(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write the rows as a new table and return its contents."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# -- decoding -----------------------------------------------------------------

def decode_transactions_job(spark, tables_dir):
    return decoded(spark, tables_dir)


def decode_rejects_job(spark, tables_dir):
    """The quarantine of rejected messages, as written."""
    path = scratch_path(spark, "quarantine")
    files.write_quarantine(decode.decode_rejects(_messages(spark, tables_dir)), path)
    return spark.read.parquet(path)


def decode_as_written_job(spark, tables_dir):
    return decoded(spark, tables_dir, decode.MILLIS_READING)


# -- documents and messages -----------------------------------------------------

def encode_documents_job(spark, tables_dir):
    use_utc(spark)
    return documents.encode_documents(tables.read_stored_txns(spark, tables_dir))


def encode_documents_as_written_job(spark, tables_dir):
    use_utc(spark)
    return documents.encode_documents(tables.read_stored_txns(spark, tables_dir), millis_as_written=True)


def publish_messages_job(spark, tables_dir):
    """Publish the stored transactions to files that the stream source reads; returns what was written."""
    use_utc(spark)
    path = scratch_path(spark, "topic")
    messages = documents.publish_messages(tables.read_stored_txns(spark, tables_dir))
    transport.write_messages(documents.at_positions(messages), path)
    return spark.read.parquet(path).select("key", "value")


def console_lines_job(spark, tables_dir):
    """Print every decoded record to the console of the task that holds it; returns the lines."""
    lines = written(spark, "lines", documents.console_lines(decoded(spark, tables_dir)))
    files.print_partitions(lines)
    return lines


def line_totals_job(spark, tables_dir):
    use_utc(spark)
    return documents.line_totals(tables.read_stored_txns(spark, tables_dir))


def search_index_bulk_job(spark, tables_dir):
    """The bulk-request lines of all documents, also written as text files ready to post."""
    bulk = written(spark, "bulk_rows", documents.search_index_bulk(latest_decoded(spark, tables_dir)))
    files.write_bulk_lines(bulk, scratch_path(spark, "bulk_lines"))
    return bulk


# -- latest versions and upserts ---------------------------------------------------

def latest_transactions_job(spark, tables_dir):
    return latest_decoded(spark, tables_dir)


def upsert_transactions_job(spark, tables_dir):
    return written(spark, "transactions", latest.upsert_transactions(
        tables.read_stored_txns(spark, tables_dir), decoded(spark, tables_dir)))


def upsert_category_totals_job(spark, tables_dir):
    computed = totals.sales_per_category(decoded(spark, tables_dir))
    return written(spark, "category_totals", latest.upsert(tables.read_stored_category_totals(spark, tables_dir), computed, S.CATEGORY_KEY))


def upsert_day_totals_job(spark, tables_dir):
    computed = totals.sales_per_day(decoded(spark, tables_dir))
    return written(spark, "day_totals", latest.upsert(tables.read_stored_day_totals(spark, tables_dir), computed, S.DAY_KEY))


def upsert_month_totals_job(spark, tables_dir):
    computed = totals.sales_per_month(decoded(spark, tables_dir))
    return written(spark, "month_totals", latest.upsert(tables.read_stored_month_totals(spark, tables_dir), computed, S.MONTH_KEY))


def upsert_index_documents_job(spark, tables_dir):
    return written(spark, "index", documents.upsert_index_documents(
        tables.read_index_docs(spark, tables_dir), latest_decoded(spark, tables_dir)))


# -- totals -------------------------------------------------------------------------

def sales_per_category_job(spark, tables_dir):
    return totals.sales_per_category(decoded(spark, tables_dir))


def sales_per_day_job(spark, tables_dir):
    return totals.sales_per_day(decoded(spark, tables_dir))


def sales_per_month_job(spark, tables_dir):
    return totals.sales_per_month(decoded(spark, tables_dir))


def sales_per_category_as_written_job(spark, tables_dir):
    return totals.sales_per_category_as_written(decoded(spark, tables_dir, decode.MILLIS_READING))


def sales_per_day_as_written_job(spark, tables_dir):
    return totals.sales_per_day_as_written(decoded(spark, tables_dir, decode.MILLIS_READING))


def sales_per_month_as_written_job(spark, tables_dir):
    return totals.sales_per_month_as_written(decoded(spark, tables_dir, decode.MILLIS_READING))


def sales_per_category_latest_job(spark, tables_dir):
    return totals.sales_per_category(latest_decoded(spark, tables_dir))


def sales_per_day_latest_job(spark, tables_dir):
    return totals.sales_per_day(latest_decoded(spark, tables_dir))


def sales_per_month_latest_job(spark, tables_dir):
    return totals.sales_per_month(latest_decoded(spark, tables_dir))


def sales_per_day_from_table_job(spark, tables_dir):
    use_utc(spark)
    from pyspark.sql import functions as F
    from kassa.functions.money import exact_sum
    stored = tables.read_stored_txns(spark, tables_dir).filter(F.col("transaction_date").isNotNull())
    return (stored.groupBy(F.to_date("transaction_date").alias("transaction_date"))
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions")))


# -- running totals -------------------------------------------------------------------

def running_sales_by_category_job(spark, tables_dir):
    return running.running_sales_by_category(decoded(spark, tables_dir))


def running_sales_by_day_job(spark, tables_dir):
    return running.running_sales_by_day(decoded(spark, tables_dir))


def running_sales_by_month_job(spark, tables_dir):
    return running.running_sales_by_month(decoded(spark, tables_dir))


def running_sales_as_written_job(spark, tables_dir):
    return running.running_sales_as_written(decoded(spark, tables_dir, decode.MILLIS_READING))


# -- breakdowns ------------------------------------------------------------------------

def sales_per_category_currency_job(spark, tables_dir):
    return breakdowns.sales_per_category_currency(decoded(spark, tables_dir))


def sales_per_category_month_job(spark, tables_dir):
    return breakdowns.sales_per_category_month(latest_decoded(spark, tables_dir))


def sales_per_customer_job(spark, tables_dir):
    return breakdowns.sales_per_customer(latest_decoded(spark, tables_dir))


def top_customers_per_month_job(spark, tables_dir):
    return breakdowns.top_customers_per_month(latest_decoded(spark, tables_dir))


def sales_per_brand_month_job(spark, tables_dir):
    return breakdowns.sales_per_brand_month(latest_decoded(spark, tables_dir))


def sales_per_pay_method_day_job(spark, tables_dir):
    return breakdowns.sales_per_pay_method_day(latest_decoded(spark, tables_dir))


def sales_per_product_month_job(spark, tables_dir):
    return breakdowns.sales_per_product_month(latest_decoded(spark, tables_dir))


def daily_active_customers_job(spark, tables_dir):
    return breakdowns.daily_active_customers(latest_decoded(spark, tables_dir))


def approx_daily_customers_job(spark, tables_dir):
    return breakdowns.approx_daily_customers(latest_decoded(spark, tables_dir))


def approx_amount_quantiles_per_category_job(spark, tables_dir):
    return breakdowns.approx_amount_quantiles_per_category(latest_decoded(spark, tables_dir))


# -- checks ------------------------------------------------------------------------------

def total_amount_mismatches_job(spark, tables_dir):
    return quality.total_amount_mismatches(decoded(spark, tables_dir))


def repeated_transaction_ids_job(spark, tables_dir):
    return quality.repeated_transaction_ids(decoded(spark, tables_dir))


def distinct_messages_job(spark, tables_dir):
    return quality.distinct_messages(_messages(spark, tables_dir))


def key_id_mismatches_job(spark, tables_dir):
    m = _messages(spark, tables_dir)
    return quality.key_id_mismatches(decode.decode_with_key(m, decode.SET_ASIDE))


def late_arrivals_per_day_job(spark, tables_dir):
    return quality.late_arrivals_per_day(decoded(spark, tables_dir))


def category_spelling_variants_job(spark, tables_dir):
    return quality.category_spelling_variants(decoded(spark, tables_dir))


def totals_consistency_check_job(spark, tables_dir):
    return quality.totals_consistency_check(decoded(spark, tables_dir))


# -- reconciliation ------------------------------------------------------------------------

def reconcile_day_totals_job(spark, tables_dir):
    return reconcile.reconcile_totals(tables.read_stored_day_totals(spark, tables_dir),
                                      totals.sales_per_day(decoded(spark, tables_dir)), S.DAY_KEY)


def reconcile_category_totals_job(spark, tables_dir):
    return reconcile.reconcile_totals(tables.read_stored_category_totals(spark, tables_dir),
                                      totals.sales_per_category(decoded(spark, tables_dir)),
                                      S.CATEGORY_KEY)


def reconcile_month_totals_job(spark, tables_dir):
    return reconcile.reconcile_totals(tables.read_stored_month_totals(spark, tables_dir),
                                      totals.sales_per_month(decoded(spark, tables_dir)), S.MONTH_KEY)


def reconcile_index_with_table_job(spark, tables_dir):
    use_utc(spark)
    return reconcile.reconcile_index_with_table(tables.read_stored_txns(spark, tables_dir),
                                                tables.read_index_docs(spark, tables_dir))


def repair_search_index_job(spark, tables_dir, send=None):
    """Bring the search index in line with the transactions table; returns the index afterwards.

    The requests are written as files. ``send``, such as ``transport.http_bulk(url)``,
    also delivers them; what the index refuses is written beside them and stays as it was.
    """
    use_utc(spark)
    compared = reconcile.compare_index(tables.read_stored_txns(spark, tables_dir), tables.read_index_docs(spark, tables_dir))
    requests = written(spark, "index_requests", reconcile.index_repairs(compared))
    refused = None if send is None else written(spark, "refused_requests", transport.send_requests(requests, send))
    return written(spark, "index", reconcile.repaired_index(compared, refused))


# -- history and customers ---------------------------------------------------------------------

def transaction_history_job(spark, tables_dir):
    return history.transaction_history(decoded(spark, tables_dir))


def month_sales_revisions_job(spark, tables_dir):
    return history.month_sales_revisions(decoded(spark, tables_dir))


def customer_cohort_retention_job(spark, tables_dir):
    return customers.customer_cohort_retention(latest_decoded(spark, tables_dir))


def also_bought_products_job(spark, tables_dir):
    return customers.also_bought_products(latest_decoded(spark, tables_dir))


def customer_value_scores_job(spark, tables_dir):
    return customers.customer_value_scores(latest_decoded(spark, tables_dir))


def category_sales_trends_job(spark, tables_dir):
    return trends.category_sales_trends(totals.sales_per_category(latest_decoded(spark, tables_dir)))


def product_demand_forecast_job(spark, tables_dir):
    return trends.product_demand_forecast(decoded(spark, tables_dir))


def topic_quality_per_day_job(spark, tables_dir):
    return quality.topic_quality_per_day(_messages(spark, tables_dir))


# -- recovery ---------------------------------------------------------------------------------

def rebuild_sink_tables_job(spark, tables_dir):
    """Rebuild all five stores from the retained topic into a fresh folder; one summary row per store."""
    from kassa.plans import rebuild
    use_utc(spark)
    paths = rebuild.rebuild_stores(spark, tables.read_messages(spark, tables_dir),
                                   tables.read_stored_txns(spark, tables_dir),
                                   tables.read_index_docs(spark, tables_dir),
                                   scratch_path(spark, "rebuild"))
    return rebuild.store_summary(spark, paths)


def replay_quarantined_messages_job(spark, tables_dir):
    """Win back rejected messages whose meaning is clear, in every store; returns the transactions table."""
    from kassa.plans import replay
    stores = {"transactions": tables.read_stored_txns(spark, tables_dir), "index": tables.read_index_docs(spark, tables_dir),
              "category": tables.read_stored_category_totals(spark, tables_dir), "day": tables.read_stored_day_totals(spark, tables_dir),
              "month": tables.read_stored_month_totals(spark, tables_dir)}
    paths = replay.replay_quarantine(spark, _messages(spark, tables_dir), stores, scratch_path(spark, "replay"))
    return spark.read.parquet(paths["transactions"])


def erase_inactive_customers_job(spark, tables_dir):
    """Erase customers who stopped buying from table, index and topic; returns the transactions table."""
    from kassa.plans import erasure
    paths = erasure.erase_inactive_customers(spark, _messages(spark, tables_dir), tables.read_stored_txns(spark, tables_dir),
                                             tables.read_index_docs(spark, tables_dir), scratch_path(spark, "erasure"))
    return spark.read.parquet(paths["transactions"])


def customer_id_variants_job(spark, tables_dir):
    return quality.customer_id_variants(latest_decoded(spark, tables_dir))


def restated_transactions_job(spark, tables_dir):
    return quality.restated_transactions(decoded(spark, tables_dir))
