"""The stateless side of the stream: one query that decodes each micro-batch once and
fans it out to the quarantine, the transactions table, the search index and the console.

Every write is keyed by the batch id or by the record's key, so replaying a
batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa import schema as S
from kassa.functions.jsondoc import transaction_json
from kassa.operators import decode, documents, latest
from kassa.sinks import files
from kassa.sinks.store import ARRIVAL, WRITES, KeyedStore

INDEX_CHANGE_COLUMNS = ["id", "index", "source"]


def transactions_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, S.TXN_COLUMNS, S.TXN_KEY, by_arrival=True)


def index_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, ["id", "index", "version", "seq_no", "source"], S.INDEX_KEY,
                      by_arrival=True, change_columns=INDEX_CHANGE_COLUMNS)


def read_index(store: KeyedStore) -> DataFrame:
    """Index contents: the latest document per id; version and seq_no count the writes."""
    base = store.spark.read.parquet(store.base_path)
    if not store.has_changes():
        return base
    written = store.latest_changes().select("id", F.struct("index", "source").alias("_v"), WRITES)
    j = base.join(written, "id", "full_outer")
    hit = F.col("_writes").isNotNull()
    return j.select(
        "id",
        F.when(hit, F.col("_v.index")).otherwise(F.col("index")).alias("index"),
        F.when(hit, F.coalesce(F.col("version"), F.lit(0)) + F.col("_writes"))
         .otherwise(F.col("version")).cast("bigint").alias("version"),
        F.when(hit, F.coalesce(F.col("seq_no"), F.lit(-1)) + F.col("_writes"))
         .otherwise(F.col("seq_no")).cast("bigint").alias("seq_no"),
        F.when(hit, F.col("_v.source")).otherwise(F.col("source")).alias("source"))


@dataclass
class FanOut:
    """Where the stateless stream delivers; any target left as None is skipped."""

    quarantine: str | None = None
    transactions: KeyedStore | None = None
    index: KeyedStore | None = None
    bulk_lines: str | None = None
    console_lines: str | None = None
    print_console: bool = False
    fail_on_reject: bool = False


def _with_arrival(df: DataFrame) -> DataFrame:
    return df.withColumn(ARRIVAL, F.struct(*[F.col(c) for c in S.ARRIVAL_ORDER]))


def deliver_batch(parsed: DataFrame, batch_id: int, out: FanOut) -> None:
    """Deliver one micro-batch of :func:`kassa.operators.decode.parse_messages` rows."""
    parsed = parsed.persist()
    try:
        if out.quarantine:
            files.write_quarantine(decode.rejected(parsed), out.quarantine, batch_id)
        mode = decode.FAIL if out.fail_on_reject else decode.SET_ASIDE
        good = decode.accepted(parsed, mode).select(*decode.DECODED_COLUMNS)
        if out.transactions is not None or out.index is not None or out.bulk_lines:
            newest = _with_arrival(latest.latest_transactions(good))
            if out.transactions is not None:
                out.transactions.write_batch(newest, batch_id)
            if out.index is not None:
                docs = newest.select(F.lit(S.INDEX_NAME).alias("index"),
                                     F.col("transaction_id").alias("id"),
                                     transaction_json().alias("source"), ARRIVAL)
                out.index.write_batch(docs, batch_id)
            if out.bulk_lines:
                files.write_bulk_lines(documents.search_index_bulk(newest),
                                       f"{out.bulk_lines.rstrip('/')}/batch={batch_id}")
        if out.console_lines or out.print_console:
            lines = documents.console_lines(good)
            if out.console_lines:
                lines.write.mode("overwrite").parquet(f"{out.console_lines.rstrip('/')}/batch={batch_id}")
            if out.print_console:
                files.print_partitions(lines)
    finally:
        parsed.unpersist()


def start_fanout_stream(messages: DataFrame, out: FanOut, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stateless query; each micro-batch is decoded once and delivered everywhere."""
    for store in (out.transactions, out.index):
        if store is not None:
            store.bind_checkpoint(checkpoint)
    parsed = decode.parse_messages(messages)
    writer = (parsed.writeStream.foreachBatch(lambda df, bid: deliver_batch(df, bid, out))
              .option("checkpointLocation", checkpoint).queryName("fanout"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
