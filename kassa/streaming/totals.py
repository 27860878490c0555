"""Continuously maintained sales totals, upserted into keyed stores after every micro-batch.

Totals are streaming aggregations in ``update`` mode with no watermark, so a
message of any age still counts and the state keeps one entry per key. After
each micro-batch the keys it changed are written with their whole running
totals, replacing the stored values; a replayed batch writes the same rows
again. The checkpoint holds the source position and the running totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa import schema as S
from kassa.functions.money import exact_sum
from kassa.operators import decode
from kassa.operators.totals import millisecond_key
from kassa.session import shuffle_partitions, state_partitions
from kassa.sinks.store import KeyedStore

CATEGORY = "category"
DAY = "day"
MONTH = "month"


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in S.ARRIVAL_ORDER])


def running_aggregate(decoded: DataFrame, grain: str, as_written: bool = False) -> DataFrame:
    """The streaming aggregate behind one totals table."""
    ts = F.col("transaction_date")
    amount = exact_sum("total_amount").alias("total_sales")
    if not as_written:
        if grain == CATEGORY:
            return decoded.groupBy(F.to_date(ts).alias("transaction_date"),
                                   F.col("product_name").alias("category")).agg(amount)
        if grain == DAY:
            return decoded.groupBy(F.to_date(ts).alias("transaction_date")).agg(amount)
        if grain == MONTH:
            return decoded.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(amount)
    else:
        if grain == CATEGORY:
            return (decoded.groupBy(F.col("product_name").alias("category"))
                    .agg(F.min_by(F.to_date(ts), _arrival()).alias("transaction_date"), amount))
        if grain == DAY:
            return (decoded.groupBy(millisecond_key(ts).alias("ms"))
                    .agg(amount, F.max(_arrival()).alias("last_arrival"))
                    .withColumn("transaction_date", F.to_date("ms")))
        if grain == MONTH:
            label = F.struct(F.year(ts).alias("year"), F.month(ts).alias("month"))
            return (decoded.groupBy((F.year(ts) + F.month(ts)).alias("ym"))
                    .agg(F.min_by(label, _arrival()).alias("label"), amount)
                    .select("ym", "label.year", "label.month", "total_sales"))
    raise ValueError(f"unknown grain {grain!r}")


def _latest_day_per_date(ms_rows: DataFrame) -> DataFrame:
    return (ms_rows.groupBy("transaction_date")
            .agg(F.max_by("total_sales", "last_arrival").alias("total_sales")))


def totals_store(spark, path: str, grain: str, as_written: bool = False) -> KeyedStore:
    """The keyed store one totals stream keeps current."""
    if grain == CATEGORY:
        cols, keys = ["transaction_date", "category", "total_sales"], S.CATEGORY_KEY
        if as_written:
            return KeyedStore(spark, path, cols, keys, change_keys=["category"])
    elif grain == DAY:
        cols, keys = ["transaction_date", "total_sales"], S.DAY_KEY
        if as_written:
            return KeyedStore(spark, path, cols, keys, change_keys=["ms"],
                              change_columns=["ms", "transaction_date", "total_sales", "last_arrival"],
                              reduce=_latest_day_per_date)
    elif grain == MONTH:
        cols, keys = ["year", "month", "total_sales"], S.MONTH_KEY
        if as_written:
            return KeyedStore(spark, path, cols, keys, change_keys=["ym"],
                              change_columns=["ym", "year", "month", "total_sales"])
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return KeyedStore(spark, path, cols, keys)


def start_totals_stream(messages: DataFrame, store: KeyedStore, grain: str, checkpoint: str,
                        as_written: bool = False, available_now: bool = True,
                        processing_time: str | None = None,
                        partitions: int | None = None,
                        after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the totals stream for one grain; rejected messages are left to the quarantine stream.

    Refuses to start when the store already holds streamed totals but the
    checkpoint is gone. ``partitions`` sets the state partitions of a new
    checkpoint (default: one per core); a restarted stream keeps its own.
    ``after_write`` is called with the id of each batch once its totals are in the store,
    before the checkpoint records the batch as done; what it raises stops the stream there.
    """
    store.bind_checkpoint(checkpoint)
    reading = decode.MILLIS_READING if as_written else decode.DECIMAL_READING
    decoded = decode.decode_transactions(messages, decode.SET_ASIDE, reading)
    agg = running_aggregate(decoded, grain, as_written)

    def upsert_changed(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id)
        if after_write is not None:
            after_write(batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert_changed)
              .option("checkpointLocation", checkpoint)
              .queryName(f"totals_{grain}{'_as_written' if as_written else ''}"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    spark = messages.sparkSession
    with shuffle_partitions(spark, state_partitions(spark, partitions)):
        return writer.start()
