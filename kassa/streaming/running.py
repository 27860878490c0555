"""Per-record running totals on a stream: one output per decoded message.

Within a micro-batch the totals are those of the batch operator, which cuts
the messages into ranges of arrival order, so a hot category is spread over
tasks. Every batch also leaves the sums per category so far, which the next one
starts from. Both are written under the batch's id: a replay overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa import schema as S
from kassa.operators import decode, running
from kassa.sinks.files import read_batches


def write_running_batch(messages: DataFrame, batch_id: int, output: str) -> None:
    """Write the running totals of one micro-batch, on top of the sums that the batch before it left."""
    decoded = decode.decode_transactions(messages, decode.SET_ASIDE)
    rows = decoded.select(*S.ARRIVAL_ORDER, F.col("product_name").alias("category"), *running.amount_columns("total_amount"))
    ranged = running.arrival_ranges(rows, S.ARRIVAL_ORDER)
    sums, spark = f"{output}/sums/batch=", messages.sparkSession
    before = (spark.read.parquet(f"{sums}{batch_id - 1}") if batch_id else
              spark.createDataFrame([], "category string, _exact decimal(38,6), _rest double"))
    running.key_sums(ranged.select("category", *running.PARTS).unionByName(before), ["category"]).write.mode("overwrite").parquet(f"{sums}{batch_id}")
    totals = running.add_running_totals(ranged, {"running_total": ["category"]}, S.ARRIVAL_ORDER, before)
    (totals.select("partition", "offset", "category", "running_total")
     .write.mode("overwrite").parquet(f"{output}/totals/batch={batch_id}"))


def read_running_totals(spark, output: str) -> DataFrame:
    """All running totals written so far: partition, offset, category, running_total."""
    return read_batches(spark, f"{output}/totals")


def start_running_stream(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running totals under ``output`` current; messages must arrive in order from batch to batch."""
    writer = (messages.writeStream.foreachBatch(lambda df, batch_id: write_running_batch(df, batch_id, output))
              .option("checkpointLocation", checkpoint).queryName("running_by_category"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
