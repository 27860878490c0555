"""The raw topic kept as files by day of arrival, before the topic's own retention deletes its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kassa import schema as S

DAY = "arrival_date"


def start_archive_stream(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every message as it is, readable or not, to a folder per UTC day of its timestamp.

    Spark's file sink lists each batch's files once in the folder's log, so a replayed
    batch adds nothing. The session's time zone must be UTC.
    """
    writer = (messages.withColumn(DAY, F.to_date("timestamp")).writeStream.format("parquet")
              .partitionBy(DAY).option("checkpointLocation", checkpoint).queryName("archive"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived messages with their day; a filter on ``arrival_date`` reads that day's folder alone."""
    return spark.read.schema(T.StructType([*S.MESSAGE_SCHEMA, T.StructField(DAY, T.DateType())])).parquet(folder)
