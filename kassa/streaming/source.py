"""The message stream: a Kafka topic, or offline a folder of Parquet files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schema as S


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str = S.TOPIC,
                   starting_offsets: str = "latest",
                   max_offsets_per_trigger: int | None = None,
                   min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the topic; starts at the latest offsets unless told otherwise.

    ``max_offsets_per_trigger`` bounds a micro-batch (and so the rows of a key
    that one stateful group sees at once); ``min_partitions`` splits topic
    partitions into at least that many tasks, so decoding uses every core
    without a shuffle. Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp",
                                F.col("timestampType").alias("timestamp_type"))


def file_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in ``folder``; each new file is new messages.

    ``folder`` may also be a pattern. With ``max_files_per_trigger`` a
    micro-batch takes at most that many files, oldest first.
    """
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
