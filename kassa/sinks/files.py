"""File sinks: quarantine of rejected messages, bulk-index lines, printed lines, landing files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa import schema as S

#: Messages of a staged topic that one task sorts and writes.
MESSAGES_PER_FILE = 100_000


def write_quarantine(rejects: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Write rejected messages (partition, offset, value_text, reason) to the quarantine folder.

    With a batch id, the batch's own subfolder is replaced, so replays add nothing twice.
    """
    target = folder if batch_id is None else f"{folder.rstrip('/')}/batch={batch_id}"
    rejects.write.mode("overwrite").parquet(target)


def read_batches(spark, folder: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(folder).drop("batch")


def write_bulk_lines(bulk: DataFrame, folder: str) -> None:
    """Write bulk-request bodies as text: per document an action line, then its source line.

    Each output file is a valid bulk request body on its own.
    """
    lines = bulk.select(F.concat_ws("\n", "action", "source").alias("value"))
    lines.write.mode("overwrite").text(folder)


def print_partitions(lines: DataFrame, column: str = "line") -> None:
    """Print lines to the standard output of the tasks that hold them.

    Nothing is collected: every task prints its own rows, as a record printer
    on each worker does. In local mode that is the driver's console.
    """
    def show(rows):
        for r in rows:
            print(r[column], flush=True)

    lines.select(column).foreachPartition(show)


def files_per_part(messages: DataFrame, parts: int) -> int:
    """How many files each of ``parts`` equal parts needs so that no task holds more than about ``MESSAGES_PER_FILE``."""
    return max(1, math.ceil(messages.count() / parts / MESSAGES_PER_FILE))


def stage_messages(messages: DataFrame, folder: str, parts: int, files: int = 1) -> list[str]:
    """Cut messages into ``parts`` contiguous ranges of arrival order, one folder each.

    One range shuffle and one write, with ``files`` tasks and as many files for
    each part. Returns the folders in arrival order; :func:`deliver` publishes
    them one by one to a landing folder a file stream source reads.
    """
    ranged = (messages.select(*S.MESSAGE_SCHEMA.fieldNames())
              .repartitionByRange(parts * files, *S.ARRIVAL_ORDER)
              .withColumn("_part", F.floor(F.spark_partition_id() / files).cast("int")))
    ranged.write.mode("overwrite").partitionBy("_part").parquet(folder)
    return [f"{folder.rstrip('/')}/_part={i}" for i in range(parts)]


def deliver(spark, part: str, landing: str, files: int = 1) -> None:
    """Publish one staged part to the landing folder as ``files`` new files, as a producer appends to a topic.

    The same number of files for every part keeps a part in one micro-batch
    of a source that takes that many files per trigger.
    """
    messages = spark.read.parquet(part)
    dealt = messages.coalesce(1) if files == 1 else messages.repartition(files, *S.ARRIVAL_ORDER)
    dealt.write.mode("append").parquet(landing)
