"""Deal rows to numbered shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: there is no
ring or table to keep, and adding a shard moves rows only into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key.

    Each key draws its own series of growing jump targets; its shard is the
    last target below the number of shards.
    """
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")
    state = np.asarray(keys, dtype=np.uint64).copy()
    at = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((at[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        at[moving] = target[inside]
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, the row's gapless ``slot`` in it, and ``grown_shard``, its shard if one more were added.

    Slots are numbered in independent buckets of each shard and then shifted
    by the sizes of the buckets before, so no task holds a whole shard. All
    rows stay: repeated rows get slots of their own, rows with a null key
    share a shard, an empty table stays empty. Columns that already have one
    of the three names are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(F.lit("slot bucket"), *[F.col(f"`{c}`") for c in kept if c in _hashable(docs)])
    placed = (docs.select(*[f"`{c}`" for c in kept])
              .withColumn("shard", shard_of(F.col(f"`{key}`"), shards))
              .withColumn("grown_shard", shard_of(F.col(f"`{key}`"), shards + 1))
              .withColumn("_bucket", F.pmod(row_hash, F.lit(buckets)).cast("int")))
    sizes = placed.groupBy("shard", "_bucket").count()
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("shard").alias("_shard"), F.col("_bucket").alias("_start_bucket"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_bucket").orderBy(F.col(f"`{key}`"))
    return (placed.withColumn("_nth", F.row_number().over(inside))
            .join(starts, (F.col("shard") == F.col("_shard")) & (F.col("_bucket") == F.col("_start_bucket")))
            .select(*[f"`{c}`" for c in kept], "shard",
                    (F.col("_start") + F.col("_nth") - 1).alias("slot"), "grown_shard"))


def _hashable(docs: DataFrame) -> set[str]:
    """Columns of plain types; the row hash needs only enough of them to spread the rows."""
    return {c for c, kind in docs.dtypes if kind in ("bigint", "int", "smallint", "tinyint", "date", "timestamp")}
