"""Keyed stores kept current by idempotent upserts, on plain Parquet folders.

A store folder holds the starting contents under ``base/`` and, for every
micro-batch that wrote to it, the upserted rows under ``changes/batch=<id>/``.
Writing a batch replaces that batch's folder, so a replayed batch leaves the
store as it was. Reading merges on read: the latest change per change key is
upserted onto the base. Appends stay proportional to the batch, never to the
table; :meth:`KeyedStore.compact` folds them into one change per key.

Two orders pick the latest change. Totals are absolute running values, so the
latest batch wins. Transactions and documents carry their message's arrival
key (timestamp, partition, offset), so the last-arrived version wins whatever
the batch boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.latest import upsert

BATCH = "_batch"
ARRIVAL = "_arrival"
#: How many writes a change stands for.
WRITES = "_writes"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names existing files.

    Checked through the data source API: loading lists the path on the driver
    and raises when it is missing; no job runs.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def write_json(spark: SparkSession, path: str, doc: dict) -> None:
    spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first().value)


class KeyedStore:
    """A table under ``path`` with primary key ``keys`` and the given columns.

    ``change_keys`` (default: ``keys``) is the key one batch writes one row per;
    ``reduce``, if given, turns the latest changes into table rows (one per
    table key) before they are upserted onto the base.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str],
                 keys: Sequence[str], by_arrival: bool = False,
                 change_keys: Sequence[str] | None = None,
                 change_columns: Sequence[str] | None = None,
                 reduce: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.keys = list(keys)
        self.by_arrival = by_arrival
        self.change_keys = list(change_keys or keys)
        self.change_columns = list(change_columns or columns)
        self.reduce = reduce

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.base_path}/_SUCCESS")

    def create(self, initial: DataFrame) -> None:
        """Write the starting contents once; a store that exists is left alone."""
        if not self.exists():
            initial.select(*self.columns).write.mode("overwrite").parquet(self.base_path)

    def has_changes(self) -> bool:
        return path_exists(self.spark, self.changes_path)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one batch: one row per change key, plus ``_arrival`` when ordered by arrival."""
        cols = self.change_columns + ([ARRIVAL] if self.by_arrival else [])
        (rows.select(*cols).withColumns({BATCH: F.lit(batch_id).cast("bigint"), WRITES: F.lit(1).cast("bigint")})
         .write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}"))

    def changes(self) -> DataFrame:
        return (self.spark.read.option("basePath", self.changes_path)
                .parquet(self.changes_path).drop("batch"))

    def order(self):
        if self.by_arrival:
            return F.struct(F.col(ARRIVAL), F.col(BATCH))
        return F.col(BATCH)

    def latest_changes(self) -> DataFrame:
        """The latest change of every change key, with its place in the order and the number of writes."""
        values = [c for c in self.change_columns if c not in self.change_keys] + [BATCH] + ([ARRIVAL] if self.by_arrival else [])
        latest = self.changes().groupBy(*self.change_keys).agg(
            F.max_by(F.struct(*values), self.order()).alias("_v"), F.sum(WRITES).alias(WRITES))
        return latest.select(*self.change_keys, *[F.col(f"_v.{c}").alias(c) for c in values], WRITES)

    def read(self) -> DataFrame:
        """Current contents: the base with the latest change of every key upserted onto it."""
        base = self.spark.read.parquet(self.base_path).select(*self.columns)
        if not self.has_changes():
            return base
        rows = self.latest_changes()
        if self.reduce is not None:
            rows = self.reduce(rows)
        return upsert(base, rows.select(*self.columns), self.keys)

    def compact(self, folder: str) -> "KeyedStore":
        """Write a new store at ``folder`` that holds the same with one change per key.

        Changes keep their place in the order and the store its checkpoint, so
        the stream goes on with the new store where it stopped.
        """
        fresh = KeyedStore(self.spark, folder, self.columns, self.keys, self.by_arrival,
                           self.change_keys, self.change_columns, self.reduce)
        self.spark.read.parquet(self.base_path).write.parquet(fresh.base_path)
        if self.has_changes():
            self.latest_changes().write.parquet(f"{fresh.changes_path}/batch=-1")
        if path_exists(self.spark, f"{self.path}/_checkpoint"):
            write_json(self.spark, f"{fresh.path}/_checkpoint", read_json(self.spark, f"{self.path}/_checkpoint"))
        return fresh

    # A store remembers the stream checkpoint that keeps it, so a restart that
    # lost its checkpoint cannot overwrite totals with partial ones.
    def bind_checkpoint(self, checkpoint: str) -> None:
        """Check that the store may be written by the stream checkpointed at ``checkpoint``.

        Raises when the store already took batches but the checkpoint holds no
        commits (it was lost or never existed), or when the store is kept by
        another checkpoint.
        """
        meta = f"{self.path}/_checkpoint"
        if path_exists(self.spark, meta):
            bound = read_json(self.spark, meta)["checkpoint"]
            if bound != checkpoint:
                raise RuntimeError(f"store {self.path} is kept by checkpoint {bound}, not {checkpoint}")
        if self.has_changes() and not path_exists(self.spark, f"{checkpoint.rstrip('/')}/commits"):
            raise RuntimeError(
                f"store {self.path} holds streamed totals but checkpoint {checkpoint} is missing; "
                "restarting would overwrite them with partial totals. Rebuild the store from "
                "the retained topic instead.")
        if not path_exists(self.spark, meta):
            write_json(self.spark, meta, {"checkpoint": checkpoint})
