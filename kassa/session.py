"""Session settings the jobs depend on."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Transaction times are UTC wall-clock values; calendar dates and month keys
    must not shift with the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and stream checkpoints must land on storage every executor
    can reach, never a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        # Unset: a path without a scheme lies on the cluster's default file system.
        sc.setCheckpointDir("/tmp/kassa/checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A streaming query fixes its state partitions from this setting when it
    first starts and keeps them in its checkpoint, so streams are started
    inside this block with a count sized to the cluster, not to batch jobs.
    """
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def state_partitions(spark: SparkSession, requested: int | None = None) -> int:
    """State partitions for a new stream: as requested, else one per core of the cluster."""
    return requested or spark.sparkContext.defaultParallelism
