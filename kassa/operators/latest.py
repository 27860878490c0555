"""Latest version per key, and the DataFrame form of a keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa import schema as S


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order``.

    Runs as a ``max_by`` aggregate, so each map task first keeps only its own
    latest row per key; a hot key never gathers all its rows into one task.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in rows.columns if c not in keys]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


LATEST_COLUMNS = ["transaction_id", "partition", "offset", "timestamp"] + S.TXN_COLUMNS[1:]


def latest_transactions(decoded: DataFrame) -> DataFrame:
    """The last-arrived decoded version of each transaction id, with its message position.

    Arrival order is ascending (timestamp, partition, offset); ids compare as
    exact text. A restatement replaces every field, nulls included.
    """
    values = [c for c in LATEST_COLUMNS if c != "transaction_id"]
    return latest_per_key(decoded, S.TXN_KEY, S.ARRIVAL_ORDER, values).select(*LATEST_COLUMNS)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert as a DataFrame: rows of ``changes`` replace target rows with their key.

    ``changes`` must hold one row per key. Target rows with other keys pass
    unchanged. Applying the same changes again yields the same table.
    """
    values = [c for c in target.columns if c not in keys]
    changed = changes.select(*keys, F.struct(*values).alias("_changed"), F.lit(True).alias("_is_changed"))
    merged = target.join(changed, list(keys), "full_outer")
    return merged.select(*[F.when(F.col("_is_changed"), F.col("_changed")[c]).otherwise(F.col(c)).alias(c) if c in values else c
                           for c in target.columns])


def upsert_transactions(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """The transactions table after upserting the latest version of every decoded id."""
    latest = latest_transactions(decoded).select(*S.TXN_COLUMNS)
    return upsert(stored.select(*S.TXN_COLUMNS), latest, S.TXN_KEY)
