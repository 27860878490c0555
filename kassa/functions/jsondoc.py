"""Transactions as JSON documents and topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions import timefmt

# Options that keep null fields in the JSON text instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}


def _field(field: str, date_text: Column) -> Column:
    column = dict(S.FIELD_COLUMNS)[field]
    if field == "transactionDate":
        return date_text.alias(field)
    return F.col(column).alias(field)


def transaction_json(field_order: list[str] | None = None, millis_as_written: bool = False) -> Column:
    """The row's transaction as compact JSON with camelCase keys; nulls written as null.

    ``transactionDate`` carries six fraction digits, or, with
    ``millis_as_written``, three zeros and the millisecond.
    """
    ts = F.col("transaction_date")
    date_text = (timefmt.format_millis_as_written(ts) if millis_as_written
                 else timefmt.format_micros(ts))
    order = field_order or S.PAYLOAD_FIELDS
    return F.to_json(F.struct(*[_field(f, date_text) for f in order]), KEEP_NULLS)
