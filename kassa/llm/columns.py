"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Parts that the rows of a frequent key are dealt to; one for each bit of a long.
KEY_PARTS = 64


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of ``separators`` (a regular expression class)."""
    return F.array_remove(F.split(text, f"{separators}+"), "")


def text_of(df: DataFrame, text_col: str) -> Column:
    """The text column as a string, null read as the empty text."""
    return F.coalesce(df[text_col].cast("string"), F.lit(""))


def beside_group(rows: DataFrame, key: str, spread_by: str, **values: Column) -> DataFrame:
    """The rows with aggregates over all rows of the same ``key``; rows without a key are left out.

    The aggregates are combined before they are shuffled, and come back once
    for each part of ``spread_by`` that the key has. So the rows of a
    frequent key meet them in many tasks instead of one.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(KEY_PARTS)).cast("int"))
    groups = dealt.groupBy(key).agg(*[v.alias(name) for name, v in values.items()],
                                    F.bit_or(F.expr("shiftleft(1L, _part)")).alias("_parts"))
    present = F.filter(F.array(*map(F.lit, range(KEY_PARTS))), lambda part: F.getbit("_parts", part) == 1)
    return dealt.join(groups.select(key, *values, F.explode(present).alias("_part")), [key, "_part"]).drop("_part")
