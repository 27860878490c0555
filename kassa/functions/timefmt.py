"""Parsing and printing of transaction times.

The producer writes UTC wall-clock times as ``yyyy-MM-dd HH:mm:ss.ffffff``.
Two readings exist: the intended one, where the fraction is a decimal fraction
of a second, and the literal one of a lenient ``SSS`` date parser, where the
digits after the dot are a count of milliseconds added to the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of transactionDate: date, space, time, dot, 1 to 6 fraction digits.
WIRE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"
WIRE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def wire_time_ok_sql(c: str) -> str:
    """SQL: true when text ``c`` has the wire format and names a real calendar time."""
    return (f"(rlike({c}, {sql_string(WIRE_PATTERN)}) AND "
            f"try_to_timestamp({c}, {sql_string(WIRE_FORMAT)}) IS NOT NULL)")


def wire_time_sql(c: str, fraction_as_millis: bool = False) -> str:
    """SQL: wire text ``c`` to timestamp_ntz; null unless :func:`wire_time_ok_sql` holds.

    By default the fraction is a decimal fraction (.5 is 500 ms). With
    ``fraction_as_millis`` the digits after the dot are a count of milliseconds
    added to the time, as a lenient ``SSS`` parser reads them: ``.123456``
    adds 123.456 s and ``.5`` adds 5 ms; the sum may cross midnight.
    """
    if fraction_as_millis:
        whole = f"to_timestamp_ntz(substring_index({c}, '.', 1), {sql_string(SECONDS_FORMAT)})"
        millis = f"CAST(substring_index({c}, '.', -1) AS BIGINT)"
        parsed = f"timestampadd(MILLISECOND, {millis}, {whole})"
    else:
        parsed = f"to_timestamp_ntz({c}, {sql_string(WIRE_FORMAT)})"
    return f"CASE WHEN {wire_time_ok_sql(c)} THEN {parsed} END"


def parse_wire_time(column: str, fraction_as_millis: bool = False) -> Column:
    """Column form of :func:`wire_time_sql` for a column name."""
    return F.expr(wire_time_sql(f"`{column}`" if "." not in column else column, fraction_as_millis))


def format_micros(ts: Column) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm:ss.ffffff`` with six fraction digits."""
    return F.date_format(ts, WIRE_FORMAT)


def format_millis_as_written(ts: Column) -> Column:
    """Timestamp printed the lenient way: three zeros, then the millisecond.

    10:00:00.456789 prints as 10:00:00.000456; the microseconds are lost.
    """
    return F.concat(F.date_format(ts, SECONDS_FORMAT), F.lit(".000"), F.date_format(ts, "SSS"))


def format_java_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: fraction without trailing zeros, at least one digit."""
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(F.date_format(ts, SECONDS_FORMAT), F.lit("."),
                    F.when(frac == "", F.lit("0")).otherwise(frac))
