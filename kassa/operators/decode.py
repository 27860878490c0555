"""Decoding of raw topic messages into typed transactions.

A message value is UTF-8 JSON holding one transaction with camelCase fields.
Decoding is strict about structure and lenient about scalars, as a bean-style
JSON mapper is:

* rejected: a null, empty or non-UTF-8 value; text that is not JSON; JSON that
  is not an object; an unknown field or a field name in another case; a missing
  or null ``transactionId``, ``productName`` or ``transactionDate``; an object
  or array where a scalar belongs; non-numeric text for a number; a date that
  is not ``yyyy-MM-dd HH:mm:ss`` with a 1 to 6 digit fraction naming a real
  calendar time;
* skipped without a reject: the literal ``null``;
* accepted leniently: a missing or null number is 0, numeric text is the
  number, a fractional quantity truncates toward zero, a numeric id becomes
  its decimal text, white space around the JSON is allowed.

All of it runs as built-in SQL expressions on Spark's variant type: the value
is parsed once per message, and nothing leaves the JVM. The expressions are
written as SQL text so that building the plan costs a few calls, not thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions import timefmt
from kassa.functions.timefmt import sql_string
from kassa.functions.udfs import repair_message_udf

REASON = "reject_reason"
LITERAL_NULL = "is_literal_null"
VALUE_TEXT = "value_text"

DECIMAL_READING = "decimal"
MILLIS_READING = "milliseconds"


def _is_null(f: str) -> str:
    return f"(`_f_{f}` IS NULL OR `_t_{f}` = 'VOID')"


def _is_nested(f: str) -> str:
    return f"(startswith(`_t_{f}`, 'OBJECT') OR startswith(`_t_{f}`, 'ARRAY'))"


def _string(f: str) -> str:
    return f"try_variant_get(`_f_{f}`, '$', 'string')"


#: Numeric text: a decimal number with optional sign, exponent and white space around it.
NUMBER_TEXT = r"'^[ \\t\\n\\r]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\r]*$'"


def _text(f: str) -> str:
    """A string field; a number becomes the text it was sent as, which the variant's own text may shorten."""
    sent = rf"""regexp_extract({VALUE_TEXT}, '(?s).*"{f}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    return (f"CASE WHEN `_t_{f}` IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith(`_t_{f}`, 'DECIMAL') "
            f"THEN coalesce(nullif({sent}, ''), {_string(f)}) ELSE {_string(f)} END")


def _number(f: str) -> str:
    return (f"CASE WHEN {_is_null(f)} THEN CAST(0 AS DOUBLE) "
            f"WHEN `_t_{f}` = 'STRING' THEN CASE WHEN {_string(f)} RLIKE {NUMBER_TEXT} THEN try_cast({_string(f)} AS DOUBLE) END "
            f"WHEN `_t_{f}` = 'BOOLEAN' THEN CAST(NULL AS DOUBLE) "
            f"ELSE try_variant_get(`_f_{f}`, '$', 'double') END")


def parse_messages(messages: DataFrame, date_reading: str = DECIMAL_READING,
                   with_key: bool = False, with_text: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Every message with its decoded fields, a reject reason and a literal-null flag.

    The result keeps the message columns ``partition``, ``offset`` and
    ``timestamp`` (and ``key`` with ``with_key``), adds ``value_text`` (with
    ``with_text``, needed for the quarantine), the eleven transaction columns
    (null on rejected messages), ``reject_reason`` (null when accepted) and
    ``is_literal_null``. ``keep`` names further message columns to keep. Nothing is filtered; :func:`accepted` and
    :func:`rejected` split the rows. Leaving out what is not needed keeps the
    key out of the scan and the raw text out of the decoded rows.
    """
    if date_reading not in (DECIMAL_READING, MILLIS_READING):
        raise ValueError(f"unknown date reading {date_reading!r}")
    # Of a repeated field the last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = S.PAYLOAD_FIELDS
    base = messages.selectExpr(
        *keep, *(["key"] if with_key else []), "partition", "offset", "timestamp",
        f"CAST(value AS STRING) AS {VALUE_TEXT}",
        "value IS NULL AS _value_null",
        "CASE WHEN value IS NULL THEN TRUE ELSE is_valid_utf8(CAST(value AS STRING)) END AS _utf8")
    # A JSON parser stops after the first value. Inside an array, text after it either breaks the
    # array or adds elements, so exactly the value and the closing mark may come out.
    parsed = base.selectExpr("*", f"try_parse_json(concat('[', {VALUE_TEXT}, ',0]')) AS _list")
    parsed = parsed.selectExpr("*", "try_variant_get(_list, '$', 'array<variant>') AS _items")
    parsed = parsed.selectExpr("*", "CASE WHEN size(_items) = 2 THEN _items[0] END AS _v")
    parsed = parsed.selectExpr("*", "try_variant_get(_v, '$', 'map<string,variant>') AS _obj")
    parsed = parsed.selectExpr("*", *[f"_obj[{sql_string(f)}] AS `_f_{f}`" for f in fields])
    typed = parsed.selectExpr("*", *[f"schema_of_variant(`_f_{f}`) AS `_t_{f}`" for f in fields])

    values = {f: _text(f) for f in S.STRING_FIELDS}
    values.update({f: _number(f) for f in S.DOUBLE_FIELDS})
    values["productQuantity"] = f"try_cast({_number('productQuantity')} AS INT)"
    values["transactionDate"] = _string("transactionDate")
    decoded = typed.selectExpr("*", *[f"{e} AS `_d_{f}`" for f, e in values.items()])

    allowed = "array(" + ", ".join(sql_string(f) for f in fields) + ")"
    unknown = f"array_except(map_keys(_obj), {allowed})"
    checks = [
        ("_value_null", "'null_value'"),
        ("NOT _utf8", "'invalid_utf8'"),
        (f"trim({VALUE_TEXT}) = ''", "'empty_value'"),
        ("_v IS NULL", "'malformed_json'"),
        ("is_variant_null(_v)", "CAST(NULL AS STRING)"),
        ("_obj IS NULL", "'not_an_object'"),
        (f"size({unknown}) > 0", f"concat('unknown_field:', array_join({unknown}, ','))"),
    ]
    checks += [(_is_null(f), sql_string(f"missing_{f}")) for f in S.REQUIRED_FIELDS]
    checks += [(_is_nested(f), sql_string(f"nested_value:{f}")) for f in fields]
    checks += [(f"`_d_{f}` IS NULL", sql_string(f"non_numeric:{f}"))
               for f in S.DOUBLE_FIELDS + S.INT_FIELDS]
    checks.append((f"NOT {timefmt.wire_time_ok_sql('`_d_transactionDate`')}", "'bad_transactionDate'"))
    reason = "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in checks) + " END"

    with_reason = decoded.selectExpr(
        "*", f"{reason} AS {REASON}",
        f"coalesce(is_variant_null(_v), FALSE) AS {LITERAL_NULL}",
        f"{timefmt.wire_time_sql('`_d_transactionDate`', date_reading == MILLIS_READING)} AS _ts")

    ok = f"({REASON} IS NULL AND NOT {LITERAL_NULL})"
    out = {c: f"CASE WHEN {ok} THEN `_d_{S.FIELD_OF[c]}` END" for c in S.TXN_COLUMNS}
    out["transaction_date"] = f"CASE WHEN {ok} THEN _ts END"
    passed = ([*keep] + (["key"] if with_key else []) + ["partition", "offset", "timestamp"]
              + ([VALUE_TEXT] if with_text else []))
    members = ([(c, f"`{c}`") for c in passed] + list(out.items())
               + [(REASON, REASON), (LITERAL_NULL, LITERAL_NULL)])
    struct = "named_struct(" + ", ".join(f"{sql_string(n)}, {e}" for n, e in members) + ")"
    # The identity generator keeps later filters on the decoded columns from
    # being pushed into these projections: pushing them would inline the parse
    # into every reference of the predicate.
    return with_reason.selectExpr(f"inline(array({struct}))")


DECODED_COLUMNS = ["partition", "offset", "timestamp"] + S.TXN_COLUMNS

FAIL = "fail"
SET_ASIDE = "set_aside"


def accepted(parsed: DataFrame, on_reject: str = FAIL) -> DataFrame:
    """Accepted rows of :func:`parse_messages`, literal nulls dropped.

    ``on_reject='fail'`` makes the job raise at the first rejected message it
    meets, inside the same scan; ``'set_aside'`` leaves rejects to
    :func:`rejected` (route them to a quarantine with
    :func:`kassa.sinks.files.write_quarantine`).
    """
    if on_reject == FAIL:
        msg = F.concat(F.lit("rejected message at partition "), F.col("partition").cast("string"),
                       F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col(REASON))
        keep = F.when(F.col(REASON).isNotNull(), F.raise_error(msg)).otherwise(~F.col(LITERAL_NULL))
    elif on_reject == SET_ASIDE:
        keep = F.col(REASON).isNull() & ~F.col(LITERAL_NULL)
    else:
        raise ValueError(f"unknown on_reject mode {on_reject!r}")
    return parsed.filter(keep)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`parse_messages`: position, raw text and reason."""
    return (parsed.filter(F.col(REASON).isNotNull())
            .select("partition", "offset", VALUE_TEXT, F.col(REASON).alias("reason")))


def decode_transactions(messages: DataFrame, on_reject: str = FAIL,
                        date_reading: str = DECIMAL_READING) -> DataFrame:
    """Typed transactions with their message position and timestamp.

    Columns: partition, offset, timestamp, then the eleven transaction columns.
    By default a rejected message fails the job.
    """
    parsed = parse_messages(messages, date_reading, with_text=False)
    return accepted(parsed, on_reject).select(*DECODED_COLUMNS)


def decode_with_key(messages: DataFrame, on_reject: str = FAIL,
                    date_reading: str = DECIMAL_READING) -> DataFrame:
    """As :func:`decode_transactions`, keeping the message key."""
    parsed = parse_messages(messages, date_reading, with_key=True, with_text=False)
    return accepted(parsed, on_reject).select("key", *DECODED_COLUMNS)


def decode_rejects(messages: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected message with its raw text and a reason."""
    return rejected(parse_messages(messages))


def repaired_messages(parsed: DataFrame) -> DataFrame:
    """The rejected rows of :func:`parse_messages` as messages to decode again, at their own places.

    ``parsed`` needs the key and the text. What :func:`kassa.functions.udfs.repair_message`
    can't repair, and text that is not UTF-8, has a null value and is rejected again.
    """
    key = F.when(F.expr("is_valid_utf8(CAST(key AS STRING))"), F.col("key").cast("string"))
    text = F.when(F.col(REASON) != "invalid_utf8", F.col(VALUE_TEXT))
    return parsed.filter(F.col(REASON).isNotNull()).select(
        "key", repair_message_udf(S.PAYLOAD_FIELDS)(text, key).cast("binary").alias("value"), *S.MESSAGE_POSITION, "timestamp")
