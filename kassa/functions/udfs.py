"""The few Python helpers that run inside Spark tasks, as Arrow-batched pandas UDFs.

This module imports nothing from the package, and is pickled by value, so
executors need only pandas, not the package itself.
"""

from __future__ import annotations

import ast
import json
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_spelling(text: str | None) -> str | None:
    """NFKC normalisation, then removal of all white space, then full case folding."""
    if text is None:
        return None
    nfkc = unicodedata.normalize("NFKC", text)
    return "".join(ch for ch in nfkc if not ch.isspace()).casefold()


@F.pandas_udf(T.StringType())
def fold_spelling_udf(names: pd.Series) -> pd.Series:
    return names.map(fold_spelling)


#: A transaction time whose separator is a ``T`` or whose fraction is missing.
LOOSE_TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]{1,6})?")


def _no_json(text: str):
    raise ValueError(f"{text} is no JSON number")


def _value_of(text: str):
    """The JSON value of the text, or that of a Python literal; numbers come as their text, so no digit is lost."""
    try:
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=_no_json)
    except ValueError:
        return ast.literal_eval(text.strip())


def repair_message(text: str | None, key: str | None, fields: list[str]) -> str | None:
    """The message that a rejected one clearly stands for, as JSON with the given fields; None if that is unclear.

    A Python literal counts as the JSON it matches, and a list of one object as the
    object. Field names match in any ASCII case, other fields are dropped, and two
    names for one field are unclear. A missing id is the message's key. A time may
    have a ``T`` before it and no fraction. The result may still be one that decoding rejects.
    """
    if text is None:
        return None
    try:
        value = _value_of(text)
        if isinstance(value, list) and len(value) == 1:
            value = value[0]
        if not isinstance(value, dict):
            return None
        known, message = {f.lower(): f for f in fields}, {}
        for name, content in value.items():
            field = known.get(name.lower()) if isinstance(name, str) and name.isascii() else None
            if field in message:
                return None
            if field is not None:
                is_number = isinstance(content, (int, float)) and not isinstance(content, bool)
                message[field] = str(content) if is_number else content
        if message.get("transactionId") is None:
            message["transactionId"] = key
        time = message.get("transactionDate")
        loose = LOOSE_TIME.fullmatch(time) if isinstance(time, str) else None
        if loose:
            message["transactionDate"] = f"{loose[1]} {loose[2]}{loose[3] or '.0'}"
        return json.dumps(message)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def repair_message_udf(fields: list[str]):
    """:func:`repair_message` over the columns of texts and keys."""
    @F.pandas_udf(T.StringType())
    def repair(texts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([repair_message(t, k, fields) for t, k in zip(texts, keys)], dtype=object)
    return repair


cloudpickle.register_pickle_by_value(sys.modules[__name__])
