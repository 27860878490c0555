"""Plain-Python versions of the jobs, written independently of Spark, to test against.

They run on collected rows of the small sample tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ["transactionId", "productId", "productName", "productPrice", "productQuantity",
          "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "payMethod"]
COLUMNS = ["transaction_id", "product_id", "product_name", "product_price", "product_quantity",
           "product_brand", "total_amount", "currency", "customer_id", "transaction_date",
           "pay_method"]
NUMBERS = {"productPrice", "productQuantity", "totalAmount"}
REQUIRED = {"transactionId", "productName", "transactionDate"}
# Numeric text: an ASCII decimal number, optionally signed, with an exponent,
# white space around it allowed.
NUMBER_RE = re.compile(r"^[ \t\n\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*$")
DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{1,6})$")


def parse_date(text, millis=False):
    m = DATE_RE.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if millis:
        return base + dt.timedelta(milliseconds=int(frac))
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")))


def decode_value(raw, millis=False):
    """('ok', row) | ('skip', None) | ('reject', None) for one message value."""
    if raw is None:
        return "reject", None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "reject", None
    if text.strip() == "":
        return "reject", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "reject", None
    if obj is None:
        return "skip", None
    if not isinstance(obj, dict):
        return "reject", None
    if set(obj) - set(FIELDS):
        return "reject", None
    for f in REQUIRED:
        if obj.get(f) is None:
            return "reject", None
    out = {}
    for f, c in zip(FIELDS, COLUMNS):
        x = obj.get(f)
        if isinstance(x, (dict, list)):
            return "reject", None
        if f in NUMBERS:
            if x is None:
                num = 0.0
            elif isinstance(x, bool):
                return "reject", None
            elif isinstance(x, str):
                if not NUMBER_RE.match(x):
                    return "reject", None
                num = float(x)
            else:
                num = float(x)
            out[c] = int(num) if f == "productQuantity" else num
        elif f == "transactionDate":
            ts = parse_date(x, millis)
            if ts is None:
                return "reject", None
            out[c] = ts
        else:
            if x is None:
                out[c] = None
            elif isinstance(x, bool):
                out[c] = "true" if x else "false"
            else:
                out[c] = str(x)
    return "ok", out


def decode_rows(messages, millis=False):
    """Messages (dicts with key, value, partition, offset, timestamp) to accepted, rejected lists."""
    ok, bad = [], []
    for m in messages:
        kind, row = decode_value(m["value"], millis)
        if kind == "ok":
            row.update(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"],
                       key=m["key"])
            ok.append(row)
        elif kind == "reject":
            bad.append((m["partition"], m["offset"]))
    return ok, bad


def money(x) -> Decimal:
    return Decimal(repr(float(x)))


def round_cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def arrival_key(row):
    return (row["timestamp"], row["partition"], row["offset"])


def latest_by_id(rows):
    best = {}
    for r in rows:
        cur = best.get(r["transaction_id"])
        if cur is None or arrival_key(r) > arrival_key(cur):
            best[r["transaction_id"]] = r
    return best
