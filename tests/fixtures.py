"""Hand-built messages for the tests; all of them are made up."""

from __future__ import annotations

import datetime as dt
import json

from kassa import schema as S

BASE = {"transactionId": "t1", "productId": "product1", "productName": "laptop",
        "productPrice": 10.0, "productQuantity": 2, "productBrand": "sony", "totalAmount": 20.0,
        "currency": "USD", "customerId": "user1", "transactionDate": "2024-02-01 10:00:00.000000",
        "payMethod": "credit_card"}

# (id, name, price, quantity, total, currency, date), in arrival order.
GOLDEN = [
    ("t1", "laptop", 10.00, 2, 20.00, "USD", "2024-02-01 10:00:00.000000"),
    ("t2", "laptop", 5.50, 1, 5.50, "VND", "2024-02-01 11:00:00.000000"),
    ("t3", "mobile", 7.25, 4, 29.00, "USD", "2024-02-01 11:00:00.000000"),
    ("t4", "laptop", 1.25, 8, 10.00, "USD", "2024-02-02 09:00:00.000000"),
    ("t5", "mobile", 50.00, 2, 100.00, "USD", "2025-01-15 08:00:00.000000"),
    ("t1", "laptop", 10.00, 3, 30.00, "USD", "2024-02-02 12:00:00.000000"),
    ("t6", "tablet", 3.00, 1, 3.00, "VND", "2023-12-31 23:59:00.123456"),
]


def payload(**fields) -> str:
    d = dict(BASE)
    d.update(fields)
    return json.dumps(d)


def messages(spark, payloads, partitions=None, start=dt.datetime(2024, 3, 1)):
    """A message table from payload texts: arrival one second apart, in list order."""
    rows = []
    for i, p in enumerate(payloads):
        part = partitions[i] if partitions else 0
        key = None
        if p is not None:
            try:
                value = json.loads(p)
                key = value.get("transactionId") if isinstance(value, dict) else None
            except (ValueError, RecursionError):
                key = None
        rows.append((None if key is None else str(key).encode(),
                     None if p is None else p.encode(), S.TOPIC, part, i,
                     start + dt.timedelta(seconds=i), 1))
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def golden_messages(spark):
    return messages(spark, [
        payload(transactionId=i, productName=n, productPrice=p, productQuantity=q, totalAmount=t,
                currency=c, transactionDate=d) for i, n, p, q, t, c, d in GOLDEN])
