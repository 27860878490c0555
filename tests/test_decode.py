"""The decoder against a plain-Python decoder, and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import decode as D
from kassa.sources import tables
from tests import brute


def _collect_messages(spark, folder):
    return [r.asDict() for r in tables.read_messages(spark, folder).collect()]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
@pytest.mark.parametrize("millis", [False, True])
def test_decoder_matches_plain_python(spark, request, folder_fixture, millis):
    folder = request.getfixturevalue(folder_fixture)
    msgs = _collect_messages(spark, folder)
    want_ok, want_bad = brute.decode_rows(msgs, millis)
    reading = D.MILLIS_READING if millis else D.DECIMAL_READING
    m = tables.read_messages(spark, folder)
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in D.decode_transactions(m, D.SET_ASIDE, reading).collect()}
    assert len(got) == len(want_ok)
    for w in want_ok:
        g = got[(w["partition"], w["offset"])]
        for c in brute.COLUMNS:
            assert g[c] == w[c], (c, g, w)
    bad = {(r["partition"], r["offset"]) for r in D.decode_rejects(m).collect()}
    assert bad == set(want_bad)
    # every message is accepted, rejected or a literal null, exactly once
    nulls = D.parse_messages(m).filter(F.col(D.LITERAL_NULL)).count()
    assert len(got) + len(bad) + nulls == len(msgs)


def _messages(spark, values):
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v,
             i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(S.TOPIC).alias("topic"),
        F.lit(0).alias("partition"), "offset",
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("timestamp"),
        F.lit(1).alias("timestamp_type"))


GOOD = ('{"transactionId": "t1", "productId": "p1", "productName": "laptop", '
        '"productPrice": 10.0, "productQuantity": 2, "productBrand": "sony", "totalAmount": 20.0, '
        '"currency": "USD", "customerId": "user1", "transactionDate": "2024-02-01 10:00:00.000000", '
        '"payMethod": "credit_card"}')


def _variant(**changes):
    import json
    d = json.loads(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up messages for the test; several are deliberately malformed.
EDGE_CASES = [
    (GOOD, "ok"),
    ("  \n" + GOOD + "\t ", "ok"),
    (GOOD[:40], "reject"),
    (GOOD.replace('"', "'"), "reject"),
    ("[" + GOOD + "]", "reject"),
    ("", "reject"),
    (None, "reject"),
    ("null", "skip"),
    (" null ", "skip"),
    (_variant(couponCode="x"), "reject"),
    (_variant(transactionId=KeyError, TransactionId="t1"), "reject"),
    (_variant(transactionId=KeyError), "reject"),
    (_variant(productName=None), "reject"),
    (_variant(transactionDate=KeyError), "reject"),
    (_variant(productPrice=KeyError), "ok"),
    (_variant(productBrand=None), "ok"),
    (_variant(productPrice="12.5"), "ok"),
    (_variant(productPrice="abc"), "reject"),
    (_variant(productQuantity=2.7), "ok"),
    (_variant(productQuantity=-2.7), "ok"),
    (_variant(transactionId=7), "ok"),
    (_variant(payMethod={"kind": "card"}), "reject"),
    (_variant(customerId=["a"]), "reject"),
    (_variant(transactionDate="2024-01-01T00:00:00"), "reject"),
    (_variant(transactionDate="2024-01-01 00:00:00"), "reject"),
    (_variant(transactionDate="2024-01-01 00:00:00.5"), "ok"),
    (_variant(transactionDate="2024-02-30 00:00:00.000000"), "reject"),
    (_variant(transactionDate="2024-01-01 00:00:00.1234567"), "reject"),
    (_variant(transactionDate="2023-12-31 23:59:00.123456"), "ok"),
    (b"\xff\xfe{}", "reject"),
    (GOOD + " xyz", "reject"),
    (GOOD + GOOD, "reject"),
    (GOOD + "}", "reject"),
    ("null x", "reject"),
    *[(_variant(totalAmount=text), "reject") for text in ("NaN", "Infinity", "inf", "5d", "5f")],
    (GOOD.replace('"currency": "USD"', '"currency": "EUR", "currency": "USD"'), "ok"),
]


def test_edge_cases(spark):
    m = _messages(spark, [v for v, _ in EDGE_CASES])
    parsed = {r["offset"]: r for r in D.parse_messages(m).collect()}
    for i, (v, want) in enumerate(EDGE_CASES):
        r = parsed[i]
        got = ("skip" if r[D.LITERAL_NULL] else "reject" if r[D.REASON] else "ok")
        assert got == want, (v, r[D.REASON])
        kind, row = brute.decode_value(v.encode() if isinstance(v, str) else v)
        assert kind == want, v
        if want == "ok":
            for c in brute.COLUMNS:
                assert r[c] == row[c], (v, c, r[c], row[c])
    assert parsed[16]["product_price"] == 12.5
    assert parsed[18]["product_quantity"] == 2
    assert parsed[19]["product_quantity"] == -2
    assert parsed[20]["transaction_id"] == "7"
    assert parsed[14]["product_price"] == 0.0
    assert parsed[25]["transaction_date"] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_as_written_reads_fraction_as_millis(spark):
    m = _messages(spark, [_variant(transactionDate="2023-12-31 23:59:00.123456"),
                          _variant(transactionDate="2024-01-01 00:00:00.5")])
    got = [r["transaction_date"] for r in
           D.decode_transactions(m, date_reading=D.MILLIS_READING).orderBy("offset").collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 1, 3, 456000), dt.datetime(2024, 1, 1, 0, 0, 0, 5000)]


def test_fail_mode_raises_on_reject(spark):
    m = _messages(spark, [GOOD, "{"])
    with pytest.raises(Exception, match="rejected message"):
        D.decode_transactions(m).collect()
    assert D.decode_transactions(_messages(spark, [GOOD, "null"])).count() == 1


def test_numbers_sent_as_ids_keep_their_text(spark):
    ids = ["1" * 45, "12.50", "-7"]
    rows = D.decode_transactions(_messages(spark, [GOOD.replace('"t1"', i) for i in ids])).collect()
    assert sorted(r["transaction_id"] for r in rows) == sorted(ids)


def test_amounts_of_any_size_reach_the_totals(spark):
    from kassa.operators import totals
    sent = [_variant(totalAmount=x) for x in (1e22, 1e30, 20.0, 0.0000004)]
    row = totals.sales_per_day(D.decode_transactions(_messages(spark, sent))).first()
    assert row["total_sales"] == 1e22 + 1e30 + 20.0
