"""Replay of repairable messages and erasure of inactive customers, on made-up messages and the sample tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.udfs import repair_message
from kassa.operators import decode, latest, totals
from kassa.plans import erasure, jobs, replay
from kassa.sources import tables
from tests import compare, fixtures


def changed(**fields):
    return fixtures.BASE | fields


# Deliberately broken messages, made up for the test, with the fields that each stands for.
REPAIRABLE = [
    (str(changed(productBrand=None)), changed(productBrand=None)),
    (json.dumps([fixtures.BASE]), fixtures.BASE),
    (str([changed(productName="it's")]), changed(productName="it's")),
    (json.dumps({k.upper(): v for k, v in fixtures.BASE.items()} | {"note": {"a": 1}}), fixtures.BASE),
    (json.dumps(changed(transactionId=None)), changed(transactionId="the key")),
    (json.dumps(changed(transactionDate="2024-02-01T10:00:00")), changed(transactionDate="2024-02-01 10:00:00.0")),
    (json.dumps(changed(transactionDate="2024-02-01 10:00:00")), changed(transactionDate="2024-02-01 10:00:00.0")),
    (fixtures.payload(Note=1).replace('"user1"', "12345678901234567890.50"), changed(customerId="12345678901234567890.50")),
]
BROKEN = [
    None, "", " ", "None", "[]", "[[{}]]", "text", "{", json.dumps([fixtures.BASE] * 2), json.dumps(changed(TransactionID="t1")), "[" * 100_000,
    json.dumps(changed(transactionDate="2024-02-30T10:00:00")), json.dumps(changed(productName=None)), json.dumps(changed(productPrice="many")),
    fixtures.payload().replace("10.0", "NaN"), fixtures.payload(transactıonId="dotless") [:-1], str(changed(productId={1, 2})),
]


def repairs(spark, texts):
    messages = fixtures.messages(spark, texts).withColumn("key", F.lit("the key").cast("binary"))
    parsed = decode.parse_messages(messages, with_key=True)
    return decode.decode_transactions(decode.repaired_messages(parsed), decode.SET_ASIDE)


def test_messages_that_clearly_stand_for_a_sale(spark):
    got = repairs(spark, [text for text, _ in REPAIRABLE]).orderBy("offset").select(*S.TXN_COLUMNS).collect()
    want = decode.decode_transactions(fixtures.messages(spark, [json.dumps(meant) for _, meant in REPAIRABLE])).orderBy("offset")
    assert got == want.select(*S.TXN_COLUMNS).collect()


def test_unclear_messages_stay_rejected(spark):
    assert repairs(spark, BROKEN).count() == 0


def test_names_match_in_ascii_case_only():
    # The Kelvin sign lower-cases to a k.
    assert json.loads(repair_message('{"Key": 1, "KEY": 2}', None, ["key", "transactionId"]))["key"] == "2"


def stores_of(spark, folder):
    return {"transactions": tables.read_stored_txns(spark, folder), "index": tables.read_index_docs(spark, folder),
            "category": tables.read_stored_category_totals(spark, folder), "day": tables.read_stored_day_totals(spark, folder),
            "month": tables.read_stored_month_totals(spark, folder)}


def contents(df):
    return compare.rows_of(df.collect())


def test_replay_puts_messages_at_their_own_place(spark, sf0001, scratch_dir):
    old = json.dumps([changed(totalAmount=1.0)])
    new = fixtures.payload(totalAmount=2.0)
    found = json.dumps(changed(transactionId="found", transactionDate="2024-02-05T10:00:00"))
    messages = fixtures.messages(spark, [old, new, found, "junk"])
    before = stores_of(spark, sf0001)
    paths = replay.replay_quarantine(spark, messages, before, f"{scratch_dir}/first")
    after = {name: spark.read.parquet(path) for name, path in paths.items()}

    sent = fixtures.messages(spark, [fixtures.payload(totalAmount=1.0), new, fixtures.payload(transactionId="found", transactionDate="2024-02-05 10:00:00.0")])
    decoded = decode.decode_transactions(sent)
    assert contents(after["transactions"]) == contents(latest.upsert_transactions(before["transactions"], decoded))
    for name, computed, keys in (("category", totals.sales_per_category(decoded), S.CATEGORY_KEY), ("day", totals.sales_per_day(decoded), S.DAY_KEY),
                                 ("month", totals.sales_per_month(decoded), S.MONTH_KEY)):
        assert contents(after[name]) == contents(latest.upsert(before[name], computed, keys))
    assert [(r.value_text, r.reason) for r in after["quarantine"].collect()] == [("junk", "malformed_json")]
    assert after["index"].where("id in ('t1', 'found')").count() == 2
    assert after["index"].count() == before["index"].count() + 2

    again = replay.replay_quarantine(spark, messages, after, f"{scratch_dir}/second")
    for name, path in again.items():
        assert contents(spark.read.parquet(path)) == contents(after[name])


@pytest.mark.parametrize("tables_dir", ["sf0001", "odd_dir"])
def test_erased_customers_do_not_come_back(spark, request, scratch_dir, tables_dir):
    folder, cutoff = request.getfixturevalue(tables_dir), dt.datetime(2025, 1, 1)
    messages, stored, index = tables.read_messages(spark, folder), tables.read_stored_txns(spark, folder), tables.read_index_docs(spark, folder)
    paths = erasure.erase_inactive_customers(spark, messages, stored, index, f"{scratch_dir}/first", cutoff)
    table, docs, topic = (spark.read.parquet(paths[name]) for name in ("transactions", "index", "topic"))

    rows = jobs.upsert_transactions_job(spark, folder).collect()
    last = {}
    for r in rows:
        if r.customer_id is not None and r.transaction_date is not None:
            last[r.customer_id] = max(r.transaction_date, last.get(r.customer_id, r.transaction_date))
    gone = {c for c, day in last.items() if day < cutoff}
    assert gone
    at = S.TXN_COLUMNS.index("customer_id")
    compare.assert_same(contents(table), compare.rows_of([(*r[:at], None if r.customer_id in gone else r.customer_id, *r[at + 1:]) for r in rows]))

    named = {json.loads(r.source).get("customerId") for r in docs.where("source is not null").collect()}
    assert not named & gone
    assert docs.count() == jobs.upsert_index_documents_job(spark, folder).count()

    decoded, earlier = decode.decode_transactions(topic, decode.SET_ASIDE), jobs.decoded(spark, folder)
    others = [c for c in decode.DECODED_COLUMNS if c != "customer_id"]
    compare.assert_same(contents(decoded.select(others)), contents(earlier.select(others)))
    assert not {r.customer_id for r in decoded.select("customer_id").distinct().collect()} & gone
    assert decode.parse_messages(topic).where((F.col(decode.REASON).isNotNull()) & (F.col("timestamp") < F.lit("2025-01-01"))).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/first/_inactive").count() == 0

    again = erasure.erase_inactive_customers(spark, topic, table, docs, f"{scratch_dir}/second", cutoff)
    for name, df in (("transactions", table), ("index", docs), ("topic", topic)):
        compare.assert_same(contents(spark.read.parquet(again[name])), contents(df))
