"""Operators on hand-built rows: the golden fixture, and brute-force checks of the rest."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.udfs import fold_spelling
from kassa.operators import breakdowns, decode, documents, latest, quality, reconcile, running, totals
from kassa.sources import tables
from tests import brute, fixtures

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def golden(spark):
    return decode.decode_transactions(fixtures.golden_messages(spark))


@pytest.fixture(scope="module")
def golden_as_written(spark):
    return decode.decode_transactions(fixtures.golden_messages(spark), date_reading=decode.MILLIS_READING)


def test_golden_default_totals(golden):
    assert rows(totals.sales_per_category(golden), "transaction_date", "category", "total_sales") == [
        (D(2023, 12, 31), "tablet", 3.0), (D(2024, 2, 1), "laptop", 25.5),
        (D(2024, 2, 1), "mobile", 29.0), (D(2024, 2, 2), "laptop", 40.0),
        (D(2025, 1, 15), "mobile", 100.0)]
    assert rows(totals.sales_per_day(golden), "transaction_date", "total_sales") == [
        (D(2023, 12, 31), 3.0), (D(2024, 2, 1), 54.5), (D(2024, 2, 2), 40.0), (D(2025, 1, 15), 100.0)]
    assert rows(totals.sales_per_month(golden), "year", "month", "total_sales") == [
        (2023, 12, 3.0), (2024, 2, 94.5), (2025, 1, 100.0)]


def test_golden_as_written_totals(golden_as_written):
    g = golden_as_written
    assert rows(totals.sales_per_category_as_written(g), "transaction_date", "category", "total_sales") == [
        (D(2024, 1, 1), "tablet", 3.0), (D(2024, 2, 1), "laptop", 65.5), (D(2024, 2, 1), "mobile", 129.0)]
    assert rows(totals.sales_per_day_as_written(g), "transaction_date", "total_sales") == [
        (D(2024, 1, 1), 3.0), (D(2024, 2, 1), 34.5), (D(2024, 2, 2), 30.0), (D(2025, 1, 15), 100.0)]
    assert rows(totals.sales_per_month_as_written(g), "year", "month", "total_sales") == [
        (2024, 1, 3.0), (2024, 2, 194.5)]


def test_golden_latest_versions(golden):
    lt = latest.latest_transactions(golden)
    got = {r["transaction_id"]: r for r in lt.collect()}
    assert len(got) == 6 and got["t1"]["offset"] == 5 and got["t1"]["total_amount"] == 30.0
    assert sum(r["total_amount"] for r in got.values()) == 177.5


@pytest.mark.parametrize("ranges", [1, 3, 7])
def test_golden_running_totals(golden, ranges):
    r = running.running_sales_by_category(golden, ranges=ranges)
    assert [x[1] for x in rows(r, "offset", "running_total")] == [20.0, 25.5, 29.0, 35.5, 129.0, 65.5, 3.0]


def test_running_totals_with_a_hot_key_match_brute_force(spark):
    rnd = random.Random(7)
    names = ["hot"] * 6 + ["a", "b", "c", " hot", "HOT"]
    payloads, parts = [], []
    for i in range(600):
        amount = round(rnd.uniform(0, 100), 2)
        payloads.append(fixtures.payload(transactionId=f"x{i % 450}", productName=rnd.choice(names),
                                         productPrice=amount, productQuantity=1, totalAmount=amount,
                                         transactionDate=f"2024-0{1 + i % 9}-1{i % 10} 10:00:00.5"))
        parts.append(i % 3)
    msgs = fixtures.messages(spark, payloads, parts)
    dec = decode.decode_transactions(msgs)
    got = {(r["partition"], r["offset"]): r["running_total"]
           for r in running.running_sales_by_category(dec, ranges=9).collect()}
    ok, _ = brute.decode_rows([m.asDict() for m in msgs.collect()])
    acc = defaultdict(Decimal)
    for row in sorted(ok, key=brute.arrival_key):
        acc[row["product_name"]] += brute.money(row["total_amount"])
        assert got[(row["partition"], row["offset"])] == float(acc[row["product_name"]])
    by_day = {(r["partition"], r["offset"]): r for r in running.running_sales_by_day(dec, ranges=5).collect()}
    acc = defaultdict(Decimal)
    for row in sorted(ok, key=brute.arrival_key):
        day = row["transaction_date"].date()
        acc[day] += brute.money(row["total_amount"])
        assert by_day[(row["partition"], row["offset"])]["running_total"] == float(acc[day])


def test_top_customers_match_brute_force(spark):
    rnd = random.Random(3)
    customers = ["guest"] * 5 + [f"c{i}" for i in range(40)] + [" c1", "C1", "é", "é"]
    payloads = []
    for i in range(900):
        amount = rnd.choice([1.0, 2.5, 10.0, 99.99])
        payloads.append(fixtures.payload(transactionId=f"id{i}", customerId=rnd.choice(customers),
                                         totalAmount=amount,
                                         transactionDate=f"2024-0{1 + i % 3}-01 00:00:00.0"))
    msgs = fixtures.messages(spark, payloads)
    lt = latest.latest_transactions(decode.decode_transactions(msgs))
    got = rows(breakdowns.top_customers_per_month(lt, k=10, spread=4),
               "year", "month", "rank", "customer_id", "total_sales")
    sums = defaultdict(Decimal)
    for r in lt.collect():
        sums[(r["transaction_date"].year, r["transaction_date"].month, r["customer_id"])] += \
            brute.money(r["total_amount"])
    want = []
    for ym in sorted({k[:2] for k in sums}):
        ranked = sorted(((t, c) for (y, m, c), t in sums.items() if (y, m) == ym),
                        key=lambda x: (-x[0], x[1].encode()))
        want += [(ym[0], ym[1], i + 1, c, float(t)) for i, (t, c) in enumerate(ranked[:10])]
    assert got == sorted(want)


def test_quantiles_exact_for_small_categories_and_ordered(spark):
    rnd = random.Random(5)
    payloads = [fixtures.payload(transactionId=f"q{i}", productName=f"cat{i % 3}",
                                 totalAmount=round(rnd.uniform(0, 50), 2)) for i in range(250)]
    lt = latest.latest_transactions(decode.decode_transactions(fixtures.messages(spark, payloads)))
    got = {r["category"]: r for r in breakdowns.approx_amount_quantiles_per_category(lt).collect()}
    by_cat = defaultdict(list)
    for r in lt.collect():
        by_cat[r["product_name"]].append(r["total_amount"])
    for cat, amounts in by_cat.items():
        amounts.sort()
        n = len(amounts)
        assert got[cat]["transactions"] == n
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert got[cat][c] == amounts[math.ceil(q * n) - 1]
        assert got[cat]["p50"] <= got[cat]["p90"] <= got[cat]["p99"]


def test_approx_daily_customers_within_five_percent(spark, sf001):
    from kassa.plans import jobs
    exact = {r["transaction_date"]: r["customers"]
             for r in jobs.daily_active_customers_job(spark, sf001).collect()}
    est = {r["transaction_date"]: r["customers_estimate"]
           for r in jobs.approx_daily_customers_job(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_spelling_variants(spark):
    names = ["laptop", "Laptop", "lap\ttop", "lap top", "ｌａｐｔｏｐ", "café", "café", "tablet"]
    msgs = fixtures.messages(spark, [fixtures.payload(transactionId=f"s{i}", productName=n)
                                     for i, n in enumerate(names)])
    got = rows(quality.category_spelling_variants(decode.decode_transactions(msgs)),
               "spelling", "folded", "messages")
    assert got == sorted([(n, fold_spelling(n), 1) for n in names if n != "tablet"])
    assert fold_spelling("ｌａｐ Ｔｏｐ") == "laptop" and fold_spelling("café") == "café"


def test_published_messages_decode_back_to_the_stored_rows(spark, sf001):
    stored = tables.read_stored_txns(spark, sf001)
    msgs = documents.publish_messages(stored).select(
        "key", "value", F.lit(S.TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestamp_type"))
    back = decode.decode_transactions(msgs).select(*S.TXN_COLUMNS)
    want = stored.filter("product_name is not null and transaction_date is not null")
    assert sorted(back.collect()) == sorted(want.select(*S.TXN_COLUMNS).collect())
    keys = {r["key"]: r["value"] for r in documents.publish_messages(stored).collect()}
    some = next(iter(keys.items()))
    assert json.loads(some[1])["transactionId"] == some[0].decode()


def test_documents_keep_nulls_and_print_dates(spark):
    msgs = fixtures.messages(spark, [fixtures.payload(productBrand=None,
                                                      transactionDate="2024-02-01 10:00:00.456789")])
    dec = decode.decode_transactions(msgs)
    doc = json.loads(documents.encode_documents(dec).first()["source"])
    assert set(doc) == set(S.PAYLOAD_FIELDS) and doc["productBrand"] is None
    assert doc["transactionDate"] == "2024-02-01 10:00:00.456789"
    doc2 = json.loads(documents.encode_documents(dec, millis_as_written=True).first()["source"])
    assert doc2["transactionDate"] == "2024-02-01 10:00:00.000456"


def test_console_lines(spark):
    msgs = fixtures.messages(spark, [
        fixtures.payload(productPrice=5.5, totalAmount=20.0, productBrand=None),
        fixtures.payload(transactionDate="2024-02-01 11:00:00.123456")])
    lines = [r["line"] for r in documents.console_lines(decode.decode_transactions(msgs))
             .orderBy("offset").collect()]
    assert lines[0] == ("Transaction{transactionId='t1', productId='product1', productName='laptop', "
                        "productPrice=5.5, productQuantity=2, productBrand='null', totalAmount=20.0, "
                        "currency='USD', customerId='user1', transactionDate=2024-02-01 10:00:00.0, "
                        "payMethod='credit_card'}")
    assert "transactionDate=2024-02-01 11:00:00.123456," in lines[1]


def test_line_totals_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([("a", 2.675, 1, 2.68), ("b", 0.125, 3, 0.38), ("c", None, 1, 1.0)],
                               "transaction_id string, product_price double, product_quantity int, "
                               "total_amount double")
    got = {r["transaction_id"]: (r["line_total"], r["matches"]) for r in documents.line_totals(df).collect()}
    assert got == {"a": (2.68, True), "b": (0.38, True), "c": (None, None)}


def test_reconcile_index_with_table_matches_brute_force(spark, sf001):
    from kassa.plans import jobs
    got = dict(rows(jobs.reconcile_index_with_table_job(spark, sf001), "id", "status"))
    stored = {r["transaction_id"]: r for r in tables.read_stored_txns(spark, sf001).collect()}
    docs = {r["id"]: json.loads(r["source"]) for r in tables.read_index_docs(spark, sf001).collect()}
    want = {}
    for i in stored.keys() - docs.keys():
        want[i] = "missing_document"
    for i in docs.keys() - stored.keys():
        want[i] = "orphan_document"
    for i in stored.keys() & docs.keys():
        row, doc = stored[i], docs[i]
        ts = brute.parse_date(doc["transactionDate"], millis=True)
        rt = row["transaction_date"]
        rt = rt.replace(microsecond=rt.microsecond // 1000 * 1000) if rt else None
        same = (doc["transactionId"] == row["transaction_id"] and ts == rt and all(
            doc[f] == row[c] if not isinstance(doc[f], (int, float)) or doc[f] is None
            else float(doc[f]) == float(row[c]) if row[c] is not None else False
            for f, c in S.FIELD_COLUMNS if f not in ("transactionId", "transactionDate")))
        if not same:
            want[i] = "stale_document"
    assert got == want


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    changes = spark.createDataFrame([("b", 20.0), ("c", 30.0)], "k string, v double")
    once = latest.upsert(target, changes, ["k"])
    assert rows(once, "k", "v") == [("a", 1.0), ("b", 20.0), ("c", 30.0)]
    assert rows(latest.upsert(once, changes, ["k"]), "k", "v") == rows(once, "k", "v")


def test_customer_id_variants_and_restatements_match_brute_force(spark, sf001):
    from kassa.plans import jobs
    from tests.brute import decode_rows, latest_by_id
    msgs = [m.asDict() for m in tables.read_messages(spark, sf001).collect()]
    ok, _ = decode_rows(msgs)
    lt = latest_by_id(ok)
    counts = defaultdict(int)
    for r in lt.values():
        if r["customer_id"] is not None:
            counts[r["customer_id"]] += 1
    by_fold = defaultdict(set)
    for c in counts:
        by_fold[fold_spelling(c)].add(c)
    want = sorted((c, f, counts[c]) for f, cs in by_fold.items() if len(cs) >= 2 for c in cs)
    assert rows(jobs.customer_id_variants_job(spark, sf001), "customer_id", "folded", "transactions") == want

    versions = defaultdict(list)
    for r in sorted(ok, key=brute.arrival_key):
        versions[r["transaction_id"]].append(r)
    want = []
    for i, rs in versions.items():
        distinct = {tuple(r[c] for c in brute.COLUMNS[1:]) for r in rs}
        if len(distinct) >= 2:
            first, last = rs[0], rs[-1]
            want.append((i, len(distinct), first["total_amount"], last["total_amount"],
                         first["transaction_date"], last["transaction_date"],
                         first["transaction_date"].date() != last["transaction_date"].date()))
    got = rows(jobs.restated_transactions_job(spark, sf001), "transaction_id", "versions", "first_total",
               "latest_total", "first_transaction_date", "latest_transaction_date", "day_changed")
    assert got == sorted(want)


@pytest.mark.parametrize("price", [1e22, 1e30])
def test_amounts_of_any_size_keep_every_check(spark, price):
    payloads = [fixtures.payload(transactionId="big", productPrice=price, productQuantity=1, totalAmount=price),
                fixtures.payload(transactionId="small", productPrice=5.0, productQuantity=1, totalAmount=5.0, transactionDate="2024-03-01 00:00:00.000000"),
                fixtures.payload(transactionId="wrong", productPrice=price, productQuantity=2, totalAmount=price)]
    decoded = decode.decode_transactions(fixtures.messages(spark, payloads))
    assert [tuple(r) for r in quality.total_amount_mismatches(decoded).select("transaction_id", "difference").collect()] == [("wrong", -price)]
    check = quality.totals_consistency_check(decoded).first()
    assert check["consistent"] and check["message_total"] == check["month_total"] == pytest.approx(2 * price)
    assert {r["transaction_id"]: (r["line_total"], r["matches"]) for r in documents.line_totals(decoded).collect()} == {
        "big": (price, True), "small": (5.0, True), "wrong": (2 * price, False)}
    stored = spark.createDataFrame([(2024, 1, price), (2024, 2, price)], S.MONTH_TOTALS_SCHEMA)
    computed = spark.createDataFrame([(2024, 1, 2 * price), (2024, 2, price)], S.MONTH_TOTALS_SCHEMA)
    assert [tuple(r) for r in reconcile.reconcile_totals(stored, computed, S.MONTH_KEY).collect()] == [(2024, 1, price, 2 * price, price, "different")]
