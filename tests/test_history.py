"""Versions, monthly revisions, cohorts and shared products against plain-Python versions over the same decoded rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kassa import schema as S
from kassa.operators import customers, decode, history, latest
from kassa.plans import jobs
from tests import compare, fixtures

FIELDS = S.TXN_COLUMNS[1:]


def versions_of(rows):
    """Per id its versions in order: the row that opened each, and when the next one did."""
    by_id = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        known = by_id[r["transaction_id"]]
        if not known or any(known[-1][-1][f] != r[f] for f in FIELDS):
            known.append([r, r])
        known[-1][-1] = r
    return {i: [(v[0], w[0]["timestamp"] if w else None) for v, w in zip(vs, [*vs[1:], None])] for i, vs in by_id.items()}


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def decoded(request, spark):
    return jobs.decoded(spark, request.getfixturevalue(request.param)).persist()


@pytest.fixture(scope="module")
def restated(spark):
    """Made-up messages: one id holds most of them, changes back and forth, and is sent again unchanged."""
    totals = [10.0, 10.0, 20.0, 10.0, 10.0, 30.0, 30.0, 30.0, 10.0] * 4
    payloads = [fixtures.payload(transactionId="hot", totalAmount=t) for t in totals]
    payloads[5:5] = [fixtures.payload(transactionId="early"), fixtures.payload(transactionId="late", payMethod=None)]
    return decode.decode_transactions(fixtures.messages(spark, payloads)).persist()


def same_history(got, rows):
    want = [(i, n + 1, r["timestamp"], to, to is None, *[r[f] for f in FIELDS])
            for i, vs in versions_of(rows).items() for n, (r, to) in enumerate(vs)]
    compare.assert_same(compare.rows_of(got.collect()), compare.rows_of(want))


def test_history_of_the_sample_topic(decoded):
    got = history.transaction_history(decoded)
    same_history(got, decoded.collect())
    current = got.where("is_current").select(*S.TXN_COLUMNS)
    compare.assert_same(compare.rows_of(current.collect()), compare.rows_of(latest.latest_transactions(decoded).select(*S.TXN_COLUMNS).collect()))


@pytest.mark.parametrize("ranges", [1, 4, 11])
def test_history_of_an_id_that_spans_ranges(restated, ranges):
    same_history(history.transaction_history(restated, ranges), restated.collect())


def month_after(time):
    return dt.date(time.year + time.month // 12, time.month % 12 + 1, 1)


def test_revisions_of_each_month_end(decoded):
    known, before, want = {}, {}, []
    rows = sorted(decoded.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for close, arrived in itertools.groupby(rows, key=lambda r: month_after(r["timestamp"])):
        known |= {r["transaction_id"]: r for r in arrived}
        now = defaultdict(lambda: [0, Decimal(0)])
        for r in known.values():
            month = now[r["transaction_date"].year, r["transaction_date"].month]
            month[0] += 1
            month[1] += Decimal(str(r["total_amount"]))
        for month in now.keys() | before.keys():
            count, total = now.get(month, (0, Decimal(0)))
            old_count, old_total = before.get(month, (0, Decimal(0)))
            if (count, total) != (old_count, old_total):
                want.append((*month, close, count, float(total), float(total - old_total)))
        before = {m: tuple(v) for m, v in now.items()}
    compare.assert_same(compare.rows_of(history.month_sales_revisions(decoded).collect()), compare.rows_of(want))


def test_a_month_that_all_sales_left_is_reported_as_empty(spark):
    moved = [fixtures.payload(transactionDate="2024-02-01 10:00:00.000000"), fixtures.payload(transactionDate="2024-01-31 10:00:00.000000")]
    got = history.month_sales_revisions(decode.decode_transactions(
        fixtures.messages(spark, moved[:1], start=dt.datetime(2024, 2, 5)).union(fixtures.messages(spark, [None, moved[1]], start=dt.datetime(2024, 3, 1)).where("value is not null"))))
    assert {tuple(r) for r in got.collect()} == {
        (2024, 2, dt.date(2024, 3, 1), 1, 20.0, 20.0), (2024, 2, dt.date(2024, 4, 1), 0, 0.0, -20.0), (2024, 1, dt.date(2024, 4, 1), 1, 20.0, 20.0)}


def test_cohorts(decoded):
    newest = latest.latest_transactions(decoded)
    months = defaultdict(set)
    for r in newest.collect():
        if r["customer_id"] is not None:
            months[r["customer_id"]].add(r["transaction_date"].year * 12 + r["transaction_date"].month - 1)
    sizes = Counter(min(m) for m in months.values())
    active = Counter((min(ms), m) for ms in months.values() for m in ms)
    want = [(dt.date(c // 12, c % 12 + 1, 1), m - c, n, sizes[c], n / sizes[c]) for (c, m), n in active.items()]
    compare.assert_same(compare.rows_of(customers.customer_cohort_retention(newest).collect()), compare.rows_of(want))


@pytest.mark.parametrize("block", [7, 500])
def test_products_bought_by_the_same_customers(decoded, block):
    newest = latest.latest_transactions(decoded)
    bought = defaultdict(set)
    for r in newest.collect():
        if r["customer_id"] is not None and r["product_id"] is not None:
            bought[r["customer_id"]].add(r["product_id"])
    shared, sizes = defaultdict(Counter), Counter(p for ps in bought.values() for p in ps)
    for products in bought.values():
        for a, b in itertools.permutations(products, 2):
            shared[a][b] += 1
    want = [(a, rank + 1, b, n, n / sizes[a]) for a, others in shared.items()
            for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0].encode()))[:10])]
    compare.assert_same(compare.rows_of(customers.also_bought_products(newest, block=block).collect()), compare.rows_of(want))


def test_no_messages_no_rows(decoded):
    none = decoded.limit(0)
    for made in (history.transaction_history(none), history.month_sales_revisions(none),
                 customers.customer_cohort_retention(none), customers.also_bought_products(none)):
        assert made.isEmpty()
