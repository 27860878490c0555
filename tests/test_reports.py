"""Customer scores, category trends, demand forecasts and the topic's health against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import customers, latest, quality, totals, trends
from kassa.plans import jobs
from kassa.sources import tables
from tests import brute, compare
from tests.test_history import versions_of


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return jobs.decoded(spark, folder).persist()


def test_customer_scores(decoded):
    newest = latest.latest_transactions(decoded)
    bought = defaultdict(list)
    for r in newest.collect():
        if r.customer_id is not None:
            bought[r.customer_id].append((r.transaction_date.date(), Decimal(str(r.total_amount))))
    measures = {c: (max(day for day, _ in sales), len(sales), sum(amount for _, amount in sales)) for c, sales in bought.items()}
    ranked = [sorted(values) for values in zip(*measures.values())]
    worse = [{v: i for i, v in reversed(list(enumerate(values)))} for values in ranked]
    want = [(c, (ranked[0][-1] - m[0]).days, m[1], float(m[2]), *[1 + 5 * w[v] // len(measures) for v, w in zip(m, worse)])
            for c, m in measures.items()]
    compare.assert_same(compare.rows_of(customers.customer_value_scores(newest).collect()), compare.rows_of(want))


def test_category_trends(decoded):
    sales = totals.sales_per_category(latest.latest_transactions(decoded))
    sold = defaultdict(dict)
    for r in sales.collect():
        sold[r.category][r.transaction_date] = Decimal(str(r.total_sales))
    end, want = max(day for days in sold.values() for day in days), []
    for category, days in sold.items():
        first = min(days)
        every = [first + dt.timedelta(days=i) for i in range((end - first).days + 1)]
        week = {day: sum(days.get(day - dt.timedelta(days=i), 0) for i in range(7)) for day in every}
        for day in every:
            year_ago = day - dt.timedelta(days=364)
            before = week[year_ago] if year_ago - dt.timedelta(days=6) >= first else None
            want.append((category, day, float(days.get(day, 0)), float(week[day]), None if before is None else float(before),
                         float(week[day]) / float(before) if before else None))
    compare.assert_same(compare.rows_of(trends.category_sales_trends(sales).collect()), compare.rows_of(want))


def test_demand_forecast(decoded):
    month = dt.date(2025, 12, 1)
    start = dt.datetime(2025, 12, 1)
    rows = decoded.collect()
    arrived = [r.asDict() for r in rows]
    units, final, seen = defaultdict(Counter), Counter(), set()
    for r in brute.latest_by_id([r for r in arrived if r["timestamp"] < start]).values():
        ago = (month.year - r["transaction_date"].year) * 12 + month.month - r["transaction_date"].month
        if r["product_id"] is not None and ago > 0:
            units[r["product_id"]][ago] += r["product_quantity"]
    for r in brute.latest_by_id(arrived).values():
        if r["transaction_date"].date().replace(day=1) == month:
            final[r["product_id"]] += r["product_quantity"]
    got = trends.product_demand_forecast(decoded, month).collect()
    assert {(r.product_id, r.last_month_units, r.actual_units) for r in got} == {(p, u[1], final[p]) for p, u in units.items()}
    assert len(got) == len(units) and all(0 <= r.forecast_units < float("inf") for r in got)
    if len(got) >= 100:
        errors = [sum((guess(r) - r.actual_units) ** 2 for r in got) for guess in (lambda r: r.forecast_units, lambda r: r.last_month_units)]
        assert errors[0] <= 0.9 * errors[1]


def test_forecast_does_not_know_the_future(decoded):
    known = decoded.where(F.col("timestamp") < F.lit(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))
    columns = ["product_id", "last_month_units", "forecast_units"]
    compare.assert_same(compare.spark_rows(trends.product_demand_forecast(known), columns), compare.spark_rows(trends.product_demand_forecast(decoded), columns))


def test_health_of_the_topic(spark, folder, decoded):
    messages = tables.read_messages(spark, folder)
    rows = sorted(messages.collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    arrival = {(r.partition, r.offset): r.timestamp.date() for r in rows}
    days, seen, last = defaultdict(Counter), set(), {}
    for r in rows:
        days[r.timestamp.date()]["messages"] += 1
        days[r.timestamp.date()]["redelivered"] += (r.key, r.value) in seen
        seen.add((r.key, r.value))
    for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset)):
        before = last.get((r.topic, r.partition), r.offset - 1)
        days[r.timestamp.date()]["missing_offsets"] += max(r.offset - before - 1, 0)
        last[r.topic, r.partition] = r.offset
    for name, job in (("rejected", jobs.decode_rejects_job), ("wrong_totals", jobs.total_amount_mismatches_job), ("wrong_keys", jobs.key_id_mismatches_job)):
        for r in job(spark, folder).collect():
            days[arrival[r.partition, r.offset]][name] += 1
    good = decoded.collect()
    for r in good:
        days[r.timestamp.date()]["late"] += r.timestamp - r.transaction_date > dt.timedelta(days=1)
    for versions in versions_of(good).values():
        for opened, _ in versions[1:]:
            days[opened.timestamp.date()]["restated"] += 1
    columns = ["messages", "rejected", "redelivered", "restated", "late", "wrong_totals", "wrong_keys", "missing_offsets"]
    want = [(day, *[counts[c] for c in columns]) for day, counts in days.items()]
    compare.assert_same(compare.rows_of(quality.topic_quality_per_day(messages).select("arrival_date", *columns).collect()), compare.rows_of(want))


@pytest.mark.parametrize("ranges", [1, 3, 20])
def test_gaps_between_ranges(spark, ranges):
    offsets = [3, 4, 7, 8, 9, 20, 21, 40]
    rows = [(b"k", b"v", S.TOPIC, partition, offset, dt.datetime(2024, 1, 1), 1) for partition in (0, 1) for offset in offsets]
    got = quality.missing_offsets(spark.createDataFrame(rows, S.MESSAGE_SCHEMA), ranges)
    assert sorted(r.skipped for r in got.collect()) == [2, 2, 10, 10, 18, 18]


def test_no_messages_no_reports(spark, folder, decoded):
    none = decoded.limit(0)
    for made in (customers.customer_value_scores(none), trends.category_sales_trends(totals.sales_per_category(none)), trends.product_demand_forecast(none),
                 quality.topic_quality_per_day(tables.read_messages(spark, folder).limit(0))):
        assert made.isEmpty()
