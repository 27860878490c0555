"""Properties: publishing then decoding is the identity; SQL built for the database is well formed."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import decode, documents
from kassa.sinks import jdbc

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
money = st.decimals(min_value=0, max_value=10**7, places=2, allow_nan=False).map(float)
when = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2999, 12, 30))

# Made-up transactions for the test, with arbitrary Unicode and white space in the text fields.
transaction = st.tuples(
    text.filter(bool), st.none() | text, text, money, st.integers(-10**6, 10**6), st.none() | text,
    money, st.none() | text, st.none() | text, when, st.none() | text)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(transaction, min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_publish_then_decode_is_identity(spark, txns):
    stored = spark.createDataFrame(txns, S.TXN_SCHEMA)
    msgs = documents.publish_messages(stored).select(
        "key", "value", F.lit(S.TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestamp_type"))
    back = decode.decode_transactions(msgs).select(*S.TXN_COLUMNS)
    assert sorted(back.collect()) == sorted(stored.collect())


def test_table_and_upsert_statements():
    ddl = jdbc.create_table_sql("sales_per_day", S.DAY_TOTALS_SCHEMA, S.DAY_KEY)
    assert ddl == ("CREATE TABLE IF NOT EXISTS sales_per_day (transaction_date DATE, "
                   "total_sales DOUBLE PRECISION, PRIMARY KEY (transaction_date))")
    up = jdbc.upsert_sql("t", "t_staging", ["transaction_date", "category", "total_sales"],
                         S.CATEGORY_KEY)
    assert up == ("INSERT INTO t (transaction_date, category, total_sales) SELECT transaction_date, "
                  "category, total_sales FROM t_staging ON CONFLICT (transaction_date, category) "
                  "DO UPDATE SET total_sales = EXCLUDED.total_sales")
    assert "transaction_id VARCHAR(255)" in jdbc.create_table_sql("transactions", S.TXN_SCHEMA, S.TXN_KEY)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from kassa.plans import jobs
    from tests import compare
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = {}
            for name in ("sales_per_category", "latest_transactions", "running_sales_by_day",
                         "top_customers_per_month", "sales_per_day_as_written"):
                df = getattr(jobs, f"{name}_job")(spark, sf001)
                got[name] = compare.spark_rows(df, df.columns)
            results.append(got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_totals_laws(spark, sf001, odd_dir):
    from pyspark.sql import Window
    from kassa.plans import jobs
    for folder in (sf001, odd_dir):
        check = jobs.totals_consistency_check_job(spark, folder).first()
        assert check["consistent"] is True
        assert check["message_total"] == check["category_total"] == check["day_total"] == check["month_total"]
        running = jobs.running_sales_by_category_job(spark, folder)
        last = {r["category"]: r["running_total"] for r in
                running.join(jobs.decoded(spark, folder).select("partition", "offset", "timestamp"),
                             ["partition", "offset"])
                .withColumn("r", F.row_number().over(
                    Window.partitionBy("category").orderBy(F.col("timestamp").desc(),
                                                           F.col("partition").desc(),
                                                           F.col("offset").desc())))
                .filter("r = 1").collect()}
        totals = {r["category"]: r["total_sales"]
                  for r in jobs.sales_per_category_as_written_job(spark, folder).collect()}
        assert last == totals


FIELD_NAMES = ["transactionId", "productId", "productName", "productPrice", "productQuantity",
               "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "payMethod"]
date_text = st.one_of(
    st.builds(lambda d, frac: d.strftime("%Y-%m-%d %H:%M:%S") + "." + frac,
              when, st.text(alphabet="0123456789", min_size=1, max_size=7)),
    st.sampled_from(["2024-02-30 00:00:00.0", "2024-01-01T00:00:00", "2024-01-01 00:00:00",
                     "2024-13-01 00:00:00.1", "2024-01-01 24:00:00.1"]),
    text)
nested = st.one_of(st.lists(st.integers(), max_size=2), st.dictionaries(text, st.integers(), max_size=2))
# String fields: text, null, integers (a numeric id becomes its decimal text), booleans, nesting.
string_value = st.one_of(st.none(), st.booleans(), st.integers(-10**9, 10**9), text, nested)
# Number fields: numbers, null, numeric and plainly non-numeric text, booleans, nesting.
number_value = st.one_of(
    st.none(), st.booleans(), st.integers(-10**9, 10**9),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["12.5", " 3 ", "-2.7", "1e3", ".5", "+4", "abc", "", "1.2.3"]),
    st.text(alphabet="xyz!#€абв ", min_size=1, max_size=8), nested)
NUMBER_FIELDS = {"productPrice", "productQuantity", "totalAmount"}


@st.composite
def payloads(draw):
    import json
    fields = draw(st.lists(st.sampled_from(FIELD_NAMES), unique=True, min_size=0, max_size=11))
    if draw(st.booleans()):
        fields = FIELD_NAMES
    d = {}
    for f in fields:
        if f == "transactionDate" and draw(st.integers(0, 3)) > 0:
            d[f] = draw(date_text)
        elif f in ("transactionId", "productName") and draw(st.booleans()):
            d[f] = draw(text)
        else:
            d[f] = draw(number_value if f in NUMBER_FIELDS else string_value)
    if draw(st.integers(0, 9)) == 0:
        d[draw(st.sampled_from(["couponCode", "TransactionId", "productname"]))] = 1
    doc = json.dumps(d)
    return draw(st.sampled_from(["", " ", "\n"])) + doc + draw(st.sampled_from(["", " ", "\t"]))


# Made-up payloads for the test, many of them deliberately invalid.
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_decoder_matches_plain_python_on_random_payloads(spark, docs):
    from tests import brute, fixtures
    msgs = fixtures.messages(spark, docs)
    parsed = {r["offset"]: r for r in decode.parse_messages(msgs).collect()}
    for i, doc in enumerate(docs):
        kind, row = brute.decode_value(doc.encode())
        r = parsed[i]
        got = "skip" if r[decode.LITERAL_NULL] else "reject" if r[decode.REASON] else "ok"
        assert got == kind, (doc, r[decode.REASON])
        if kind == "ok":
            for c in brute.COLUMNS:
                assert r[c] == row[c], (doc, c, r[c], row[c])
