"""The jobs restated in DuckDB SQL, over views named after the tables.

These statements are a second, independent implementation of what the jobs
return -- the decode rules included -- used to test the Spark jobs. Numbers
are summed as decimals, as in the jobs.
"""

from __future__ import annotations

FIELDS = ["transactionId", "productId", "productName", "productPrice", "productQuantity",
          "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "payMethod"]


def _type(f: str) -> str:
    return f"json_type(j, '$.\"{f}\"')"


def _text(f: str) -> str:
    return f"json_extract_string(j, '$.\"{f}\"')"


def _number(f: str) -> str:
    return (f"CASE WHEN {_type(f)} IS NULL OR {_type(f)} = 'NULL' THEN 0.0::DOUBLE "
            f"WHEN {_type(f)} = 'VARCHAR' THEN TRY_CAST({_text(f)} AS DOUBLE) "
            f"WHEN {_type(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(j, '$.\"{f}\"') AS DOUBLE) END")


def _decode_cte(millis: bool) -> str:
    date_ok = ("(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}') "
               "AND try_strptime(left(d, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
    frac = "split_part(d, '.', 2)"
    if millis:
        ts = f"strptime(left(d, 19), '%Y-%m-%d %H:%M:%S') + to_milliseconds(CAST({frac} AS BIGINT))"
    else:
        ts = f"strptime(left(d, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad({frac}, 6, '0') AS BIGINT))"
    allowed = "[" + ", ".join(f"'{f}'" for f in FIELDS) + "]"
    nested = " OR ".join(f"{_type(f)} IN ('OBJECT', 'ARRAY')" for f in FIELDS)
    missing = " OR ".join(f"{_type(f)} IS NULL OR {_type(f)} = 'NULL'"
                          for f in ["transactionId", "productName", "transactionDate"])
    non_numeric = " OR ".join(f"({_number(f)}) IS NULL" for f in ["productPrice", "totalAmount"])
    qty = f"TRY_CAST(trunc({_number('productQuantity')}) AS INTEGER)"
    return f"""
raw AS (
  SELECT "partition", "offset", "timestamp", key, value, try(decode(value)) AS t
  FROM txn_messages
),
js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS j FROM raw
),
fields AS (
  SELECT *, {_text('transactionDate')} AS d,
    CASE WHEN json_type(j) = 'OBJECT' THEN len(list_filter(json_keys(j), lambda k: NOT list_contains({allowed}, k))) END AS n_unknown
  FROM js
),
classified AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN t IS NULL THEN 'invalid_utf8'
    WHEN trim(t) = '' THEN 'empty_value'
    WHEN j IS NULL THEN 'malformed_json'
    WHEN json_type(j) = 'NULL' THEN 'literal_null'
    WHEN json_type(j) <> 'OBJECT' THEN 'not_an_object'
    WHEN n_unknown > 0 THEN 'unknown_field'
    WHEN {missing} THEN 'missing_field'
    WHEN {nested} THEN 'nested_value'
    WHEN {non_numeric} OR {qty} IS NULL THEN 'non_numeric'
    WHEN NOT {date_ok} THEN 'bad_transactionDate'
  END AS reason
  FROM fields
),
decoded AS (
  SELECT "partition", "offset", "timestamp", key,
    {_text('transactionId')} AS transaction_id,
    {_text('productId')} AS product_id,
    {_text('productName')} AS product_name,
    {_number('productPrice')} AS product_price,
    {qty} AS product_quantity,
    {_text('productBrand')} AS product_brand,
    {_number('totalAmount')} AS total_amount,
    {_text('currency')} AS currency,
    {_text('customerId')} AS customer_id,
    {ts} AS transaction_date,
    {_text('payMethod')} AS pay_method
  FROM classified WHERE reason IS NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM decoded) WHERE rn = 1
)"""


DECODE = "WITH " + _decode_cte(False)
DECODE_AS_WRITTEN = "WITH " + _decode_cte(True)

TXN = ("transaction_id, product_id, product_name, product_price, product_quantity, product_brand, "
       "total_amount, currency, customer_id, transaction_date, pay_method")
MONEY = "CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE)"

DECODE_TRANSACTIONS_SQL = DECODE + f"""
SELECT "partition", "offset", "timestamp", {TXN} FROM decoded"""

DECODE_AS_WRITTEN_SQL = DECODE_AS_WRITTEN + f"""
SELECT "partition", "offset", "timestamp", {TXN} FROM decoded"""

DECODE_REJECT_POSITIONS_SQL = DECODE + """
SELECT "partition", "offset", t AS value_text FROM classified
WHERE reason IS NOT NULL AND reason <> 'literal_null'"""

LATEST_TRANSACTIONS_SQL = DECODE + f"""
SELECT transaction_id, "partition", "offset", "timestamp", product_id, product_name, product_price,
       product_quantity, product_brand, total_amount, currency, customer_id, transaction_date, pay_method
FROM latest"""

SALES_PER_CATEGORY_SQL = DECODE + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, product_name AS category, {MONEY} AS total_sales
FROM decoded GROUP BY 1, 2"""

SALES_PER_DAY_SQL = DECODE + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, {MONEY} AS total_sales FROM decoded GROUP BY 1"""

SALES_PER_MONTH_SQL = DECODE + f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       {MONEY} AS total_sales FROM decoded GROUP BY 1, 2"""

SALES_PER_CATEGORY_LATEST_SQL = SALES_PER_CATEGORY_SQL.replace("FROM decoded GROUP", "FROM latest GROUP")
SALES_PER_DAY_LATEST_SQL = SALES_PER_DAY_SQL.replace("FROM decoded GROUP", "FROM latest GROUP")
SALES_PER_MONTH_LATEST_SQL = SALES_PER_MONTH_SQL.replace("FROM decoded GROUP", "FROM latest GROUP")

SALES_PER_CATEGORY_AS_WRITTEN_SQL = DECODE_AS_WRITTEN + f"""
SELECT arg_min(CAST(transaction_date AS DATE), ("timestamp", "partition", "offset")) AS transaction_date,
       product_name AS category, {MONEY} AS total_sales
FROM decoded GROUP BY product_name"""

SALES_PER_DAY_AS_WRITTEN_SQL = DECODE_AS_WRITTEN + f"""
, ms AS (
  SELECT date_trunc('millisecond', transaction_date) AS ms,
         SUM(CAST(total_amount AS DECIMAL(28,6))) AS total,
         max(("timestamp", "partition", "offset")) AS last_arrival
  FROM decoded GROUP BY 1)
SELECT CAST(ms AS DATE) AS transaction_date, CAST(arg_max(total, last_arrival) AS DOUBLE) AS total_sales
FROM ms GROUP BY 1"""

SALES_PER_MONTH_AS_WRITTEN_SQL = DECODE_AS_WRITTEN + f"""
SELECT CAST(arg_min(year(transaction_date), ("timestamp", "partition", "offset")) AS INTEGER) AS year,
       CAST(arg_min(month(transaction_date), ("timestamp", "partition", "offset")) AS INTEGER) AS month,
       {MONEY} AS total_sales
FROM decoded GROUP BY year(transaction_date) + month(transaction_date)"""

RUNNING = "CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) OVER (PARTITION BY {k} ORDER BY \"timestamp\", \"partition\", \"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)"

RUNNING_SALES_BY_CATEGORY_SQL = DECODE + f"""
SELECT "partition", "offset", product_name AS category, {RUNNING.format(k='product_name')} AS running_total
FROM decoded"""

RUNNING_SALES_BY_DAY_SQL = DECODE + f"""
SELECT "partition", "offset", CAST(transaction_date AS DATE) AS transaction_date,
       {RUNNING.format(k='CAST(transaction_date AS DATE)')} AS running_total FROM decoded"""

RUNNING_SALES_BY_MONTH_SQL = DECODE + f"""
SELECT "partition", "offset", CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       {RUNNING.format(k='year(transaction_date), month(transaction_date)')} AS running_total FROM decoded"""

LINE_TOTAL = "round(CAST(product_price AS DECIMAL(28,6)) * product_quantity, 2)"

LINE_TOTALS_SQL = f"""
SELECT transaction_id, product_price, product_quantity, total_amount,
       CAST({LINE_TOTAL} AS DOUBLE) AS line_total,
       CAST(total_amount AS DECIMAL(28,6)) = {LINE_TOTAL} AS matches
FROM stored_txns"""

TOTAL_AMOUNT_MISMATCHES_SQL = DECODE + f"""
SELECT "partition", "offset", transaction_id, product_price, product_quantity, total_amount,
       CAST(round(CAST(total_amount AS DECIMAL(28,6)) - {LINE_TOTAL}, 2) AS DOUBLE) AS difference
FROM decoded WHERE CAST(total_amount AS DECIMAL(28,6)) <> {LINE_TOTAL}"""

SALES_PER_DAY_FROM_TABLE_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, {MONEY} AS total_sales, count(*) AS transactions
FROM stored_txns WHERE transaction_date IS NOT NULL GROUP BY 1"""

REPEATED_TRANSACTION_IDS_SQL = DECODE + f"""
SELECT transaction_id, count(*) AS messages,
       count(DISTINCT (product_id, product_name, product_price, product_quantity, product_brand,
                       total_amount, currency, customer_id, transaction_date, pay_method)) AS versions,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM decoded GROUP BY transaction_id HAVING count(*) >= 2"""

KEY_ID_MISMATCHES_SQL = DECODE + """
SELECT "partition", "offset", try(decode(key)) AS key_text, transaction_id
FROM decoded WHERE key IS NULL OR try(decode(key)) IS DISTINCT FROM transaction_id"""

DAILY_ACTIVE_CUSTOMERS_SQL = DECODE + """
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(DISTINCT customer_id) AS customers,
       count(*) AS transactions
FROM latest GROUP BY 1"""

SALES_PER_CUSTOMER_SQL = DECODE + f"""
SELECT customer_id, {MONEY} AS total_sales, count(*) AS transactions,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM latest GROUP BY customer_id"""

SALES_PER_CATEGORY_CURRENCY_SQL = DECODE + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, product_name AS category, currency,
       {MONEY} AS total_sales, count(*) AS transactions
FROM decoded GROUP BY 1, 2, 3"""

YM = "CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month"

SALES_PER_CATEGORY_MONTH_SQL = DECODE + f"""
SELECT {YM}, product_name AS category, {MONEY} AS total_sales, count(*) AS transactions
FROM latest GROUP BY 1, 2, 3"""

SALES_PER_BRAND_MONTH_SQL = DECODE + f"""
SELECT {YM}, product_brand, {MONEY} AS total_sales, CAST(sum(product_quantity) AS BIGINT) AS units
FROM latest GROUP BY 1, 2, 3"""

SALES_PER_PAY_METHOD_DAY_SQL = DECODE + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, pay_method, {MONEY} AS total_sales,
       count(*) AS transactions
FROM latest GROUP BY 1, 2"""

SALES_PER_PRODUCT_MONTH_SQL = DECODE + f"""
SELECT {YM}, product_id, {MONEY} AS total_sales, CAST(sum(product_quantity) AS BIGINT) AS units,
       count(*) AS transactions
FROM latest GROUP BY 1, 2, 3"""

TOP_CUSTOMERS_PER_MONTH_SQL = DECODE + f"""
, per_customer AS (
  SELECT {YM}, customer_id, SUM(CAST(total_amount AS DECIMAL(28,6))) AS total
  FROM latest WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC,
                               encode(customer_id) ASC) AS rank FROM per_customer)
SELECT year, month, CAST(rank AS INTEGER) AS rank, customer_id, CAST(total AS DOUBLE) AS total_sales
FROM ranked WHERE rank <= 10"""

LATE_ARRIVALS_PER_DAY_SQL = DECODE + """
, l AS (
  SELECT CAST(transaction_date AS DATE) AS day,
         (epoch_us("timestamp") - epoch_us(transaction_date)) / 1000000.0 AS lateness
  FROM decoded)
SELECT day AS transaction_date, count(*) AS messages,
       count(*) FILTER (WHERE lateness > 86400) AS late_messages,
       max(lateness) AS max_lateness_seconds
FROM l GROUP BY day"""

DISTINCT_MESSAGES_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", key, value, count(*) AS copies
FROM txn_messages GROUP BY key, value"""


def _upsert(stored: str, computed_sql: str, keys: str) -> str:
    body = computed_sql.split("\nSELECT", 1)
    return body[0] + f"""
, computed AS (SELECT{body[1]})
SELECT s.* FROM {stored} s ANTI JOIN computed c USING ({keys})
UNION ALL SELECT * FROM computed"""


UPSERT_DAY_TOTALS_SQL = _upsert("stored_day_totals", SALES_PER_DAY_SQL, "transaction_date")
UPSERT_CATEGORY_TOTALS_SQL = _upsert("stored_category_totals", SALES_PER_CATEGORY_SQL,
                                     "transaction_date, category")
UPSERT_MONTH_TOTALS_SQL = _upsert("stored_month_totals", SALES_PER_MONTH_SQL, "year, month")

UPSERT_TRANSACTIONS_SQL = DECODE + f"""
SELECT s.* FROM stored_txns s ANTI JOIN latest l USING (transaction_id)
UNION ALL SELECT {TXN} FROM latest"""


def _reconcile(stored: str, computed_sql: str, keys: list[str]) -> str:
    body = computed_sql.split("\nSELECT", 1)
    k = ", ".join(keys)
    return body[0] + f"""
, computed AS (SELECT{body[1]}),
j AS (
  SELECT {k}, s.total_sales AS stored_total, c.total_sales AS computed_total,
         s.{keys[0]} IS NOT NULL AS in_s, c.{keys[0]} IS NOT NULL AS in_c
  FROM (SELECT * FROM {stored}) s FULL OUTER JOIN computed c USING ({k}))
SELECT {k}, stored_total, computed_total,
       CAST(round(CAST(computed_total AS DECIMAL(28,6)) - CAST(stored_total AS DECIMAL(28,6)), 6) AS DOUBLE) AS difference,
       CASE WHEN NOT in_s THEN 'missing_stored' WHEN NOT in_c THEN 'missing_computed' ELSE 'different' END AS status
FROM j
WHERE NOT in_s OR NOT in_c OR stored_total IS NULL
   OR round(CAST(stored_total AS DECIMAL(28,6)), 2) <> round(CAST(computed_total AS DECIMAL(28,6)), 2)"""


RECONCILE_DAY_TOTALS_SQL = _reconcile("stored_day_totals", SALES_PER_DAY_SQL, ["transaction_date"])
RECONCILE_CATEGORY_TOTALS_SQL = _reconcile("stored_category_totals", SALES_PER_CATEGORY_SQL,
                                           ["transaction_date", "category"])
RECONCILE_MONTH_TOTALS_SQL = _reconcile("stored_month_totals", SALES_PER_MONTH_SQL, ["year", "month"])

TOTALS_CONSISTENCY_CHECK_SQL = DECODE + """
, cat AS (SELECT CAST(transaction_date AS DATE) d, product_name c, SUM(CAST(total_amount AS DECIMAL(28,6))) t FROM decoded GROUP BY 1, 2),
day AS (SELECT d, SUM(t) t FROM cat GROUP BY 1),
mon AS (SELECT year(d) y, month(d) m, SUM(t) t FROM day GROUP BY 1, 2),
s AS (SELECT (SELECT SUM(CAST(total_amount AS DECIMAL(28,6))) FROM decoded) mt,
             (SELECT SUM(t) FROM cat) ct, (SELECT SUM(t) FROM day) dt, (SELECT SUM(t) FROM mon) ot,
             (SELECT count(*) FROM cat) cn, (SELECT count(*) FROM day) dn, (SELECT count(*) FROM mon) onn)
SELECT CAST(mt AS DOUBLE) AS message_total, CAST(ct AS DOUBLE) AS category_total,
       CAST(dt AS DOUBLE) AS day_total, CAST(ot AS DOUBLE) AS month_total,
       mt = ct AND mt = dt AND mt = ot AS consistent,
       cn AS category_rows, dn AS day_rows, onn AS month_rows
FROM s"""

RESTATED_TRANSACTIONS_SQL = DECODE + """
, v AS (
  SELECT transaction_id, count(DISTINCT (product_id, product_name, product_price, product_quantity,
         product_brand, total_amount, currency, customer_id, transaction_date, pay_method)) AS versions,
         arg_min((total_amount, transaction_date), ("timestamp", "partition", "offset")) AS f,
         arg_max((total_amount, transaction_date), ("timestamp", "partition", "offset")) AS l
  FROM decoded GROUP BY transaction_id)
SELECT transaction_id, versions, f[1] AS first_total, l[1] AS latest_total,
       f[2] AS first_transaction_date, l[2] AS latest_transaction_date,
       CAST(f[2] AS DATE) <> CAST(l[2] AS DATE) AS day_changed
FROM v WHERE versions >= 2"""

# Query name -> statement, for the queries whose result SQL states fully.
ORACLE_SQL = {
    "decode_transactions": DECODE_TRANSACTIONS_SQL,
    "decode_as_written": DECODE_AS_WRITTEN_SQL,
    "latest_transactions": LATEST_TRANSACTIONS_SQL,
    "sales_per_category": SALES_PER_CATEGORY_SQL,
    "sales_per_day": SALES_PER_DAY_SQL,
    "sales_per_month": SALES_PER_MONTH_SQL,
    "sales_per_category_latest": SALES_PER_CATEGORY_LATEST_SQL,
    "sales_per_day_latest": SALES_PER_DAY_LATEST_SQL,
    "sales_per_month_latest": SALES_PER_MONTH_LATEST_SQL,
    "sales_per_category_as_written": SALES_PER_CATEGORY_AS_WRITTEN_SQL,
    "sales_per_day_as_written": SALES_PER_DAY_AS_WRITTEN_SQL,
    "sales_per_month_as_written": SALES_PER_MONTH_AS_WRITTEN_SQL,
    "running_sales_by_category": RUNNING_SALES_BY_CATEGORY_SQL,
    "running_sales_by_day": RUNNING_SALES_BY_DAY_SQL,
    "running_sales_by_month": RUNNING_SALES_BY_MONTH_SQL,
    "line_totals": LINE_TOTALS_SQL,
    "total_amount_mismatches": TOTAL_AMOUNT_MISMATCHES_SQL,
    "sales_per_day_from_table": SALES_PER_DAY_FROM_TABLE_SQL,
    "repeated_transaction_ids": REPEATED_TRANSACTION_IDS_SQL,
    "key_id_mismatches": KEY_ID_MISMATCHES_SQL,
    "daily_active_customers": DAILY_ACTIVE_CUSTOMERS_SQL,
    "sales_per_customer": SALES_PER_CUSTOMER_SQL,
    "sales_per_category_currency": SALES_PER_CATEGORY_CURRENCY_SQL,
    "sales_per_category_month": SALES_PER_CATEGORY_MONTH_SQL,
    "sales_per_brand_month": SALES_PER_BRAND_MONTH_SQL,
    "sales_per_pay_method_day": SALES_PER_PAY_METHOD_DAY_SQL,
    "sales_per_product_month": SALES_PER_PRODUCT_MONTH_SQL,
    "top_customers_per_month": TOP_CUSTOMERS_PER_MONTH_SQL,
    "late_arrivals_per_day": LATE_ARRIVALS_PER_DAY_SQL,
    "distinct_messages": DISTINCT_MESSAGES_SQL,
    "upsert_day_totals": UPSERT_DAY_TOTALS_SQL,
    "upsert_category_totals": UPSERT_CATEGORY_TOTALS_SQL,
    "upsert_month_totals": UPSERT_MONTH_TOTALS_SQL,
    "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
    "reconcile_day_totals": RECONCILE_DAY_TOTALS_SQL,
    "reconcile_category_totals": RECONCILE_CATEGORY_TOTALS_SQL,
    "reconcile_month_totals": RECONCILE_MONTH_TOTALS_SQL,
    "totals_consistency_check": TOTALS_CONSISTENCY_CHECK_SQL,
    "restated_transactions": RESTATED_TRANSACTIONS_SQL,
    "stream_sales_per_category": UPSERT_CATEGORY_TOTALS_SQL,
    "stream_sales_per_day": UPSERT_DAY_TOTALS_SQL,
    "stream_sales_per_month": UPSERT_MONTH_TOTALS_SQL,
    "stream_restart_totals": SALES_PER_DAY_SQL,
    "stream_running_sales_by_category": RUNNING_SALES_BY_CATEGORY_SQL,
    "sales_stream_job": UPSERT_TRANSACTIONS_SQL,
}
