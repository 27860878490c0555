"""Sales broken down by currency, brand, payment method, product and customer.

Unless stated, inputs are the latest version of each transaction, so every id
counts once. Group keys compare as exact text and a null key is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import exact_sum


def _day():
    return F.to_date("transaction_date").alias("transaction_date")


def _year_month():
    return [F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")]


def sales_per_category_currency(decoded: DataFrame) -> DataFrame:
    """Category-day totals split by currency, as amounts of different currencies are never converted."""
    return (decoded.groupBy(_day(), F.col("product_name").alias("category"), "currency")
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions")))


def sales_per_category_month(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(*_year_month(), F.col("product_name").alias("category"))
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions")))


def sales_per_brand_month(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(*_year_month(), "product_brand")
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.sum(F.col("product_quantity").cast("bigint")).alias("units")))


def sales_per_pay_method_day(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(_day(), "pay_method")
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions")))


def sales_per_product_month(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(*_year_month(), "product_id")
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.sum(F.col("product_quantity").cast("bigint")).alias("units"),
                 F.count(F.lit(1)).alias("transactions")))


def sales_per_customer(latest: DataFrame) -> DataFrame:
    """Lifetime totals per customer. The aggregate combines map-side, so a
    customer holding a large share of all rows costs no more than any other."""
    return (latest.groupBy("customer_id")
            .agg(exact_sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.min("transaction_date").alias("first_purchase"),
                 F.max("transaction_date").alias("last_purchase")))


def top_customers_per_month(latest: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` customers with the highest sales in each month.

    Ranked by exact total, highest first, ties broken by customer id in
    ascending binary order. Ranking runs in two steps so no task has to sort a
    whole month: customers of a month are spread over ``spread`` hash buckets,
    the top ``k`` of each bucket is kept, and the final ranking sorts at most
    ``spread * k`` candidates per month. Every true top-``k`` customer is among
    the top ``k`` of its own bucket, so the result is exact.
    """
    per_customer = (latest.filter(F.col("customer_id").isNotNull())
                    .groupBy(*_year_month(), "customer_id")
                    .agg(exact_sum("total_amount").alias("total")))
    # Spark orders strings by their UTF-8 bytes, which is the binary order asked for.
    order = [F.col("total").desc(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(spread))
    in_bucket = Window.partitionBy("year", "month", "bucket").orderBy(*order)
    candidates = (per_customer.withColumn("bucket", bucket)
                  .withColumn("r", F.row_number().over(in_bucket))
                  .filter(F.col("r") <= k))
    in_month = Window.partitionBy("year", "month").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(in_month))
            .filter(F.col("rank") <= k)
            .select("year", "month", F.col("rank").cast("int").alias("rank"), "customer_id",
                    F.col("total").cast("double").alias("total_sales")))


def daily_active_customers(latest: DataFrame) -> DataFrame:
    """Distinct non-null customers and all transactions per calendar day."""
    return (latest.groupBy(_day())
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("transactions")))


def approx_daily_customers(latest: DataFrame, precision: int = 13) -> DataFrame:
    """Distinct customers per day from a HyperLogLog sketch of ``2 ** precision`` registers.

    The default has a standard error near 1%, which keeps every day within 5%
    of the exact count with a wide margin. Sketches merge map-side, so the cost
    is one small state per day and task.
    """
    return (latest.groupBy(_day())
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision))), F.lit(0)).cast("bigint")
                 .alias("customers_estimate")))


def approx_amount_quantiles_per_category(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per category from quantile sketches.

    The sketch's rank error is at most n / ``accuracy``; with the default it is
    well inside 0.01 n, and categories of up to ``accuracy`` amounts are exact:
    the value at position ceil(q n) in ascending order.
    """
    qs = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (latest.filter(F.col("total_amount").isNotNull())
            .groupBy(F.col("product_name").alias("category"))
            .agg(F.count(F.lit(1)).alias("transactions"), qs.alias("q"))
            .select("category", "transactions",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
