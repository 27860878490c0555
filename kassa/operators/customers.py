"""What customers do over time and together: retention by first month, products bought by the same customers, and scores of their value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import exact_sum
from kassa.operators.running import add_running_totals, amount_columns, arrival_ranges
from kassa.session import checkpoint_root


def customer_cohort_retention(latest: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of those customers bought in it, and their share.

    Customers and months are made distinct before the shuffle, so a customer
    with very many transactions adds no more than a row per month.
    """
    active = (latest.where("customer_id is not null and transaction_date is not null")
              .select("customer_id", F.trunc(F.to_date("transaction_date"), "month").alias("month")).distinct())
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", everyone).withColumn("retention", F.col("customers") / F.col("cohort_customers"))


def also_bought_products(latest: DataFrame, top: int = 10, block: int = 500) -> DataFrame:
    """Per product the ``top`` other products that most of its customers also bought.

    The pairs of a customer's products are made in squares of about ``block``
    by ``block`` products, so a customer who bought most of the range is
    spread over tasks and still counts in full.
    """
    bought = latest.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = bought.join(sizes, "customer_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.select("customer_id", "product_id", F.col("own").alias("row"), others.alias("column"))
    right = placed.select("customer_id", F.col("product_id").alias("other_product_id"), others.alias("row"), F.col("own").alias("column"))
    # Each pair once, in the order of its ids; both directions come from the counts.
    shared = (left.join(right, ["customer_id", "row", "column"]).where(F.col("product_id") < F.col("other_product_id"))
              .groupBy("product_id", "other_product_id").agg(F.count("*").alias("shared_customers")))
    both = shared.select("shared_customers", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "other_product_id")
    customers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(customers, "product_id")
            .select("product_id", "rank", "other_product_id", "shared_customers", (F.col("shared_customers") / F.col("customers")).alias("share")))


def customer_value_scores(latest: DataFrame) -> DataFrame:
    """Per customer how recently, how often and for how much they bought, each with a score from 1 to 5.

    A score tells which fifth of all customers the customer is ahead of; equal
    values get equal scores. Customers are ranked by the distinct values of a measure,
    summed over ranges of values, so no task sorts all customers.
    """
    checkpoint_root(latest.sparkSession)
    customers = (latest.where("customer_id is not null").groupBy("customer_id")
                 .agg(F.max(F.to_date("transaction_date")).alias("last_day"), F.count("*").alias("transactions"),
                      exact_sum("total_amount").alias("total_sales")).checkpoint())
    everyone = customers.agg(F.max("last_day").alias("last_day"), F.count("*").alias("n")).first()
    scored = customers
    for measure, score in (("last_day", "recency_score"), ("transactions", "frequency_score"), ("total_sales", "amount_score")):
        values = arrival_ranges(customers.groupBy(measure).agg(F.count("*").alias("n")).select("*", *amount_columns("n")), [measure])
        worse = add_running_totals(values, {"up_to": []}, [measure]).select(measure, (F.col("up_to") - F.col("n")).alias("worse"))
        scored = scored.join(worse.select(measure, (1 + F.floor(5 * F.col("worse") / everyone.n)).cast("int").alias(score)), measure)
    return scored.select("customer_id", F.datediff(F.lit(everyone.last_day).cast("date"), "last_day").alias("recency_days"), "transactions", "total_sales",
                         "recency_score", "frequency_score", "amount_score")


def inactive_customers(txns: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The ids of customers whose last dated transaction is before ``cutoff``."""
    return (txns.where("customer_id is not null").groupBy("customer_id").agg(F.max("transaction_date").alias("_last"))
            .where(F.col("_last") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")).select("customer_id"))


def forget_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows with ``customer_id`` null where it is one of ``customers``; ``is_forgotten`` tells where."""
    gone = customers.select("customer_id", F.lit(True).alias("is_forgotten"))
    return (rows.join(gone, "customer_id", "left").withColumn("is_forgotten", F.col("is_forgotten").isNotNull())
            .withColumn("customer_id", F.when(~F.col("is_forgotten"), F.col("customer_id"))))
