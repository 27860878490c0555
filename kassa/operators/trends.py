"""Sales over time: weekly sales of a category against a year earlier, and the demand for products next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.money import joined
from kassa.operators.running import PARTS, amount_columns
from kassa.session import checkpoint_root

WEEK = 7
#: 52 weeks, so that weekdays match.
YEAR = 364


def category_sales_trends(category_totals: DataFrame) -> DataFrame:
    """Per category and day: sales of the day and of the last seven days, and of the same week a year earlier.

    Takes the totals per category and day. Each category has a row for every day from its
    first one to the last of any category. The earlier week is null unless the
    category existed for all of it.
    """
    checkpoint_root(category_totals.sparkSession)
    sales = category_totals.select("category", F.col("transaction_date").alias("day"), F.col("total_sales").alias("sales")).checkpoint()
    last = sales.agg(F.max("day")).first()[0]
    days = sales.groupBy("category").agg(F.min("day").alias("first")).select("category", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    filled = days.join(sales, ["category", "day"], "left").withColumn("sales", F.coalesce("sales", F.lit(0.0)))
    by_day = Window.partitionBy("category").orderBy("day")
    week = by_day.rowsBetween(1 - WEEK, 0)
    weekly = (filled.select("*", *amount_columns("sales"))
              .withColumns({"week_sales": joined(*[F.sum(p).over(week) for p in PARTS]), "_day": F.row_number().over(by_day)}))
    year_ago = F.when(F.col("_day") >= YEAR + WEEK, F.lag("week_sales", YEAR).over(by_day))
    return (weekly.withColumn("week_sales_last_year", year_ago)
            .select("category", "day", "sales", "week_sales", "week_sales_last_year",
                    F.try_divide("week_sales", "week_sales_last_year").alias("ratio")))


def product_demand_forecast(decoded: DataFrame, month: dt.date = dt.date(2025, 12, 1), memory: int = 12) -> DataFrame:
    """Per product the units expected to sell in ``month``, beside those of the month before and those sold in the end.

    The forecast is the mean of the ``memory`` months before, or of those since the product's first sale. It
    uses only what arrived before the month began; products without a sale by then are left out.
    """
    place = F.struct(*S.ARRIVAL_ORDER)
    sale = F.struct("product_id", F.months_between(F.lit(month), F.trunc(F.to_date("transaction_date"), "month")).cast("int").alias("ago"),
                    F.col("product_quantity").cast("bigint").alias("units"))
    in_time = F.col("timestamp") < F.lit(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc))
    versions = decoded.groupBy("transaction_id").agg(
        F.max_by(sale, F.when(in_time, place)).alias("known"), F.max_by(sale, place).alias("final"))
    sold = versions.select(F.inline(F.array(F.struct(F.lit(True).alias("is_known"), "known.*"), F.struct(F.lit(False).alias("is_known"), "final.*"))))

    def units(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("units"))), F.lit(0))

    products = sold.where("product_id is not null").groupBy("product_id").agg(
        units("is_known and ago = 1").alias("last_month_units"), units(f"is_known and ago between 1 and {memory}").alias("_recent"),
        F.max(F.when(F.expr("is_known and ago >= 1"), F.col("ago"))).alias("_age"), units("not is_known and ago = 0").alias("actual_units"))
    forecast = F.greatest(F.col("_recent") / F.least("_age", F.lit(memory)), F.lit(0.0))
    return products.where("_age is not null").select("product_id", "last_month_units", forecast.alias("forecast_units"), "actual_units")
