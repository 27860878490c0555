"""Sales totals by category and day, by day, and by month.

Three readings of the same totals:

* declared grain (default): the keys the totals tables declare, every decoded
  message counted, however late;
* as written: the literal keys of per-record keyed reducers -- one all-time
  total per category labelled with its first-arrived date; a millisecond key
  whose most recently updated total lands on its day; an integer
  ``year + month`` key labelled with its first-arrived month;
* latest: each transaction id counted once, at its latest version.

Every total is an exact decimal sum turned into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.money import exact_sum


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in S.ARRIVAL_ORDER])


def sales_per_category(decoded: DataFrame) -> DataFrame:
    """Total sales per (calendar date of the transaction, category)."""
    return (decoded.groupBy(F.to_date("transaction_date").alias("transaction_date"),
                            F.col("product_name").alias("category"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_day(decoded: DataFrame) -> DataFrame:
    """Total sales per calendar date of the transaction."""
    return (decoded.groupBy(F.to_date("transaction_date").alias("transaction_date"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_month(decoded: DataFrame) -> DataFrame:
    """Total sales per calendar (year, month) of the transaction."""
    return (decoded.groupBy(F.year("transaction_date").alias("year"),
                            F.month("transaction_date").alias("month"))
            .agg(exact_sum("total_amount").alias("total_sales")))


def sales_per_category_as_written(decoded: DataFrame) -> DataFrame:
    """One all-time total per category, labelled with its first-arrived message's date."""
    return (decoded.groupBy(F.col("product_name").alias("category"))
            .agg(F.min_by(F.to_date("transaction_date"), _arrival()).alias("transaction_date"),
                 exact_sum("total_amount").alias("total_sales"))
            .select("transaction_date", "category", "total_sales"))


def millisecond_key(ts: Column) -> Column:
    """The transaction time cut to the millisecond (the session zone must be UTC)."""
    return F.date_trunc("millisecond", ts).cast("timestamp_ntz")


def sales_per_day_as_written(decoded: DataFrame) -> DataFrame:
    """Per day, the total of its millisecond key that was updated last.

    Keyed reducers sum per millisecond; a sink that cuts the key to a date and
    overwrites leaves each day holding the group whose last arrival is latest.
    """
    groups = (decoded.groupBy(millisecond_key(F.col("transaction_date")).alias("ms"))
              .agg(exact_sum("total_amount").alias("total"),
                   F.max(_arrival()).alias("last_arrival")))
    return (groups.groupBy(F.to_date("ms").alias("transaction_date"))
            .agg(F.max_by("total", "last_arrival").cast("double").alias("total_sales")))


def sales_per_month_as_written(decoded: DataFrame) -> DataFrame:
    """Totals per integer ``year + month``, labelled with the first-arrived message's month."""
    ym = F.struct(F.year("transaction_date").alias("year"),
                  F.month("transaction_date").alias("month"))
    return (decoded.groupBy((F.year("transaction_date") + F.month("transaction_date")).alias("ym"))
            .agg(F.min_by(ym, _arrival()).alias("label"),
                 exact_sum("total_amount").alias("total_sales"))
            .select("label.year", "label.month", "total_sales"))
