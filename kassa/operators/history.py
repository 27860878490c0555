"""How transactions changed: every version with its time of validity, and what each change did to the monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.money import joined
from kassa.operators.running import CHUNK, PARTS, amount_columns, arrival_ranges


def transaction_history(decoded: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per version of a transaction: numbered from 1, with the times between which it was the latest.

    A message opens a version if any of its fields differs from the previous
    message of its id; redeliveries open none, and a return to earlier values does.

    The messages are cut into ranges by id and arrival, so an id with very
    many messages spans several tasks. Only the last message of a range, and its
    first and last version, matter to the next one; those tables have a row per range.
    """
    fields, order = S.TXN_COLUMNS[1:], ["transaction_id", *S.ARRIVAL_ORDER]
    place = F.struct(*order)
    ranged = arrival_ranges(decoded.select(*order, F.struct(*fields).alias("sale")), order, ranges)
    by_range = Window.orderBy(CHUNK)
    within = Window.partitionBy(CHUNK, "transaction_id").orderBy(*S.ARRIVAL_ORDER)

    before = (ranged.groupBy(CHUNK).agg(F.max_by(F.struct("transaction_id", "sale"), place).alias("last"))
              .select(CHUNK, F.lag("last").over(by_range).alias("_before")))
    carried = F.when(F.col("_before.transaction_id") == F.col("transaction_id"), F.col("_before.sale"))
    previous = F.when(F.col("_place") > 1, F.col("_previous")).otherwise(carried)
    opened = (ranged.withColumns({"_place": F.row_number().over(within), "_previous": F.lag("sale").over(within)})
              .join(F.broadcast(before), CHUNK)
              .where(~F.col("sale").eqNullSafe(previous)).drop("_place", "_previous", "_before")
              .withColumns({"_number": F.row_number().over(within), "_next": F.lead("timestamp").over(within)}).checkpoint())

    # Versions that the first id of a range has in earlier ranges, and when the last id of a range changes in a later one.
    ends = opened.groupBy(CHUNK).agg(
        F.min_by(F.struct("transaction_id", "timestamp"), place).alias("first"),
        F.max_by(F.struct("transaction_id", F.col("_number").alias("n")), place).alias("last"))
    so_far = F.sum("last.n").over(Window.partitionBy("last.transaction_id").orderBy(CHUNK))
    ends = ends.withColumn("last", F.struct("last.transaction_id", so_far.alias("n"))).select(
        CHUNK, F.lag("last").over(by_range).alias("_earlier"), F.lead("first").over(by_range).alias("_later"))
    same = {side: F.col(f"{side}.transaction_id") == F.col("transaction_id") for side in ("_earlier", "_later")}
    valid_to = F.coalesce("_next", F.when(same["_later"], F.col("_later.timestamp")))
    return opened.join(F.broadcast(ends), CHUNK).select(
        "transaction_id", (F.col("_number") + F.when(same["_earlier"], F.col("_earlier.n")).otherwise(0)).cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), "sale.*")


def month_sales_revisions(decoded: DataFrame) -> DataFrame:
    """Per month of sales and month end at which they changed: the transactions and total then known, and the change.

    A month end knows what arrived before it, each id at its latest version.
    A new version takes back the old one and adds itself, so each change is
    counted once, however many month ends follow.
    """
    sale = F.struct(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"), *amount_columns("total_amount"))
    closed_at = F.add_months(F.trunc("timestamp", "month"), 1).alias("closed_at")
    known = (decoded.groupBy("transaction_id", closed_at).agg(F.max_by(sale, F.struct(*S.ARRIVAL_ORDER)).alias("new"))
             .withColumn("old", F.lag("new").over(Window.partitionBy("transaction_id").orderBy("closed_at"))))

    def entry(version: str, sign: int):
        return F.struct(F.col(f"{version}.year").alias("year"), F.col(f"{version}.month").alias("month"), F.lit(sign).alias("n"),
                        *[(F.col(f"{version}.{p}") * sign).cast(t).alias(p) for p, t in zip(PARTS, ("decimal(28,6)", "double"))])

    changes = (known.select("closed_at", F.inline(F.array(entry("new", 1), entry("old", -1)))).where("year is not null")
               .groupBy("year", "month", "closed_at").agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in PARTS]))
    to_date = Window.partitionBy("year", "month").orderBy("closed_at")
    total = joined(*[F.sum(p).over(to_date) for p in PARTS])
    return (changes.select("year", "month", "closed_at", "n", F.sum("n").over(to_date).alias("transactions"),
                           F.coalesce(total, F.lit(0.0)).alias("total_sales"), F.coalesce(joined(*map(F.col, PARTS)), F.lit(0.0)).alias("change"))
            .where("n <> 0 or change <> 0").drop("n"))
