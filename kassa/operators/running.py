"""Running totals per key in arrival order: the value a keyed reducer emits after each record.

A plain window ``sum(...) over (partition by key order by arrival)`` sends every
row of a key to one task; with a handful of categories, or one hot key holding a
third of all rows, that task holds most of the data. Instead the rows are cut
into contiguous ranges of arrival order of near-equal size (a range shuffle
over the unique arrival key), and the running total of a row is

    carry-in of its (range, key)  +  running sum within its (range, key)

where the carry-in is the sum of the key's totals over all earlier ranges,
computed on a table with one row per (range, key). No task ever holds more
than one range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.money import amount_parts, joined
from kassa.session import checkpoint_root

CHUNK = "_range"
#: Amounts that are exact decimals, and the rest as doubles.
PARTS = ["_exact", "_rest"]


def arrival_ranges(rows: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``order`` with a ``_range`` column numbering the ranges in order.

    The result is checkpointed to the shared checkpoint folder: that pins the
    range of every row for the two uses that follow, and cuts the lineage, so
    a lost executor recomputes from the checkpoint and not from the source.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def amount_columns(amount: Column | str) -> list[Column]:
    return [part.alias(name) for part, name in zip(amount_parts(amount), PARTS)]


def key_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of both parts of the amounts per key."""
    return rows.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in PARTS])


def add_running_totals(ranged: DataFrame, specs: Mapping[str, Sequence[str]], order: Sequence[str],
                       before: DataFrame | None = None) -> DataFrame:
    """Add one running-total column per spec ``name -> key columns`` to range-cut rows.

    ``before`` has the ``key_sums`` of rows that came before all of these; it
    needs a single spec.
    """
    out = ranged
    for name, keys in specs.items():
        keys = list(keys)
        per_range = key_sums(ranged, [CHUNK, *keys])
        if before is not None:
            per_range = per_range.unionByName(before.withColumn(CHUNK, F.lit(-1)))
        earlier = (Window.partitionBy(*keys).orderBy(CHUNK)
                   .rowsBetween(Window.unboundedPreceding, -1))
        carry = per_range.select(CHUNK, *keys, *[F.sum(p).over(earlier).alias(f"_carry{p}") for p in PARTS])
        local_w = (Window.partitionBy(CHUNK, *keys).orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumns({f"_local{p}": F.sum(p).over(local_w) for p in PARTS})
        out = _null_safe_join(out, carry, [CHUNK, *keys])
        sums = [F.coalesce(F.col(f"_carry{p}") + F.col(f"_local{p}"), f"_carry{p}", f"_local{p}") for p in PARTS]
        out = out.withColumn(name, joined(*sums)).drop(*[f"{side}{p}" for side in ("_carry", "_local") for p in PARTS])
    return out


def running_totals(rows: DataFrame, keys: Mapping[str, Column], amount: Column,
                   order: Sequence[str] = tuple(S.ARRIVAL_ORDER),
                   ranges: int | None = None) -> DataFrame:
    """Running exact totals of ``amount`` per key, one output column per key.

    ``keys`` maps a key column name to its expression; the result holds the
    order columns, the key columns, and ``running_<name>`` per key.
    """
    narrow = rows.select(*order, *[e.alias(k) for k, e in keys.items()],
                         *amount_columns(amount))
    ranged = arrival_ranges(narrow, order, ranges)
    specs = {f"running_{k}": [k] for k in keys}
    return add_running_totals(ranged, specs, order).drop(*PARTS, CHUNK)


def running_sales_by_category(decoded: DataFrame, ranges: int | None = None) -> DataFrame:
    r = running_totals(decoded, {"category": F.col("product_name")}, F.col("total_amount"),
                       ranges=ranges)
    return r.select("partition", "offset", "category", F.col("running_category").alias("running_total"))


def running_sales_by_day(decoded: DataFrame, ranges: int | None = None) -> DataFrame:
    r = running_totals(decoded, {"transaction_date": F.to_date("transaction_date")},
                       F.col("total_amount"), ranges=ranges)
    return r.select("partition", "offset", "transaction_date",
                    F.col("running_transaction_date").alias("running_total"))


def running_sales_by_month(decoded: DataFrame, ranges: int | None = None) -> DataFrame:
    narrow = decoded.select(*S.ARRIVAL_ORDER, F.year("transaction_date").alias("year"),
                            F.month("transaction_date").alias("month"),
                            *amount_columns("total_amount"))
    ranged = arrival_ranges(narrow, S.ARRIVAL_ORDER, ranges)
    r = add_running_totals(ranged, {"running_total": ["year", "month"]}, S.ARRIVAL_ORDER)
    return r.select("partition", "offset", "year", "month", "running_total")


def running_sales_as_written(decoded_as_written: DataFrame, ranges: int | None = None) -> DataFrame:
    """The three per-record outputs of keyed reducers under their literal keys.

    Category key: the name, labelled with the date of its first-arrived
    message. Day key: the time cut to the millisecond, labelled with its date.
    Month key: the integer year + month, labelled with the year and month of
    its first-arrived message.
    """
    ts = F.col("transaction_date")
    narrow = decoded_as_written.select(
        *S.ARRIVAL_ORDER,
        F.col("product_name").alias("category"),
        F.to_date(ts).alias("_date"),
        F.date_trunc("millisecond", ts).cast("timestamp_ntz").alias("_ms"),
        (F.year(ts) + F.month(ts)).alias("_ym"),
        F.year(ts).alias("_y"), F.month(ts).alias("_m"),
        *amount_columns("total_amount"))
    ranged = arrival_ranges(narrow, S.ARRIVAL_ORDER, ranges)
    arrival = F.struct(*S.ARRIVAL_ORDER)
    cat_label = ranged.groupBy("category").agg(F.min_by("_date", arrival).alias("category_date"))
    ym_label = ranged.groupBy("_ym").agg(F.min_by(F.struct(F.col("_y").alias("month_year"),
                                                            F.col("_m").alias("month_month")),
                                                   arrival).alias("_l"))
    specs = {"category_running": ["category"], "day_running": ["_ms"], "month_running": ["_ym"]}
    r = add_running_totals(ranged, specs, S.ARRIVAL_ORDER)
    r = _null_safe_join(r, cat_label, ["category"])
    r = _null_safe_join(r, ym_label, ["_ym"])
    return r.select("partition", "offset", "category", "category_date", "category_running",
                    F.to_date("_ms").alias("day_date"), "day_running",
                    F.col("_l.month_year").alias("month_year"),
                    F.col("_l.month_month").alias("month_month"), "month_running")
