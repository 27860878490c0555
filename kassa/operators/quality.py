"""Checks on the incoming messages and on the totals: duplicates, mismatches, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.functions.money import PARTS_TOLERANCE, amount_difference, amount_parts, joined, line_total, same_amount
from kassa.functions.udfs import fold_spelling_udf
from kassa.operators import decode, history, totals
from kassa.operators.running import CHUNK, arrival_ranges
from kassa.session import checkpoint_root


def _wrong_total() -> Column:
    return ~F.coalesce(same_amount("total_amount", line_total("product_price", "product_quantity")), F.lit(False))


def _wrong_key() -> Column:
    return ~F.col("key").cast("string").eqNullSafe(F.col("transaction_id"))


def _lateness() -> Column:
    """Seconds from the transaction, read as UTC, to the arrival of its message."""
    sent = F.unix_micros(F.col("transaction_date").cast("timestamp"))
    return (F.unix_micros("timestamp") - sent) / F.lit(1_000_000.0)


def total_amount_mismatches(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose sent total differs from price times quantity to the cent."""
    expected = line_total("product_price", "product_quantity")
    return (decoded.filter(_wrong_total())
            .select("partition", "offset", "transaction_id", "product_price", "product_quantity",
                    "total_amount", F.round(amount_difference("total_amount", expected), 2).alias("difference")))


def repeated_transaction_ids(decoded: DataFrame) -> DataFrame:
    """Ids sent two or more times: how often, in how many distinct versions, first and last arrival.

    Counted in two aggregation steps, first per (id, version) and then per id,
    so both combine map-side even for a hot id.
    """
    fields = S.TXN_COLUMNS[1:]
    per_version = (decoded.groupBy("transaction_id", *fields)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    return (per_version.groupBy("transaction_id")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("versions"),
                 F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
            .filter(F.col("messages") >= 2))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value) byte pair: its first arrival and the number of copies."""
    first = F.struct("partition", "offset", "timestamp")
    arrival = F.struct(*S.ARRIVAL_ORDER)
    return (messages.groupBy("key", "value")
            .agg(F.min_by(first, arrival).alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("f.partition", "f.offset", "f.timestamp", "key", "value", "copies"))


def key_id_mismatches(decoded_with_key: DataFrame) -> DataFrame:
    """Decoded messages whose key is null or is not the payload's transaction id as exact text."""
    return (decoded_with_key.filter(_wrong_key())
            .select("partition", "offset", F.col("key").cast("string").alias("key_text"), "transaction_id"))


def late_arrivals_per_day(decoded: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per transaction day: messages, messages later than a day, and the greatest lateness.

    Lateness is the message timestamp minus the transaction time read as UTC,
    in seconds; it can be negative.
    """
    return (decoded.withColumn("lateness", _lateness())
            .groupBy(F.to_date("transaction_date").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("lateness") > late_after_seconds, 1)).alias("late_messages"),
                 F.max("lateness").alias("max_lateness_seconds")))


def category_spelling_variants(decoded: DataFrame) -> DataFrame:
    """Category spellings that fold to the same name yet count as separate categories.

    Messages are counted per exact spelling first, so the Python folding runs
    once per distinct spelling, not per message; spellings sharing a folded
    form are then found with a window over that small table.
    """
    spellings = (decoded.groupBy(F.col("product_name").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("messages"))
                 .withColumn("folded", fold_spelling_udf("spelling")))
    per_fold = Window.partitionBy("folded")
    return (spellings.withColumn("n", F.count(F.lit(1)).over(per_fold)).filter(F.col("n") >= 2)
            .select("spelling", "folded", "messages"))


def totals_consistency_check(decoded: DataFrame) -> DataFrame:
    """One row: the money held by the category, day and month totals against the messages.

    Each level is summed from the messages by the function that makes its
    table, so a fault in one of them shows. The totals agree if their exact
    sums do; amounts too large for those may differ by the rounding of doubles.
    """
    exact, rest = amount_parts("amount")

    def summary(df: DataFrame, amount: str, label: str) -> DataFrame:
        return (df.select(F.col(amount).alias("amount")).agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), F.count(F.lit(1)).alias("n"))
                .select(F.lit(label).alias("what"), F.coalesce(joined(F.col("exact"), F.col("rest")), F.lit(0.0)).alias("t"), "rest", "n"))

    levels = {"category": totals.sales_per_category, "day": totals.sales_per_day, "month": totals.sales_per_month}
    parts = summary(decoded, "total_amount", "message")
    for label, make in levels.items():
        parts = parts.unionByName(summary(make(decoded), "total_sales", label))

    def pick(label: str, c: str):
        return F.max(F.when(F.col("what") == label, F.col(c)))

    row = parts.agg(*[pick(w, "t").alias(f"{w}_total") for w in ("message", *levels)], *[pick(w, "n").alias(f"{w}_rows") for w in levels],
                    F.max(F.abs("rest")).alias("rest"))
    slack = F.when(F.col("rest").isNull(), F.lit(0.0)).otherwise(F.abs("message_total") * PARTS_TOLERANCE)
    agree = [F.abs(F.col(f"{w}_total") - F.col("message_total")) <= slack for w in levels]
    return row.select(*[f"{w}_total" for w in ("message", *levels)], (agree[0] & agree[1] & agree[2]).alias("consistent"),
                      *[f"{w}_rows" for w in levels])


def customer_id_variants(latest: DataFrame) -> DataFrame:
    """Customer ids that fold to the same id (Unicode form, white space, case) yet count apart.

    Per-customer totals treat ``" guest"`` and ``"Guest"`` as different
    customers; this lists every exact id whose folded form is shared by at
    least two exact ids, with its transactions, so the spellings can be merged
    upstream. Transactions are counted per exact id first, so the folding runs
    once per distinct id.
    """
    ids = (latest.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
           .withColumn("folded", fold_spelling_udf("customer_id")))
    per_fold = Window.partitionBy("folded")
    return (ids.withColumn("n", F.count(F.lit(1)).over(per_fold)).filter(F.col("n") >= 2)
            .select("customer_id", "folded", "transactions"))


def restated_transactions(decoded: DataFrame) -> DataFrame:
    """Ids whose later messages changed the sale: first and latest version side by side.

    One row per id sent in two or more distinct versions (redeliveries of the
    same version do not count), with the first-arrived and last-arrived total
    and transaction time, and whether the restatement moved the sale to
    another calendar day -- the cases where totals by day shift. Versions are
    counted exactly in two aggregation steps, per (id, version) and then per id.
    """
    fields = S.TXN_COLUMNS[1:]
    arrival = F.struct(*S.ARRIVAL_ORDER)
    sale = F.struct("total_amount", "transaction_date")
    per_version = (decoded.groupBy("transaction_id", *fields)
                   .agg(F.min(arrival).alias("first_arrival"), F.max(arrival).alias("last_arrival")))
    per_id = (per_version.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.min_by(sale, "first_arrival").alias("first"),
                   F.max_by(sale, "last_arrival").alias("last")))
    return (per_id.filter(F.col("versions") >= 2)
            .select("transaction_id", "versions",
                    F.col("first.total_amount").alias("first_total"),
                    F.col("last.total_amount").alias("latest_total"),
                    F.col("first.transaction_date").alias("first_transaction_date"),
                    F.col("last.transaction_date").alias("latest_transaction_date"),
                    (F.to_date("first.transaction_date") != F.to_date("last.transaction_date"))
                    .alias("day_changed")))


def missing_offsets(messages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per message that follows a gap in its topic partition: its ``timestamp`` and how many offsets were ``skipped``.

    The messages are cut into ranges of offsets, so a large topic partition
    spans several tasks; only the last offset of a range matters to the next one.
    """
    log = ["topic", "partition"]
    ranged = arrival_ranges(messages.select(*log, "offset", "timestamp"), [*log, "offset"], ranges)
    ends = (ranged.groupBy(CHUNK, *log).agg(F.max("offset").alias("_end"))
            .withColumn("_before", F.lag("_end").over(Window.partitionBy(*log).orderBy(CHUNK))).drop("_end"))
    previous = F.lag("offset").over(Window.partitionBy(CHUNK, *log).orderBy("offset"))
    skipped = F.col("offset") - F.coalesce("_previous", "_before") - 1
    return (ranged.withColumn("_previous", previous).join(F.broadcast(ends), [CHUNK, *log])
            .select("timestamp", skipped.alias("skipped")).where("skipped > 0"))


def topic_quality_per_day(messages: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per day of arrival: all messages, and those rejected, redelivered, restated, late, with a wrong total or key, or missing.

    Each message is decoded once. A redelivery has the key and value of an
    earlier message; a restatement changes a transaction that was known.
    """
    checkpoint_root(messages.sparkSession)
    parsed = decode.parse_messages(messages, with_key=True, with_text=False).checkpoint()
    day = F.to_date("timestamp").alias("arrival_date")
    good = F.col(decode.REASON).isNull() & ~F.col(decode.LITERAL_NULL)
    faults = {"rejected": F.col(decode.REASON).isNotNull(), "late": good & (_lateness() > late_after_seconds),
              "wrong_totals": good & _wrong_total(), "wrong_keys": good & _wrong_key()}
    counts = parsed.groupBy(day).agg(F.count("*").alias("messages"), *[F.count_if(fault).alias(name) for name, fault in faults.items()])

    # The first of equal messages arrived on the earliest of their days.
    first = (messages.groupBy("key", "value").agg(F.min(F.to_date("timestamp")).alias("arrival_date"))
             .groupBy("arrival_date").agg(F.count("*").alias("different")))
    versions = history.transaction_history(decode.accepted(parsed, decode.SET_ASIDE).select(*decode.DECODED_COLUMNS))
    restated = (versions.where("version > 1").groupBy(F.to_date("valid_from").alias("arrival_date")).agg(F.count("*").alias("restated")))
    gaps = missing_offsets(messages).groupBy(day).agg(F.sum("skipped").alias("missing_offsets"))
    for more in (first, restated, gaps):
        counts = counts.join(more, "arrival_date", "left")
    return counts.select(
        "arrival_date", "messages", "rejected", (F.col("messages") - F.coalesce("different", F.lit(0))).alias("redelivered"),
        F.coalesce("restated", F.lit(0)).alias("restated"), "late", "wrong_totals", "wrong_keys",
        F.coalesce("missing_offsets", F.lit(0)).alias("missing_offsets"))
