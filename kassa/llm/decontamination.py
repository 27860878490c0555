"""Find and remove benchmark passages in training texts.

The words of each benchmark item are cut into windows. Every window of every
document is looked up in a hash set of them that travels with the tasks; what
it finds is joined with the windows themselves, which verifies it word for
word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import ascii_lower, let, split_words, text_of

#: Words are runs of digits, ASCII letters and characters beyond ASCII.
SEPARATORS = "[\x00-\x2f\x3a-\x60\x7b-\x7f]"
#: Bytes of benchmark windows and their items that are broadcast; beyond it Spark shuffles both sides.
MAX_BROADCAST_BYTES = 64 << 20
#: Binary digits of the largest bit table: 16 million bits, 2 MB.
MAX_BITS = 24
#: Words of a window that the bit table goes by; the join compares all of them.
LOOKED_UP = 4


def words_of(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of the items: ``length``, ``window`` (its words, space-joined) and ``items``, the sorted ids that have it.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    words = items.select("item_id", words_of(text_of(items, "text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    return words.select(
        F.least(F.size("w"), F.lit(size)).alias("length"),
        F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, size), " "))).alias("window"),
        "item_id").groupBy("length", "window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def window_at(words: Column, start: Column, size: int) -> Column:
    return F.concat_ws(" ", *[F.get(words, start + k) for k in range(size)])


def slot_of(words: Column, start: Column, length: int, bits: int) -> Column:
    """The bit of a window in a table of ``bits``, from its first words."""
    first = [F.get(words, start + k) for k in range(min(length, LOOKED_UP))]
    return F.xxhash64(*first).bitwiseAND(F.lit(bits - 1))


def hash_set(windows: DataFrame, length: int, count: int) -> tuple[Column, int]:
    """A hash set of the windows of one length: a bit table, as a constant, and its number of bits.

    The table only spares the join most windows of the documents; its size is
    bounded because a fuller table costs time, never a result.
    """
    bits = 1 << min(MAX_BITS, max(10, (16 * count).bit_length()))
    at = slot_of(F.split("window", " "), F.lit(0), length, bits)
    rows = (windows.where(F.col("length") == length).select(F.shiftright(at, 6).alias("at"), F.pmod(at, F.lit(64)).alias("bit"))
            .groupBy("at").agg(F.collect_set("bit").alias("bits")).collect())
    table = [0] * (bits // 64)
    for r in rows:
        value = sum(1 << b for b in r["bits"])
        table[r["at"]] = value - (1 << 64) if value >> 63 else value
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), bits


def candidates(words: Column, length: int, table: Column, bits: int) -> Column:
    """The windows of ``length`` words whose hash is in the table: structs of ``start``, ``length`` and ``window``."""
    slots = F.transform(words, lambda w, i: slot_of(words, i, length, bits))
    starts = F.array_compact(F.transform(slots, lambda at, i: F.when(
        (F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1)
        & (i <= F.size(words) - length), i)))
    return F.transform(starts, lambda i: F.struct(
        i.cast("long").alias("start"), F.lit(length).cast("long").alias("length"), window_at(words, i, length).alias("window")))


def covered_words(spans: Column) -> Column:
    """How many positions lie in at least one of the ``spans``, sorted structs of ``start`` and ``length``."""
    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(
            (state["n"] + F.greatest(end - F.greatest(span["start"], state["end"]), F.lit(0))).alias("n"),
            F.greatest(end, state["end"]).alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), add, lambda s: s["n"])


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, the ``spans`` (start, length, in words) found in ``items``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside at least one span. A null text has no
    words. The id names the document: rows that share one are reported as one
    document with the hits of all and the largest word count. An empty table
    gives no rows; an empty benchmark gives no hits.
    """
    windows = benchmark_windows(items, size).persist()
    size_of = F.octet_length("window") + F.octet_length(F.array_join(F.col("items").cast("array<string>"), ","))
    sizes = windows.groupBy("length").agg(F.count("*").alias("n"), F.sum(size_of.cast("long")).alias("bytes")).collect()
    counts = {r["length"]: r["n"] for r in sizes}
    tables = {n: hash_set(windows, n, count) for n, count in sorted(counts.items())}
    none = F.array().cast("array<struct<start:bigint,length:bigint,window:string>>")
    looked_up = let(words_of(text_of(docs, text_col)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.concat(none, *[candidates(w, n, *table) for n, table in tables.items()]).alias("found")))
    places = (docs.select(F.col(f"`{id_col}`").alias("_id"), looked_up.alias("_text"))
              .select("_id", "_text.n_words", F.explode_outer("_text.found").alias("_span"))
              # Documents without a candidate get keys of their own, as no window contains "#".
              .select("_id", "n_words", "_span", F.coalesce("_span.window", F.concat(F.lit("#"), F.col("_id").cast("string"))).alias("_key")))
    table = windows.select(F.col("window").alias("_window"), "items")
    hits = places.join(F.broadcast(table) if sum(r["bytes"] for r in sizes) <= MAX_BROADCAST_BYTES else table,
                       F.col("_key") == F.col("_window"), "left")
    is_hit = F.col("_window").isNotNull()
    span = F.struct("_span.start", "_span.length")
    grouped = hits.groupBy("_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(is_hit, span))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    return grouped.select(F.col("_id").alias(id_col), "n_words", "spans",
                          let(F.col("spans"), covered_words).alias("n_hit"), "item_ids")


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = 10,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without a benchmark window, with all their columns.

    Documents whose id is null can't be told apart: if one of them holds a
    window, all of them go.
    """
    found = find_contamination(docs, items, size, id_col, text_col).where("n_hit > 0").select(F.col(id_col).alias("_hit_id"))
    return docs.join(found, F.col(f"`{id_col}`").eqNullSafe(F.col("_hit_id")), "left_anti")
