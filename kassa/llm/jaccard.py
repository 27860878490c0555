"""Group texts whose sets of word shingles overlap almost fully: an exact Jaccard join by set relations.

Each set lists its rarest shingles first. Two sets that are similar enough
share one of the first few, so an index from shingle to (set, position) holds
every such pair in some list. Two relations between sets keep those lists from
being paired out:

* Sets close to the first one of a list take over its answers: they are
  compared with that one alone, and never with each other.
* What is left looks up the lists by blocks of positions. A shared shingle that
  stands late in one set must stand early in the other, so the blocks
  beyond that are skipped unread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import text_of
from kassa.llm.components import connected_components
from kassa.session import checkpoint_root, scratch_path

#: Counters that estimate how common a shingle is. More of them order shingles better; the result is the same.
COUNTERS = 1 << 18
#: An odd number, so its powers can be undone modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


@lru_cache(maxsize=4)
def powers(base: int, doublings: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << doublings) - 1, base, np.uint64)])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z in lower case; words lie between ASCII white space.

    A word's hash is the polynomial of its bytes, taken from running sums over the text.
    """
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    spaces = IS_SPACE[data]
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    before, last = edges[::2], edges[1::2]  # the space before each word, and its last byte
    size = max(12, len(data).bit_length())
    sums = BYTE_VALUES[data]
    sums *= powers(STEP, size)[:len(data)]
    np.cumsum(sums, out=sums)
    return (sums[last] - sums[before]) * powers(pow(STEP, -1, 1 << 64), size)[before]


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(STEP)
        mixed += words[k:k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(STEP)
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each of the ``COUNTERS`` hash classes occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, waiting = np.zeros(COUNTERS, np.int64), []
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingle_set(text.as_py(), size))
                if len(waiting) == 1000:
                    table += np.bincount(np.concatenate(waiting) % COUNTERS, minlength=COUNTERS)
                    waiting.clear()
        if waiting:
            table += np.bincount(np.concatenate(waiting) % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["class", "n"])

    totals = texts.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(COUNTERS, np.int64)
    table[totals["class"]] = totals["n"]
    return table


def parity(hashes: np.ndarray) -> bytes:
    """One bit per hash class, set if an odd number of hashes fall in it; about two classes for every three shingles.

    Two sets differ in at least as many shingles as their bits do.
    """
    bits = max(64, 1 << (2 * len(hashes) // 3).bit_length())
    odd = np.bincount((hashes >> np.uint64(20)) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two parities differ, after folding the longer one to the length of the other."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def described(text: Column, counts: np.ndarray, size: int, percent: int) -> Column:
    """Per text ``n_shingles``, a ``digest`` of its set, its ``parity``, and its ``first`` shingles, rarest first.

    Sets that are similar enough share one of the first ``n - ceil(percent n / 100) + 1`` shingles in any common order.
    """
    @F.pandas_udf("n_shingles long, digest binary, parity binary, first array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_set(text, size)
            order = np.argsort(counts[hashes % COUNTERS], kind="stable")
            kept = len(hashes) - (percent * len(hashes) + 99) // 100 + 1 if len(hashes) else 0
            rows.append((len(hashes), xxhash.xxh3_128_digest(hashes), parity(hashes), hashes[order[:kept]].view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "parity", "first"])

    return of(text)


def may_be_similar(a: DataFrame, percent: int) -> Column:
    """Whether the parities ``parity_a`` and ``parity_b`` leave room for the similarity, given both sizes."""
    @F.pandas_udf("boolean")
    def close(n_a: pd.Series, n_b: pd.Series, parity_a: pd.Series, parity_b: pd.Series) -> pd.Series:
        return pd.Series([(100 + percent) * differing_bits(p, q) <= (100 - percent) * (n + m)
                          for n, m, p, q in zip(n_a, n_b, parity_a, parity_b)], dtype=bool)

    return close("n_a", "n_b", "parity_a", "parity_b")


def is_similar(size: int, percent: int) -> Column:
    """Whether the sets of ``text_a`` and ``text_b`` share at least ``percent`` of their union."""
    @F.pandas_udf("boolean")
    def similar(text_a: pd.Series, text_b: pd.Series) -> pd.Series:
        known: tuple = (None, None)
        answers = []
        for a, b in zip(text_a, text_b):
            if known[0] != a:
                known = a, shingle_set(a, size)
            other = shingle_set(b, size)
            shared = len(np.intersect1d(known[1], other, assume_unique=True))
            answers.append(100 * shared >= percent * (len(known[1]) + len(other) - shared))
        return pd.Series(answers, dtype=bool)

    return similar("text_a", "text_b")


def similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct pairs ``a``-``b`` of nodes whose sets are similar enough.

    Sets of too different sizes or parities can't be. What is left is written as a table, so that Spark knows its
    size: while it is small, it goes to the texts; beyond that, the texts are shuffled.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in rows.columns])

    sizes = sets.select("node", F.col("n_shingles").alias("n"), "parity")
    of_like_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    path = scratch_path(pairs.sparkSession, "pairs")
    (pairs.distinct().join(side(sizes, "a"), "a").join(side(sizes, "b"), "b").where(of_like_size)
     .where(may_be_similar(pairs, percent)).select("a", "b").write.parquet(path))
    close = pairs.sparkSession.read.schema(pairs.select("a", "b").schema).parquet(path)
    needed = close.select(F.inline(F.array(F.struct(F.col("a").alias("node")), F.struct(F.col("b").alias("node"))))).distinct()
    wanted = texts.join(needed, texts["_id"] == needed["node"]).select("node", "text").checkpoint()
    return (close.join(side(wanted, "a"), "a").join(side(wanted, "b"), "b")
            .where(is_similar(size, percent)).select("a", "b").distinct())


def block(position: Column) -> Column:
    """Blocks of positions double in length: 0, 1-2, 3-6, 7-14 and so on."""
    return F.floor(F.log2(position + 1)).cast("int")


def mixed_pairs(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of the index lists ``shared`` that lie in different ``groups`` and can still be similar.

    The largest group of a list is only looked up, by the sets outside it. With
    ``i`` and ``j`` shingles before the first shared one, sets of ``n`` and
    ``m`` shingles share at most ``min(n - i, m - j)``.
    """
    members = shared.join(groups.select("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    kinds = members.groupBy("shingle", "component").count()
    largest = (kinds.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("kinds"))
               .where("kinds > 1").select("shingle", "largest").checkpoint())
    lists = members.join(largest, "shingle").checkpoint()
    # The largest m that i leaves, and from it the last position that can matter.
    most = F.floor((100 * F.col("n") - (100 + percent) * F.col("position")) / percent)
    last = F.floor((100 * most - percent * F.col("n")) / (100 + percent))
    probes = (lists.where("component <> largest").withColumn("last", last).where("last >= 0")
              .select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("position").alias("i"), F.col("component").alias("c"),
                      F.explode(F.sequence(F.lit(0), block(F.col("last")))).alias("block")))
    entries = lists.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"), F.col("position").alias("j"), "component",
                           block(F.col("position")).alias("block"))
    room = (100 + percent) * F.least(F.col("n_a") - F.col("i"), F.col("m") - F.col("j")) >= percent * (F.col("n_a") + F.col("m"))
    return (probes.join(entries, ["shingle", "block"]).where((F.col("c") != F.col("component")) & room)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts link when their sets of ``size``-word shingles share at least
    ``percent`` of their union. Equal sets are one node of the graph, so copies are
    never paired. Null, empty and wordless texts have no shingles and link
    with nothing. Rows that share an id count as linked. A row without an id
    takes the component of its set, null if no row with an id has that set.
    Repeated rows all come back; an empty table gives no rows.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), text_of(docs, text_col).cast("binary").alias("text"))
    counts = shingle_counts(texts.select("text"), size)
    rows = texts.select("_id", described(F.col("text"), counts, size, percent).alias("s")).select("_id", "s.*").checkpoint()
    nodes = rows.where("n_shingles > 0 and _id is not null").groupBy("digest").agg(F.min("_id").alias("node")).checkpoint()
    sets = rows.join(nodes, (rows["digest"] == nodes["digest"]) & (rows["_id"] == nodes["node"])).select("node", "n_shingles", "parity", "first")

    index = sets.select("node", F.col("n_shingles").alias("n"), F.posexplode("first").alias("position", "shingle"))
    heads = index.groupBy("shingle").agg(F.min("node").alias("head"), F.max("node").alias("_last")).where("head < _last").select("shingle", "head").checkpoint()
    shared = index.join(heads, "shingle").checkpoint()
    stars = shared.where("head < node").select(F.col("head").alias("a"), F.col("node").alias("b"))
    links = similar_pairs(stars, sets, texts, size, percent)
    ids = rows.where("_id is not null and n_shingles > 0")
    repeated = ids.groupBy("_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high").select("_id")
    same_id = ids.join(repeated, "_id").join(nodes, "digest").select(F.col("_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.union(same_id))
    rest = similar_pairs(mixed_pairs(shared, groups, percent), sets, texts, size, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    known = nodes.join(groups, "node", "left").select(F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("_component"))
    return rows.join(known, rows["digest"] == F.col("_digest"), "left").select(
        F.col("_id").alias(id_col), "n_shingles", F.coalesce("_component", "_id").alias("component_id"))
