"""Group near-duplicate texts by SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Fingerprints are split into blocks. Two that differ in few bits agree on all
the other blocks, so joining on every choice of agreeing blocks finds each
close pair, which its Hamming distance then confirms.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.columns import text_of
from kassa.llm.components import connected_components
from kassa.session import checkpoint_root

SEED = 42
#: Members up to which a block's fingerprints are compared pair by pair.
SMALL_BLOCK = 32


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if it is in over half of the shingles' hashes.

    Words lie between ASCII white space, A-Z in lower case. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, rows)), dtype="<u8")
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text.cast("binary"))


def close_pairs(prints: DataFrame, max_distance: int = 2, blocks: int = 5) -> DataFrame:
    """Links ``a``-``b`` between rows of ``prints`` (``print``, ``node``) that connect all prints at most ``max_distance`` bits apart.

    ``max_distance`` is even and below ``blocks``. Blocks of many members are
    not compared pair by pair: two fingerprints are that close exactly if a
    third value lies within half the distance of both, so each value links
    those around it to the smallest of them.
    """
    if max_distance % 2 or not 0 < max_distance < blocks:
        raise ValueError("max_distance must be even, positive and below the number of blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block_bits = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(kept) for kept in combinations(block_bits, blocks - max_distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(masks)])
    keyed = prints.select("print", "node", F.inline(keys))
    sizes = keyed.groupBy("choice", "key").count().where("count > 1")
    shared = keyed.join(sizes, ["choice", "key"])
    small = shared.where(F.col("count") <= SMALL_BLOCK).select("choice", "key", "print", "node")
    pairs = (small.join(small.select("choice", "key", F.col("print").alias("other"), F.col("node").alias("b")), ["choice", "key"])
             .where((F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_distance))
             .select(F.col("node").alias("a"), "b"))
    flips = [sum(1 << b for b in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(64), r)]
    around = (shared.where(F.col("count") > SMALL_BLOCK).select("print", "node").distinct()
              .select("node", F.explode(F.transform(F.array(*map(_signed, flips)), lambda f: F.col("print").bitwiseXOR(f))).alias("value")))
    stars = around.withColumn("b", F.min("node").over(Window.partitionBy("value"))).where("node <> b").select(F.col("node").alias("a"), "b")
    return pairs.union(stars).distinct()


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable by links.

    Equal fingerprints are one node of the graph, so copies are never paired.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows that share an id count as linked. A null id is no node: its row takes the component of its
    fingerprint, null if no row with an id has it. Repeated rows all come back.
    """
    checkpoint_root(docs.sparkSession)
    printed = docs.select(F.col(f"`{id_col}`").alias("_id"), fingerprint(text_of(docs, text_col), shingle).alias("print")).checkpoint()
    prints = printed.where("_id is not null").groupBy("print").agg(F.min("_id").alias("node")).checkpoint()
    shared_ids = printed.groupBy("_id").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high").select("_id")
    by_id = printed.join(shared_ids, "_id").join(prints, "print").select(F.col("_id").alias("a"), F.col("node").alias("b"))
    linked = connected_components(close_pairs(prints, max_distance).union(by_id))
    known = prints.join(linked, "node", "left").select(F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return printed.join(known, F.col("print") == F.col("_print"), "left").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with all its columns.

    Repeated rows of an id leave one row; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct()
    stay = docs.join(gone, F.col(f"`{id_col}`") == F.col("_gone"), "left_anti")
    again = groups.groupBy(F.col(id_col).alias("_again")).count().where("count > 1 and _again is not null")
    if again.isEmpty():
        return stay
    once = stay.join(again, F.col(f"`{id_col}`") == F.col("_again"), "left_semi").dropDuplicates([id_col])
    return stay.join(again, F.col(f"`{id_col}`") == F.col("_again"), "left_anti").union(once)
