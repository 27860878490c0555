"""Mine hard negatives: rows of another label that score almost as high against an anchor as its positives.

Rows lie in buckets of similar length. In a bucket, the score an anchor still
needs sets how far a row's direction may be from the anchor's own, and so the
range of values that each single coordinate may have. Lists of the rows, sorted
by coordinate, give the rows in range for a few of the anchor's largest
coordinates; only rows in all of these lists are scored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.session import checkpoint_root

BLOCK_ROWS = 16_384
BLOCK_PROBES = 4_096
#: Coordinates of an anchor whose value ranges are intersected.
FOCUS = 3
#: Allowance for rounding in the angles; too much of it only costs time.
SLACK = 1e-9

HIT = "anchor_id long, positive_id long, id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``v``, each component times ``scale`` and rounded down; rows with anything missing or not finite are left out."""
    finite = F.forall(F.col("x"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("x"))
    return rows.where("id is not null and label is not null and x is not null").where(finite).select(
        "id", "label", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def in_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with a ``block`` number, and how many blocks there are.

    A block has rows of similar length, about ``BLOCK_ROWS`` of them at most; the longest come last.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c))
    bucketed = rows.withColumn("bucket", F.floor(F.log2(length + 1) * 4).cast("int"))
    buckets, blocks = [], 0
    for r in bucketed.groupBy("bucket").count().orderBy("bucket").collect():  # a few hundred at most, whatever the lengths
        parts = -(-r["count"] // BLOCK_ROWS)
        buckets.append((r["bucket"], blocks, parts))
        blocks += parts
    table = rows.sparkSession.createDataFrame(buckets, "bucket int, start long, parts long")
    return (bucketed.join(F.broadcast(table), "bucket")
            .withColumn("block", F.col("start") + F.pmod(F.xxhash64("id"), "parts")).drop("bucket", "start", "parts")), blocks


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one table; missing components count as 0."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(table, vectors):
        row[:len(v)] = v
    return table


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` and ``b``; floating point is exact up to 2**53 and much faster."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


class Bucket:
    """The rows of one block with their coordinates in sorted lists, each made when first asked for."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.lengths = np.sqrt((table.astype(float) ** 2).sum(axis=1))
        self.longest = self.lengths.max()
        self.directions = table / np.maximum(self.lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def in_range(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """The rows whose direction has the coordinate in the range."""
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        order, values = self.lists[coordinate]
        return order[np.searchsorted(values, low - SLACK):np.searchsorted(values, high + SLACK, side="right")]

    def candidates(self, probe: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may reach the score ``least`` with the probe; None if that rules out too few to pay."""
        length = np.sqrt((probe.astype(float) ** 2).sum())
        if least <= 0:
            return None
        cosine = least / max(length * self.longest, SLACK)
        if cosine > 1 + SLACK:
            return np.array([], dtype=int)
        widest = np.arccos(min(1.0, cosine))
        found = []
        for coordinate in np.argsort(-np.abs(probe))[:FOCUS]:
            angle = np.arccos(np.clip(probe[coordinate] / length, -1, 1))
            found.append(self.in_range(coordinate, np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))))
        if min(map(len, found)) > len(self.table) // 4:
            return None
        return reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), found)


def first_in_block(same_label: bool, count: int):
    """For each probe of a block its first ``count`` rows by score, then id, that its score limits and labels allow."""
    def search(probes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        hits: list[tuple] = []
        if len(probes) and len(rows):
            width = max(probes["v"].map(len).max(), rows["v"].map(len).max(), 1)
            asked, bucket = stacked(probes["v"], width), Bucket(stacked(rows["v"], width))
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            largest = np.sqrt((asked.astype(float) ** 2).sum(axis=1)).max() * bucket.longest
            everything = np.arange(len(rows))
            for start in range(0, len(probes), 256):
                some = probes.iloc[start:start + 256]
                chosen = [bucket.candidates(asked[start + k], least) for k, least in enumerate(some["least"])]
                whole = [k for k, c in enumerate(chosen) if c is None]
                scored = dict(zip(whole, products(asked[start:start + 256][whole], bucket.table, largest)))
                for k, p in enumerate(some.itertuples(index=False)):
                    at = everything if chosen[k] is None else chosen[k]
                    scores = scored[k] if k in scored else products(asked[start + k:start + k + 1], bucket.table[at], largest)[0]
                    fits = ((labels[at] == p.label) == same_label) & (ids[at] != p.anchor_id) & (scores >= p.least) & (scores <= p.most)
                    at, scores = at[fits], scores[fits]
                    if len(at) > count:  # keep ties with the last one until ids decide
                        near = scores >= np.partition(scores, -count)[-count]
                        at, scores = at[near], scores[near]
                    for i in np.lexsort((ids[at], -scores))[:count]:
                        hits.append((p.anchor_id, p.positive_id, ids[at[i]], scores[i]))
        return pd.DataFrame(hits, columns=["anchor_id", "positive_id", "id", "score"])

    return search


def first_rows(probes: DataFrame, rows: DataFrame, blocks: int, same_label: bool, count: int) -> DataFrame:
    """For each probe the first ``count`` rows of all blocks, numbered by ``rank``.

    Probes meet rows block by block. A first look at the last block gives
    each probe a score that its last hit must reach; then all are searched with that.
    """
    groups = max(1, -(-probes.count() // BLOCK_PROBES))
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    dealt = rows.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(probes: DataFrame, first_block: int) -> DataFrame:
        asked = (probes.withColumn("group", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(groups)))
                 .withColumn("block", F.explode(F.sequence(F.lit(first_block).cast("long"), F.lit(blocks - 1).cast("long")))))
        found = asked.groupBy("block", "group").cogroup(dealt.where(F.col("block") >= first_block).groupBy("block", "group")).applyInPandas(
            first_in_block(same_label, count), HIT)
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)

    reached = search(probes, blocks - 1).where(F.col("rank") == count).select("anchor_id", "positive_id", F.col("score").cast("double").alias("reached"))
    return search(probes.join(reached, ["anchor_id", "positive_id"], "left").withColumn("least", F.greatest("least", "reached")).drop("reached"), 0)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives the best-scoring negatives below that positive.

    A score is the inner product of two vectors after each component is
    multiplied by ``scale`` and rounded down; ties go to the smaller id. An anchor's positives
    are its first ``positives`` other rows of the same label. Their negatives
    are the first ``negatives`` rows of other labels that score no more than
    the positive and at least ``least_percent`` of it, numbered by ``rank``.

    ``is_anchor`` is a condition on the column ``id``. Rows without an id or
    label, and vectors that are null or hold anything null or not finite, take no part.
    Vectors of unequal length compare as if filled up with zeros. An anchor
    without positives, or whose positives score below 0, gives no rows; nor does an empty table.
    """
    checkpoint_root(vectors.sparkSession)
    blocked, blocks = in_blocks(integer_vectors(vectors, id_col, vector_col, label_col, scale))
    rows = blocked.checkpoint()
    anchors = rows.where(is_anchor).select(*[F.col(c).alias(name) for c, name in (("id", "anchor_id"), ("label", "label"), ("v", "v"))]).dropDuplicates(["anchor_id"])
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    no_limit = F.lit(float("inf"))
    best = first_rows(anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", "v", (-no_limit).alias("least"), no_limit.alias("most")),
                      rows, blocks, True, positives)
    pairs = best.where("score >= 0").select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).distinct().checkpoint()
    least = F.ceil(F.col("positive_score") * F.lit(least_percent).cast("decimal(3,0)") / 100).cast("double")
    probes = pairs.join(anchors, "anchor_id").select("anchor_id", "positive_id", "label", "v", least.alias("least"), F.col("positive_score").cast("double").alias("most"))
    found = first_rows(probes, rows, blocks, False, negatives)
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
