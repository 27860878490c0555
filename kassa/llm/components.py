"""Connected components of a graph given by its edges, by alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import beside_group
from kassa.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge ``a``-``b``.

    Nodes are longs; edges with a null end or from a node to itself say nothing. Each
    turn links the larger neighbours of every node, then the smaller ones, to
    the smallest node among them, until all edges point to the smallest node
    of their component. The edges of a node with many neighbours are dealt to many tasks. Turns are written to the checkpoint folder, so lost
    executors cost no more than one of them.
    """
    checkpoint_root(edges.sparkSession)
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b").distinct().checkpoint()
    before = None
    while (now := down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()) != before:
        before = now
        both = down.union(down.select("v", "u"))
        down = (beside_group(both, "u", "v", m=F.min("v")).where("v > u")
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        down = (beside_group(down, "u", "v", m=F.min("v")).select(F.inline(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))))
            .where("u <> v").distinct().checkpoint())
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        down.select("v", "v").distinct())
