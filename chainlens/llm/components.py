"""Connected components of very large graphs with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import stored


def _star(edges: DataFrame, upwards: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    ``edges`` point from ``a`` to a smaller ``b``. ``upwards`` re-ties the larger neighbours of a
    node, otherwise the smaller ones and the node itself. The minima are written before the join,
    so that a node with very many neighbours is split over tasks there.
    """
    reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = stored(
        (edges.union(reverse) if upwards else edges).groupBy(F.col("a").alias("node"))
        .agg(F.least(F.min("b"), F.first("a")).alias("top")), "star-minima")
    tied = (reverse if upwards else edges).join(least, F.col("a") == F.col("node"))
    out = tied.select(F.col("b").alias("a"), F.col("top").alias("b"))
    if not upwards:
        out = out.union(least.select("node", "top"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (columns ``a`` and ``b``).

    A component is named by its smallest node. Large and small stars alternate until nothing moves,
    which takes a number of steps that grows with the logarithm of the longest chain. Every step is
    written to the shared checkpoint folder. Self-loops and repeated edges do no harm; nodes are
    never null.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        pairs = stored(_star(stored(_star(pairs, True), "edges"), False), "edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
