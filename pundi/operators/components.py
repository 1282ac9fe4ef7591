"""Connected components of large graphs, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pundi.session import ensure_checkpoint_dir


def drawn(node: str, draw: int) -> Column:
    """Sort key of a node in a random order; each ``draw`` gives another order."""
    return F.struct(F.xxhash64(node, F.lit(draw)).alias("key"), F.col(node).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every end of ``links`` (``a``, ``b``).

    In every round each node moves to the neighbour that comes first in a
    random order drawn for that round, if one comes before the node itself;
    links then join the nodes moved to. Each round leaves a fraction of the
    nodes, so the number of rounds grows with the logarithm of the longest
    chain. Rounds are written to the shared checkpoint folder.

    Nodes without a link to another one don't appear. Ids are of any type with an order, without nulls.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = links.filter("a <> b").select(*ends).distinct().checkpoint()
    moves: list[DataFrame] = []
    while not left.isEmpty():
        both = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        move = (both.groupBy("node").agg(F.min(drawn("near", len(moves))).alias("first"))
                .select("node", F.least("first", drawn("node", len(moves)))["id"].alias("target"))).checkpoint()
        moves.append(move)
        of_a, of_b = (move.select(F.col("node").alias(c), F.col("target").alias(f"to_{c}")) for c in "ab")
        left = (left.join(of_a, "a").join(of_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                .filter("a <> b").select(*ends).distinct().checkpoint())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rooted = moves.pop().select("node", F.col("target").alias("root"))
    for move in reversed(moves):
        later = rooted.select(F.col("node").alias("target"), "root")
        rooted = move.join(later, "target", "left").select("node", F.coalesce("root", "target").alias("root"))
    rooted = rooted.checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return rooted.join(smallest, "root").select("node", "component")
