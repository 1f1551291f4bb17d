"""Connected components of a graph too large for one machine.

Alternates two steps until every node hangs on its component's smallest: every node links its larger
neighbours to the smallest node it knows, then every node links its smaller
neighbours to the smallest of them.  Each step is a grouped minimum and a join,
so a node with very many edges is split like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import checkpoint_root


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, and that to a node without any."""
    both = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(1 << 40)))
    ups = both.groupBy("node").agg(F.sum("up").alias("ups"))
    return ups.where(F.col("ups") % (1 << 40) > F.when(F.col("ups") >= 1 << 40, 0).otherwise(1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both
    long); a component is named by its smallest node.  Nulls and loops are
    ignored."""
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("least"))
        down = (up.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(lowest.select("a", F.col("least").alias("b"))))
        edges = down.distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
