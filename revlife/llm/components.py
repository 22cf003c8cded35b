"""Connected components of a link table, by star contraction over Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it can reach.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then the smaller ones, which at least halves long paths. A
    node's minimum is pre-aggregated before the shuffle and joins split skewed
    nodes, so a node with very many links is no hot task. Every round is
    written to the checkpoint folder; the links stay on the executors.
    Links with a null end or from a node to itself join nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        links = materialize(small.where("a <> b").distinct(), "links")
