"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself don't matter.  Returns (node, component) for
    every node with a link to another one.

    In turns, every node passes its smallest neighbour to its larger and to
    its smaller neighbours, until all links point at their component's
    smallest node.  That takes a number of turns that grows with the logarithm
    of the longest chain; nothing is collected.
    """
    a, b = links.columns
    spark = links.sparkSession
    state, before = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), None
    with temporary_cuts(spark):
        state = cut_lineage(state)
        while True:
            now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == before:
                break
            before = now
            state = cut_lineage(_to_smaller(_to_larger(state)))
        result = cut_lineage(state, keep=True)
    return (result.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(result.select("b", "b")).distinct())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least).distinct()
