"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: (node, component).

    ``edges`` has columns a and b of any orderable type. Nodes that are the
    smallest of their component are left out. Every round points the neighbours
    of a node to its smallest neighbour, first the larger and then the smaller
    ones, until only stars remain; each round is a written table.
    """
    pairs = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of")
        small = large.join(least, F.col("a") == F.col("of")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(small.union(least.select("of", "m")).distinct(), "small-star")
        # In a star, the leaves point to the centre only, and the centre to nothing.
        ends = pairs.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(pairs.select("b", F.lit(0), F.lit(1)))
        unfinished = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1")
        if unfinished.agg(F.count(F.lit(1))).first()[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
