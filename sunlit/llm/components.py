"""Connected components of a distributed graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunlit.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns a and b, long) to the smallest node that it can reach.

    Each step links all neighbours of a node to the smallest one, first from
    the side of the larger neighbours, then from that of the smaller, until
    every component is a star around its smallest node.  The links never grow
    in number, and a hot node's are split like any skewed join.  Each step's
    links are checkpointed in the shared folder.  No links give no nodes.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
