"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.work import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links (a, b): node, component (its smallest node).

    Each round joins every node to the neighbour, or itself, that has the
    lowest hash of that round and replaces both by one. Since the hashes are
    random, a constant part of the nodes goes in each round, along chains too.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("draw"), F.col(c).alias("node"))
        least = both.groupBy("a").agg(F.min(draw("b")).alias("least")).select(F.col("a").alias("old"), F.least("least", draw("a"))["node"].alias("new"))
        least = stored(least, "merges")
        labels = stored(labels.join(least, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label")), "labels")
        to_a, to_b = (least.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab")
        links = stored(links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    first = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(first, "label").select("node", "component")
