"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reached.

    Each pass hangs the larger neighbours of every node on the smallest node it
    knows, then does the same for the smaller ones. Chains shrink to stars in a
    number of passes that grows with the logarithm of their length, and the number
    of links never grows. A pass is stored, so its lineage stays short. Links with
    a null end or from a node to itself are left out.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = store(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = (both.where("b > a").join(nearest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        nearest = links.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array("a", "b")).alias("a")
        links = store(links.join(nearest, "a").select(ends, F.col("low").alias("b"))
                      .where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
