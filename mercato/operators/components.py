"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest node.
    Nodes may be of any type that Spark can order, structs included.

    Alternates two steps until nothing changes: every node sends its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Rounds grow with the logarithm
    of the longest path.  Each round is a written table, so lineage stays short and a lost
    executor costs a re-read.  Links with a null end or to oneself add nothing.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("low").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        links = materialize(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"),
                                          F.col("b").alias("component")).distinct())
