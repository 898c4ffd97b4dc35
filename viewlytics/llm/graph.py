"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a long, b long): node, component (the smallest node it is connected to).

    Alternates two steps until nothing changes. The first links each node's larger neighbours to its smallest one,
    the second links each node's smaller neighbours to the smallest of them. Every component ends as a star around
    its smallest node, after a number of rounds that grows with the logarithm of its size. A round keeps as many
    edges as there are nodes or fewer, and is stored, so plans stay short.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).where("node != component") \
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
                 .select("edge.*").where("a != b").distinct())
        edges = stored(small, "edges")
