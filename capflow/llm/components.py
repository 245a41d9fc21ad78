"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node it can reach.

    Alternates two star steps until nothing moves: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Each step is one aggregate and
    one join; the number of steps grows with the logarithm of the longest chain.  A node
    with very many neighbours is only ever aggregated, never gathered.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        pointed = large.join(least, "a")
        small = pointed.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        links = written(small.distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
