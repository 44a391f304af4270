"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (long columns ``a`` and ``b``): ``node`` and ``root``, the smallest node of its component.

    Rounds of two steps hang nodes below smaller ones: first every node links
    its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of rounds grows with the logarithm of the component's size.
    Each round is a written table, so lost executors repeat one round only.
    Smallest neighbours are found by aggregation before any join, so a node
    with very many links costs one row per task. Self-links and repeated
    links do no harm; a null end drops the link; without links the result is empty.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a is not null and b is not null and a != b").distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        edges = written(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
