"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b: long); a component shares its root.

    Each round joins every node to the smallest of itself and its neighbours, which leaves a
    graph of those alone.  Names should be random numbers, such as hashes: then a fixed share
    of the nodes goes in each round.  Every step is a join or an aggregate that combines before
    the shuffle, so neither a large component nor a node with many links meets in one task.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = cut_lineage(links.select("a", "b").filter("a != b").distinct())
    roots = None
    while not links.isEmpty():
        smallest = cut_lineage(both(links).groupBy("a").agg(F.min("b").alias("b"))
                               .select(F.col("a").alias("node"), F.least("a", "b").alias("next")))
        if roots is None:
            roots = smallest.select("node", F.col("next").alias("root"))
        else:
            roots = cut_lineage(
                roots.join(smallest.withColumnRenamed("node", "root"), "root", "left")
                .select(roots["node"], F.coalesce("next", "root").alias("root")))
        of = lambda end: smallest.select(F.col("node").alias(end), F.col("next").alias(f"{end}_next"))
        links = cut_lineage(
            links.join(of("a"), "a").join(of("b"), "b")
            .select(F.col("a_next").alias("a"), F.col("b_next").alias("b")).filter("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
