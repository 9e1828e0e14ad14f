"""Connected components of a graph given as a table of links, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomelab.llm.tasks import write_stage


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("center")).agg(F.min("low").alias("least"))
    return (
        links.join(least, F.col("low") == F.col("center"))
        .select("high", F.least("low", "least").alias("low"))
        .distinct()
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("center")).agg(F.min("low").alias("least"))
    others = links.join(least, F.col("high") == F.col("center")).filter("low <> least")
    return others.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
        least.select("center", "least")
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Nodes are numbers; direction and repeats don't matter, and links of a node to itself or
    to null say nothing.  Each round hooks nodes to the smallest one around them, in turn
    among larger and smaller neighbours, which flattens every component to a star in a few
    rounds.  A node with very many links is met only through a minimum, which partial
    aggregation takes, and a join whose large partitions Spark can split.
    """
    stars = write_stage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == before or not now[0]:
            break
        before = now
        stars = write_stage(_small_stars(_large_stars(stars)), "links")
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
