"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.session import checkpointed


def _nearest(links: DataFrame) -> DataFrame:
    """Links (a, b) with a's smallest partner or itself as ``low``; the minimum is taken
    in a partial aggregate, so a node with very many links gathers nowhere."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low.select("a", F.least("a", "low").alias("low")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = _nearest(links)
    up = near.select("a", F.col("low").alias("b"))
    across = near.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return up.unionByName(across).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: ``root`` is the smallest node it can reach.

    ``links`` has two columns of one orderable type, a > b in every row. Large-star and
    small-star steps alternate until nothing changes; each round is checkpointed, and the
    number of rounds grows with the logarithm of the longest chain. Roots are not listed.
    """
    a, b = links.columns
    links = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = checkpointed(_small_star(_large_star(links)))
