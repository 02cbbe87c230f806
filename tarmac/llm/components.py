"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links from a node to others: the smallest of each node's neighbours and the node itself."""
    return links.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` holds pairs of long integers. Rounds of two steps tie, first, the larger
    neighbours of each node, then the smaller ones, to the smallest; the links end as
    one star per component. Minima are combined before the shuffle, and the joins may
    be split, so a node may have any number of links. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    ).distinct().checkpoint()
    seen = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == seen or not state[0]:
            return stars.select("node", F.col("other").alias("component"))
        seen = state
        both = stars.union(stars.select(F.col("other"), F.col("node")))
        larger = both.join(_to_smallest(both), "node").where("other > node")
        tied = larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = tied.join(_to_smallest(tied), "node")
        stars = smaller.select(
            F.explode(F.array(
                F.struct(F.col("node"), F.col("least").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
            )).alias("link")
        ).select("link.*").where("node != other").distinct().checkpoint()
