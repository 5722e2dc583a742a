"""Connected components of a large, sparse graph by alternating star contractions.

Each round links every node's neighbours to the smallest node it knows
(Kiveris et al., "Connected components in MapReduce and beyond", 2014). The
work of a round is two joins over the remaining links; the number of rounds
grows with the logarithm of the longest chain. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` rewired so that ``b`` is the smallest node that ``a`` is linked to, or ``a`` itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _to_smallest(links)
    pairs = near.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("p"))
    return pairs.select("p.a", F.col("p.m").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` but the smallest ones.

    ``links`` has two integer columns, one row per undirected link. Repeated
    links and links of a node to itself are fine. A node that is its own
    component's smallest, or has no link, is absent.
    """
    a, b = links.columns
    now = materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    )
    state = None
    while True:
        after = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = after
        now = materialize(_small_star(_large_star(now)))
