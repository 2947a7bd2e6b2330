"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import reliable_checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` for every node that a link touches.

    ``component`` is the smallest node reachable.  Each pass ties every
    node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until the links are stars around the smallest nodes; the
    passes needed grow with the logarithm of the longest chain.  Minima are
    aggregated before the shuffle and a hub's links are joined, never
    gathered, so one component may hold most nodes.  Links with a null end
    and links of a node to itself are ignored.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    pairs = reliable_checkpoint(pairs.distinct())
    while not _are_stars(pairs):
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        tied = both.join(least, "node").where("other > node and other != least").select("other", "least").distinct()
        down = tied.toDF("node", "other")
        least = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = down.join(least, "node").where("other != least").select("other", "least")
        pairs = reliable_checkpoint(moved.union(least).distinct().toDF("high", "low"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct()
    )


def _are_stars(pairs: DataFrame) -> bool:
    """Whether each node has one smaller neighbour or only larger ones."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(pairs.select("low", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return seen.where("above + below > 1").isEmpty()
