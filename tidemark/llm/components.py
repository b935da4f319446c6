"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and itself.

    ``upward`` moves only larger neighbours; otherwise only smaller ones and
    the node itself.  The minimum is summed before the shuffle and stored, so
    the join can split the neighbours of a hub.
    """
    both = links if not upward else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Here every link runs from the larger node a to the smaller b, or both ways.
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    joined = both.join(least, "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or to larger ones only."""
    upper = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    lower = links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    ends = upper.unionByName(lower).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return ends.where("smaller + larger > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node in columns ``a`` and ``b``.

    Alternates between linking larger and smaller neighbours to the least one,
    which leaves a star around each component's least node after a number of
    rounds that grows with the logarithm of its size.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _only_stars(links):
        links = stored(_to_least(_to_least(links, upward=True), upward=False), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
