"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang every node's larger (or smaller) neighbours on its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    if large:
        return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = near.join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that links reach from it.

    ``links`` holds pairs of numbers (first two columns). Pairs with a NULL or
    of a node with itself link nothing. Returns (node, root), one row for each
    node that has a link; an empty table gives an empty one. Rounds grow with
    the logarithm of the longest chain; every round is stored.
    """
    now = links.toDF("a", "b", *links.columns[2:]).select("a", "b").where("a <> b").distinct()
    now = stored(now, "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
        before = mark
        for large in (True, False):
            now = _star(now, large).where("a <> b").distinct()
        now = stored(now, "links")
