"""Connected components of an edge table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has the columns ``a`` and ``b``. Gives ``node`` and
    ``smallest``, the smallest node it is linked with; nodes that are the
    smallest of their component have no row.

    Each round links every node's larger neighbours, then its smaller ones,
    to the smallest node around it, which turns any component into a star
    within a logarithmic number of rounds. Each round is written, so a lost
    executor costs that round at most, and a hot node is a skewed join key
    that adaptive execution splits, never a collected list.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))

    now = written(edges.where("a <> b").select("a", "b").distinct(), "components")
    while True:
        both = now.union(now.select("b", "a"))
        large = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        centre = least(down)
        small = (down.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(centre.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        after = written(small, "components")
        # Done when the round changed no edge; both tables hold each edge once.
        if after.count() == now.count() and after.join(now, ["a", "b"], "left_anti").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        now = after
