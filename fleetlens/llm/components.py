"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (columns a and b).

    Links are rewired until every component is a star around its smallest
    node: first each node hands its larger neighbours to its smallest one, then
    its smaller neighbours. The number of passes grows with the logarithm of
    the graph's size, and no node's neighbours are ever gathered. Links with a
    null are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    links = links.filter("real").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        passed_on = links.join(nearest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = passed_on.union(nearest).distinct().checkpoint()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
