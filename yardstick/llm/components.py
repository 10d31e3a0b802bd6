"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.settled import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches.

    ``links`` has the long columns a and b, in any direction and with repeats. Returns node and root, one row per node
    that has a link to another one; no links give no rows. Links are re-pointed to ever smaller neighbours, first those of
    larger nodes, then those of smaller ones, until every node points at its root. A node with very many links only ever
    meets one other row, its smallest neighbour, so Spark can split it.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = settle(links.where("a <> b").select(low, high).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        wide = (both.join(nearest, "node").where("other > node")
                .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        nearest = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = (wide.join(nearest, "high")
                  .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                  .where("low <> high").distinct())
        links = settle(narrow, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a set of links; equal links after a round mean that nothing can move any more."""
    checksum = F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), checksum).first())
