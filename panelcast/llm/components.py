"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round links every node to the smallest node it can see, then that node's
    smallest neighbour, so chains halve and stars end. Links are kept in shared
    storage between rounds. Nothing but the number of links still to settle reaches the
    Spark driver.
    """
    links = stored(links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for _ in range(rounds):
        # every node to the smallest of its neighbours and itself
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        larger = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = links.groupBy("a").agg(F.min("b").alias("low"))
        hooked = links.join(smaller, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        top = smaller.select("a", F.col("low").alias("b"))
        new = larger.unionAll(hooked).unionAll(top).filter(F.col("a") != F.col("b"))
        links = stored(new.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        # settled once every node has one link and none leads to a node that has one itself
        heads = links.groupBy("a").agg(F.count("*").alias("n"))
        if links.join(heads.select(F.col("a").alias("b"), "n"), "b", "left_semi").isEmpty() and heads.filter("n > 1").isEmpty():
            break
    else:
        raise RuntimeError("components did not settle")
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionAll(ends.select(F.col("component").alias("node"), "component").distinct())
