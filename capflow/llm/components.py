"""Connected components of a graph of links, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import store


def star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    A large star moves the neighbours above the node; a small star the node and
    its neighbours below. Neither changes the components.
    """
    both = links if not large else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.join(lowest.withColumnRenamed("a", "of"), F.col("a") == F.col("of"))
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (`root`) of each node that has links and is not itself the smallest.

    `links` has two long columns, `a` and `b`. The number of rounds grows with
    the logarithm of the links; each round is written to the shared folder.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        links = store(star(star(links, large=True), large=False), "links")
