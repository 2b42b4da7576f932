"""Connected components of a graph of links that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(rows: DataFrame) -> DataFrame:
    """A table of a few numbers a row, written to the checkpoint folder in as many parts as there are
    cores, so that what reads it next doesn't write a file for each of many tiny parts."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).checkpoint()


def _towards_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of each node `a` to its lowest neighbour."""
    both = links if not larger else links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = both.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the lowest node of its component, as `node` and `component`.

    `links` has two columns of integers in any direction and may repeat; nodes linked only
    with themselves, or with null, are not returned. Each step links nodes to ever lower
    neighbours, first the larger ones and then the smaller ones, until every component is a
    star, which takes about as many steps as the logarithm of the largest component. Links
    never leave the executors; each step is written to the checkpoint folder.
    """
    a, b = links.columns
    now = settled(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    before = None
    while True:
        now = settled(_towards_lowest(settled(_towards_lowest(now, True)), False))
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
