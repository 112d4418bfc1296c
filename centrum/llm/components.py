"""Connected components of a graph held as a table of links.

Alternates two star steps until the links no longer change: every node hands its
larger, then its smaller neighbours to the least node it knows. The number of
links never grows and the least node of a component ends up linked to all others,
in a number of rounds that grows with the logarithm of the component's size. No
component is ever gathered in one place: each step is a grouped minimum and a join,
which Spark can split where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        moved = near.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("l"))
        moved = moved.select(F.col("l.b").alias("a"), F.col("l.m").alias("b")).filter("a > b")
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is its least node.

    ``links`` has two columns of comparable, non-null nodes. Repeated links, either
    direction and self-links are allowed; no links give no rows."""
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        # The sum of hashes tells two sets of links apart without comparing them.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
