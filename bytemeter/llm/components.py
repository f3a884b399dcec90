"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging


def _toward_minimum(links: DataFrame, staging: Staging) -> DataFrame:
    """Each (u, v) with ``low``: the smallest of u and its neighbours v.

    The minima are written first: a join of two written tables can split the
    links of one hub over several tasks.
    """
    lows = staging.write(links.groupBy("u").agg(F.min("v").alias("low")), "lows")
    return links.join(lows, "u").withColumn("low", F.least("u", "low"))


def large_star(links: DataFrame, staging: Staging) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_toward_minimum(both, staging).where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def small_star(links: DataFrame, staging: Staging) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _toward_minimum(links, staging)
    return (down.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct())


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, root) of every linked node; the root is the smallest node of its component.

    ``links`` has two columns of node numbers, in either order and possibly
    repeated.  A root has no row of its own.  Every step is written to
    ``staging``; the steps end when one changes nothing.
    """
    first, second = links.columns
    current = staging.write(links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
                            .where("u != v").distinct(), "links")
    state = None
    while True:
        current = staging.write(large_star(current, staging), "links")
        current = staging.write(small_star(current, staging), "links")
        staging.drop("links", keep_last=1)
        staging.drop("lows")
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
