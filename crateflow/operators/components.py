"""Connected components of an edge table, by joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = edges.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
        edges.select(F.col("y").alias("u"), F.col("x").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(low.hint("merge"), "u").filter("v > u").select(F.col("v").alias("x"), F.col("m").alias("y")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node's smaller neighbours, and itself, to the smallest of them."""
    low = edges.groupBy("x").agg(F.min("y").alias("m"))
    moved = edges.join(low.hint("merge"), "x").select(F.when(F.col("y") == F.col("m"), F.col("x")).otherwise(F.col("y")).alias("x"), F.col("m").alias("y"))
    return moved.distinct()


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that is not its component's smallest.

    ``edges`` holds ``(x, y)`` with ``x > y``. Alternating large-star and
    small-star rounds (Kiveris et al., 2014) turn each component into a star
    around its smallest node in a logarithmic number of rounds. Each round is
    stored in the shared folder, so a lost executor costs one round at most.
    Its joins are merges, so that no round collects nodes on the driver.
    Raises when ``max_rounds`` rounds are not enough.
    """
    cur = stored(edges.distinct(), "edges")
    for _ in range(max_rounds):
        nxt = stored(_small_star(_large_star(cur)), "edges")
        # A star has no node with two parents and no parent that is a child.
        forked = nxt.groupBy("x").agg(F.count("*").alias("c")).filter("c > 1")
        chained = nxt.select(F.col("y").alias("x")).join(nxt.select("x").hint("merge"), "x", "left_semi")
        done = forked.select("x").union(chained).isEmpty()
        cur = nxt
        if done:
            return cur.select(F.col("x").alias("node"), F.col("y").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
