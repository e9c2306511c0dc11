"""Communities of artists: groups that credit each other far more than they credit others.

Artists move to the neighbouring community that raises modularity most, then each
community becomes one node and the moves start again (Blondel et al., 2008). All
artists of a round decide at once from stored tables, so only half of them, drawn
by hash, may move in it: otherwise neighbours would keep changing places. Once that
gains little, only moves that do not affect each other are made. The joins of a round
are merges: a broadcast would collect the communities on the driver again in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.operators.components import component_roots
from crateflow.plans.graph import co_credit_weights
from crateflow.session import stored


def _choices(links: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """For each node of ``labels`` the community that suits it best (``target``), and how much better than its own (``better``).

    ``own`` is what links it to its own community.
    """
    sizes = labels.groupBy("community").agg(F.sum("degree").alias("size"))
    near = links.filter("a <> b").join(labels.select(F.col("node").alias("b"), "community").hint("merge"), "b").select(F.col("a").alias("node"), "community", "w")
    # Staying is always a choice, also without a link into the own community.
    choices = near.unionByName(labels.select("node", "community", F.lit(0).alias("w"))).groupBy("node", "community").agg(F.sum("w").alias("w"))
    now = labels.select("node", "degree", "inner", F.col("community").alias("current"))
    scored = choices.join(sizes.hint("merge"), "community").join(now.hint("merge"), "node").withColumn("stays", F.col("community") == F.col("current"))
    others = F.col("size") - F.when(F.col("stays"), F.col("degree")).otherwise(0)
    gain = F.round(F.col("w") - F.col("degree") * others / F.lit(total), 9)
    chosen = scored.withColumn("gain", gain).groupBy("node", "degree", "inner", "current").agg(
        F.max(F.struct("gain", "stays", "community")).alias("top"),
        F.max(F.when(F.col("stays"), F.col("gain"))).alias("staying"),
        F.max(F.when(F.col("stays"), F.col("w"))).alias("own"),
    )
    return stored(chosen.select("node", "degree", "inner", "current", "own", F.col("top.community").alias("target"), (F.col("top.gain") - F.col("staying")).alias("better")), "choices")


def _modularity(choices: DataFrame, total: float) -> float:
    """Modularity of the current communities."""
    parts = choices.groupBy("current").agg(F.sum(F.col("own") + F.col("inner")).alias("within"), F.sum("degree").alias("size"))
    return parts.agg(F.sum(F.col("within") / F.lit(total) - F.pow(F.col("size") / F.lit(total), 2))).first()[0]


def _moved(choices: DataFrame, moves: Column) -> DataFrame:
    return choices.select("node", "degree", "inner", F.when(moves, F.col("target")).otherwise(F.col("current")).alias("community"))


def _moved_apart(choices: DataFrame) -> DataFrame:
    """Moves of which no two touch the same community, so that their gains add up."""
    wanted = choices.filter("target <> current").select("node", "better", F.explode(F.array("current", "target")).alias("community"))
    first = wanted.groupBy("community").agg(F.max(F.struct("better", "node")).alias("first")).select("first.node")
    agreed = first.groupBy("node").agg((F.count(F.lit(1)) == 2).alias("agreed"))
    return stored(_moved(choices.join(agreed.hint("merge"), "node", "left"), F.coalesce("agreed", F.lit(False))), "communities")


def _move_nodes(links: DataFrame, total: float, least_gain: float) -> tuple[DataFrame, float]:
    """``(node, community)`` after moves between the ends of ``links (a, b, w)``, and the modularity gained.

    ``links`` holds both directions, and what lies within a node as a link to itself.
    """
    within = F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0)
    nodes = links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("degree"), F.sum(within).alias("inner"))
    best = _choices(links, nodes.withColumn("community", F.col("node")), total)
    reached = start = _modularity(best, total)
    choices, apart, n = best, False, 0
    while True:
        n += 1
        drawn = F.pmod(F.hash("node", F.lit(n)), F.lit(2)) == 0
        choices = _choices(links, _moved_apart(choices) if apart else _moved(choices, drawn), total)
        modularity = _modularity(choices, total)
        gained = modularity - reached
        if gained > 0:
            best, reached = choices, modularity
        if gained < least_gain:
            if apart:
                return best.select("node", F.col("current").alias("community")), reached - start
            choices, apart = best, True


def communities(nodes: DataFrame, weights: DataFrame, least_gain: float = 0.002) -> DataFrame:
    """``(artist_id, community_id, community_size)`` for each of ``nodes (artist_id)``.

    ``weights (a, b, w)`` holds each link in both directions and none from a node to
    itself. A community is named after its smallest artist, and its members are
    connected by links among themselves. Nodes without a link are alone.
    ``least_gain`` is the modularity that a round of moves must add for another to follow.
    """
    weights = stored(weights, "links")
    total = weights.agg(F.sum("w")).first()[0]
    roots = None
    if total:
        links = weights
        members = None
        while True:
            moved, gained = _move_nodes(links, float(total), least_gain)
            if gained < least_gain / 2:
                break
            if members is None:
                members = moved
            else:
                members = members.withColumnRenamed("community", "inner").join(moved.withColumnRenamed("node", "inner"), "inner").select("node", "community")
            members = stored(members, "members")
            ends = [moved.select(F.col("node").alias(end), F.col("community").alias(f"to_{end}")).hint("merge") for end in "ab"]
            merged = links.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("w").alias("w"))
            links = stored(merged, "links")
        if members is not None:
            # Moves can leave a community in pieces; each piece is one of its own.
            a, b = (members.select(F.col("node").alias(end), F.col("community").alias(f"in_{end}")).hint("merge") for end in "ab")
            inside = weights.filter("a > b").join(a, "a").join(b, "b").filter("in_a = in_b")
            roots = component_roots(inside.select(F.col("a").alias("x"), F.col("b").alias("y")))
    if roots is None:
        found = nodes.select("artist_id", F.col("artist_id").alias("community_id"))
    else:
        found = nodes.join(roots.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        found = found.select("artist_id", F.coalesce("component", "artist_id").alias("community_id"))
    sizes = found.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return found.join(sizes, "community_id").select("artist_id", "community_id", "community_size")


def artist_communities(items: DataFrame) -> DataFrame:
    """The community of every artist with at least one co-credit link."""
    weights, linked = co_credit_weights(items)
    return communities(linked, weights)
