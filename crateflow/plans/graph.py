"""The artist co-credit graph: connected components and weighted PageRank.

Nodes are artists credited on usable playlist items; two artists are linked
when one item credits both. Both algorithms run as rounds of joins and
partial aggregates over an edge table, so no node's neighbourhood is ever
gathered into one task, and each round's result is checkpointed to the
session's shared checkpoint folder so lineage stays short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.operators.components import component_roots
from crateflow.session import stored


def _credit_lists(items: DataFrame) -> DataFrame:
    """Per usable item: its track_id and sorted distinct non-null credited artist IDs."""
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("artists", lambda a: a.getField("id")), lambda i: i.isNotNull())))
    return items.select("track_id", ids.alias("ids")).filter(F.size("ids") > 0)


def _star_edges(lists: DataFrame) -> DataFrame:
    """Each item's artists linked to its smallest artist: a star per item.

    A star keeps the same connectivity as linking every pair on the item,
    with one edge per credit instead of one per pair.
    """
    return lists.select(F.col("ids")[0].alias("y"), F.explode(F.slice("ids", 2, 1 << 30)).alias("x")).distinct()


def artist_components(items: DataFrame) -> DataFrame:
    """Every credited artist with its component's smallest ID and size.

    The different credit lists are stored, so the items are read once.
    """
    lists = stored(_credit_lists(items).select("ids").distinct(), "credits")
    nodes = lists.select(F.explode("ids").alias("artist_id")).distinct()
    roots = component_roots(_star_edges(lists)).withColumnRenamed("node", "artist_id")
    comp = stored(
        nodes.join(roots, "artist_id", "left").select("artist_id", F.coalesce("component", "artist_id").alias("component_id")), "components"
    )
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("artist_id", "component_id", "component_size")


# ------------------------------------------------------------- PageRank


def co_credit_weights(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted links ``(a, b, w)`` with w the distinct tracks crediting both,
    and the linked artists ``(artist_id)``.

    Pairs are formed only inside one item's credit list, whose length is
    bounded by the credits of a single recording. Equal lists of a track are
    merged first, so a popular track costs one list for each set of credits
    it was landed with. The lists are stored, so the items are read once.
    """
    lists = stored(_credit_lists(items).filter(F.size("ids") > 1).distinct(), "credits")
    linked_ids = lists.select(F.explode("ids").alias("artist_id")).distinct()
    pairs = (
        lists.filter(F.col("track_id").isNotNull())
        .select("track_id", "ids", F.explode("ids").alias("a"))
        .select("track_id", "a", F.explode("ids").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    weights = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    return weights, linked_ids


def weighted_pagerank(
    nodes: DataFrame, weights: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 300
) -> DataFrame:
    """Stationary PageRank over symmetric weights ``(a, b, w)``.

    rank(a) = (1 - d) / N + d * sum_b rank(b) * w(a, b) / W(b). Iterates
    until no rank moves by more than ``tol`` relative to it in one step;
    with d = 0.85 the remaining error is then below 6 * tol relative. Mass
    held by nodes whose links carry no weight is spread evenly, so ranks
    sum to 1.

    Each step is a join of the transition weights with the ranks and a
    grouped sum, stored in the shared folder. The joins are merges: a broadcast
    would collect the ranks on the driver again in every step. One aggregate per
    step yields both the largest change and the dangling mass that the
    next step spreads.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("artist_id", F.lit(None).cast("double").alias("rank"))
    out_w = weights.groupBy("b").agg(F.sum("w").alias("wb"))
    trans = stored(weights.join(out_w, "b").select("a", "b", (F.col("w") / F.col("wb")).alias("p")), "transitions")
    base = (1.0 - damping) / n
    ranks = stored(
        nodes.join(out_w.withColumnRenamed("b", "artist_id"), "artist_id", "left")
        .select("artist_id", F.col("wb").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")),
        "ranks",
    )
    dangling_mass = float(ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0)
    for _ in range(max_iter):
        flow = (
            trans.join(ranks.select(F.col("artist_id").alias("b"), "rank").hint("merge"), "b")
            .groupBy("a")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
            .withColumnRenamed("a", "artist_id")
        )
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n))
        step = stored(
            ranks.select("artist_id", "dangling", F.col("rank").alias("old"))
            .join(flow.hint("merge"), "artist_id", "left")
            .select("artist_id", "dangling", "old", new_rank.alias("rank")),
            "ranks",
        )
        stats = step.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm"),
        ).first()
        ranks = step.drop("old")
        dangling_mass = float(stats["dm"] or 0.0)
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("artist_id", "rank")
    raise RuntimeError(f"ranks did not settle in {max_iter} steps")


def artist_pagerank(items: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every artist with at least one co-credit link."""
    weights, linked = co_credit_weights(items)
    return weighted_pagerank(linked, weights, damping)
