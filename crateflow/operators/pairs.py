"""Counting co-occurring pairs exactly, with little more than four bytes shuffled for each pair.

Members are numbered, the most common first. Each member is sent the lists of
those in its groups with a smaller number, so the lists of a common member
stay short. Its partition then counts how often each of them occurs.

A very large group would still pair all of its members. So each member leaves out
up to ``t - 1`` of its large groups, the largest first, as in prefix filtering:
of ``t`` groups that two members share, the smallest is left out by neither.
Every qualifying pair is thus found, and the large groups that the two share
are added to its count afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateflow.operators.ranking import numbered_top
from crateflow.session import stored

#: Members are numbered with integers up to this.
MAX_MEMBERS = 2**31 - 1
#: Members in one list.
LIST_SIZE = 1000
#: Pairs that one task counts, about; its hash table must fit in memory.
TASK_PAIRS = 2_000_000


def pair_counts(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    min_count: int,
    prefix: str,
    large: int = 10_000,
) -> DataFrame:
    """Pairs of members sharing at least ``min_count`` distinct groups.

    ``memberships`` holds (group, member) rows; duplicates and nulls are
    ignored. Returns ``{prefix}_a < {prefix}_b`` in binary string order
    with ``shared`` = number of distinct groups holding both, and ``groups_a``
    and ``groups_b`` = number of distinct groups of each. Groups of more than
    ``large`` members are large; this changes the work, not the result.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    g, m = "_g", "_m"
    distinct = stored(
        memberships.select(F.col(group_col).alias(g), F.col(member_col).alias(m))
        .filter(F.col(g).isNotNull() & F.col(m).isNotNull())
        .distinct(),
        "memberships",
    )
    counts = distinct.groupBy(m).agg(F.count(F.lit(1)).alias("_count")).filter(F.col("_count") >= min_count)
    numbers = stored(numbered_top(counts, "_count", m, MAX_MEMBERS, "_i").select(m, "_count", F.col("_i").cast("int").alias("_i")), "members")
    sizes = distinct.groupBy(g).agg(F.count(F.lit(1)).alias("_gs"))
    totals = sizes.agg(F.sum(F.col("_gs") * (F.col("_gs") - 1) / 2).alias("pairs"), F.max("_gs").alias("largest")).first()

    held = distinct.join(numbers.select(m, "_i"), m).join(sizes, g).select(g, "_gs", "_i")
    has_large = min_count > 1 and (totals["largest"] or 0) > large
    if has_large:
        held = stored(held, "held")
        largest_first = Window.partitionBy("_i").orderBy(F.col("_gs").desc(), F.col(g).desc())
        places = stored(held.filter(F.col("_gs") > large).withColumn("_place", F.row_number().over(largest_first)), "large-groups")
        held = held.filter(F.col("_gs") <= large).unionByName(places.filter(F.col("_place") >= min_count).drop("_place"))

    part = F.pmod(F.col("_i"), F.ceil(F.col("_gs") / LIST_SIZE))
    lists = held.groupBy(g, part.alias("_part")).agg(F.collect_list("_i").alias("_others"))
    x = F.col("_x")
    met = held.select(g, F.col("_i").alias("_x")).join(lists, g).select("_x", F.filter("_others", lambda other: other < x).alias("_others"))
    tasks = int((totals["pairs"] or 0) // TASK_PAIRS) + 1
    least_tasks = int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = met.filter(F.size("_others") > 0).repartition(max(tasks, least_tasks), "_x")
    pairs = met.select("_x", F.explode("_others").alias("_y")).groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_both"))
    if has_large:
        pairs = _with_large_groups(pairs, places, min_count)
    pairs = pairs.filter(F.col("_both") >= min_count)

    named = numbers.select("_i", F.struct(m, "_count").alias("_who"))
    pairs = pairs.join(named.toDF("_x", "_a"), "_x").join(named.toDF("_y", "_b"), "_y")
    a, b = F.least("_a", "_b"), F.greatest("_a", "_b")
    return pairs.select(
        a[m].alias(f"{prefix}_a"), b[m].alias(f"{prefix}_b"), F.col("_both").alias("shared"), a["_count"].alias("groups_a"), b["_count"].alias("groups_b")
    )


def _with_large_groups(pairs: DataFrame, places: DataFrame, min_count: int) -> DataFrame:
    """Adds to ``_both`` the shared large groups that one of the two members left out."""
    left_out = F.collect_list(F.when(F.col("_place") < min_count, F.col("_g")))
    by_member = stored(places.groupBy("_i").agg(F.collect_list("_g").alias("_all"), left_out.alias("_out")), "large-groups-held")
    pairs = pairs.join(by_member.toDF("_x", "_all_x", "_out_x"), "_x", "left")
    # Without more shared groups than it already has and could still gain, a pair is none.
    possible = F.col("_both") + F.coalesce(F.least(F.size("_all_x"), F.lit(min_count - 1)), F.lit(0)) >= min_count
    pairs = pairs.filter(possible).join(by_member.toDF("_y", "_all_y", "_out_y"), "_y", "left")
    more = F.size(F.array_union(F.array_intersect("_out_x", "_all_y"), F.array_intersect("_all_x", "_out_y")))
    return pairs.select("_x", "_y", (F.col("_both") + F.when(F.col("_all_x").isNotNull() & F.col("_all_y").isNotNull(), more).otherwise(0)).alias("_both"))
