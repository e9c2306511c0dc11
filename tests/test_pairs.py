"""Pairs of members that share groups, against brute force."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crateflow import jobs
from crateflow.operators.pairs import pair_counts


@pytest.mark.parametrize("min_count", [1, 2, 4])
@pytest.mark.parametrize("large", [3, 12, 10_000])
def test_counts_equal_brute_force(spark, min_count, large):
    # Made up: group k holds every member that a multiple of k + 2 reaches, so sizes run from 2 to 25.
    rows = [(f"g{k}", f"m{n % 40}") for k in range(20) for n in range(0, 50, k + 2)]
    odd = [("g0", None), (None, "m0"), *rows[:9]]
    found = pair_counts(spark.createDataFrame(rows + odd, "g string, m string"), "g", "m", min_count, "m", large)
    groups = {}
    for group, member in rows:
        groups.setdefault(member, set()).add(group)
    want = {
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= min_count
    }
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len({*rows}) and {*rows} == want


def test_few_bytes_are_shuffled_for_each_pair(spark):
    """Each member gets lists of numbers: a pair costs no row of its own until it is counted."""
    memberships = spark.range(200).select((F.col("id") % 2).cast("string").alias("g"), F.concat(F.lit("member-"), "id").alias("m"))
    plan = pair_counts(memberships, "g", "m", 1, "m")._jdf.queryExecution().executedPlan().toString()
    counted = plan[plan.index("keys=[_x"):]
    # Between counting the pairs and unfolding the lists nothing is exchanged.
    assert "Exchange" not in counted[: counted.index("Generate explode")]


def test_playlist_sizes_come_with_the_pairs(spark, small):
    """The memberships of the library are read once, not again for the size of each playlist."""
    assert not [f for f in jobs.playlist_overlap(spark, small).inputFiles() if "playlist_tracks.parquet" in f]
