"""Frequent track sets equal all intersections of playlists."""

from __future__ import annotations

import random

from crateflow import jobs
from crateflow.plans.track_sets import frequent_track_sets


def sets_by_intersection(pairs, least: int) -> set[tuple[tuple[str, ...], int]]:
    """Every closed set is what some playlists have in common, so all their intersections hold them all."""
    lists: dict[str, set[str]] = {}
    for playlist, track in pairs:
        if playlist is not None and track is not None:
            lists.setdefault(playlist, set()).add(track)
    common: set[frozenset[str]] = set()
    for tracks in lists.values():
        common |= {frozenset(tracks)} | {c & tracks for c in common}
    counted = {(tuple(sorted(c)), sum(c <= tracks for tracks in lists.values())) for c in common if len(c) > 1}
    return {(c, n) for c, n in counted if n >= max(least, len(lists) / 1000)}


def found(df) -> list[tuple[tuple[str, ...], int]]:
    return [(tuple(r.track_ids), r.playlists) for r in df.collect()]


def test_sets_equal_all_intersections(spark):
    draw = random.Random(5)
    pairs = [(f"p{p}", t) for p in range(14) for t in "abcdefgHI" if draw.random() < 0.55]
    pairs += [(f"copy{c}", f"x{n:02}") for c in range(3) for n in range(40)]  # copies of one playlist
    pairs += [*pairs[:9], ("p1", None), (None, "a"), ("p3", "")]
    got = found(frequent_track_sets(spark.createDataFrame(pairs, "playlist_id string, track_id string"), min_playlists=3))
    assert len(got) == len(set(got)) > 20
    assert set(got) == sets_by_intersection(pairs, 3)


def test_a_track_that_every_playlist_holds(spark):
    pairs = [(p, t) for p in "pqrst" for t in ("all", "both")] + [("p", "one")]
    got = found(frequent_track_sets(spark.createDataFrame(pairs, "playlist_id string, track_id string")))
    assert got == [(("all", "both"), 5)]


def test_no_memberships(spark):
    assert frequent_track_sets(spark.createDataFrame([], "playlist_id string, track_id string")).collect() == []


def test_small_tables(spark, small, odd):
    for folder in (small, odd):
        pairs = [tuple(r) for r in spark.read.parquet(f"{folder}/playlist_tracks.parquet").select("playlist_id", "track_id").collect()]
        got = found(jobs.frequent_track_sets(spark, folder))
        assert len(got) == len(set(got)) > 0
        assert set(got) == sets_by_intersection(pairs, 5)
