"""Sets of tracks, of any size, that many playlists hold together.

Only *closed* sets are looked for: those that no further track can join without
losing a playlist. Each is reached from exactly one smaller closed set (the
prefix-preserving extension of Uno et al., 2004), so five copies of a playlist of
a hundred tracks give one set and not all of its subsets, and no set has to be
compared with those found elsewhere.

Sets of one size of extension are worked out together, as rows of (set, playlist)
joined with the playlists' tracks. No task ever holds all playlists of a set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.session import stored


def _merged_playlists(pairs: DataFrame, min_playlists: int) -> DataFrame:
    """``(holder, weight, track_id)``: tracks held often enough; ``weight`` playlists with the same tracks are one holder."""
    frequent = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_playlists).select("track_id")
    lists = pairs.join(frequent, "track_id").groupBy("playlist_id").agg(F.sort_array(F.collect_list("track_id")).alias("tracks"))
    merged = lists.groupBy("tracks").agg(F.count(F.lit(1)).alias("weight"))
    merged = stored(merged.withColumn("holder", F.monotonically_increasing_id()), "track-lists")
    return merged.select("holder", "weight", F.explode("tracks").alias("track_id"))


def frequent_track_sets(memberships: DataFrame, min_playlists: int = 5, min_share: float = 0.001) -> DataFrame:
    """Closed sets of two or more tracks with ``playlists``, the number of playlists that hold them all.

    A set counts if at least ``min_playlists`` playlists and a share of
    ``min_share`` of all playlists hold it. Repeated memberships count once, and
    those without a track or playlist not at all. ``track_ids`` is sorted.
    """
    pairs = stored(memberships.select("playlist_id", "track_id").dropna().distinct(), "memberships")
    total = pairs.select("playlist_id").distinct().count()
    # Rounded first: 0.001 * 7000 is a little more than 7.
    least = max(min_playlists, math.ceil(round(total * min_share, 6)))
    members = _merged_playlists(pairs, least)

    # A candidate is a closed set plus one track, ``added``. The search starts at the empty set.
    candidates = members.sparkSession.createDataFrame([(0, None, total, 0)], "set_id long, added string, playlists long, below int")
    holders = members.select(F.lit(0).cast("long").alias("set_id"), "holder").distinct()
    found = []
    while True:
        held = holders.join(members, "holder")
        counts = held.groupBy("set_id", "track_id").agg(F.sum("weight").alias("n")).filter(F.col("n") >= least)
        counts = stored(counts.join(candidates, "set_id"), "set-tracks")
        # Tracks that all playlists of a candidate hold complete it. If one of them comes before the
        # added track and is new, the same set is reached by adding that one.
        closed = (
            counts.groupBy("set_id", "added", "playlists", "below")
            .agg(F.sort_array(F.collect_list(F.when(F.col("n") == F.col("playlists"), F.col("track_id")))).alias("track_ids"))
            .withColumn("earlier", F.when(F.col("added").isNull(), 0).otherwise(F.size(F.filter("track_ids", lambda t: t < F.col("added")))))
            .filter("earlier = below")
        )
        closed = stored(closed.select("set_id", "track_ids", "playlists"), "track-sets")
        found.append(closed.filter(F.size("track_ids") > 1).select("track_ids", "playlists"))
        longer = counts.filter("n < playlists and (added is null or track_id > added)").select("set_id", "track_id", "n").join(closed, "set_id")
        below = F.size(F.filter("track_ids", lambda t: t < F.col("track_id")))
        longer = longer.select(F.col("set_id").alias("parent"), F.col("track_id").alias("added"), F.col("n").alias("playlists"), below.alias("below"))
        candidates = stored(longer.withColumn("set_id", F.monotonically_increasing_id()), "set-candidates")
        if candidates.isEmpty():
            break
        grown = held.select(F.col("set_id").alias("parent"), F.col("track_id").alias("added"), "holder")
        holders = stored(grown.join(candidates.select("parent", "added", "set_id"), ["parent", "added"]).select("set_id", "holder"), "set-holders")
        candidates = candidates.drop("parent")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
