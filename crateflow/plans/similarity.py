"""Similarity, co-occurrence and approximate per-group statistics.

Pair searches count shared groups from lists of numbered members (see
:mod:`crateflow.operators.pairs`) or narrow the pairs first with MinHash
bands; per-playlist approximations use Spark's mergeable theta and KLL
sketches, whose state per group is bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.functions.text import normalized_name
from crateflow.library import Library
from crateflow.operators.pairs import pair_counts
from crateflow.operators.sketches import lsh_candidates, minhash_signatures


def _track_sets(lib: Library) -> DataFrame:
    return (
        lib.playlist_tracks.filter(F.col("track_id").isNotNull())
        .select("playlist_id", "track_id")
        .distinct()
    )


# ---------------------------------------------------------- duplicates


def duplicate_recordings(lib: Library) -> DataFrame:
    """Distinct track IDs by one album artist whose names match after normalisation."""
    tracks = lib.tracks.filter(F.col("track_id").isNotNull() & F.col("name").isNotNull()).select(
        "track_id", "name", "album_id"
    )
    named = tracks.join(lib.albums.select("album_id", "artist_id"), "album_id").select(
        "artist_id", "track_id", normalized_name(F.col("name")).alias("normalized_name")
    )
    return (
        named.groupBy("artist_id", "normalized_name")
        .agg(F.sort_array(F.collect_set("track_id")).alias("track_ids"))
        .withColumn("track_count", F.size("track_ids").cast("bigint"))
        .filter(F.col("track_count") >= 2)
        .select("artist_id", "normalized_name", "track_count", "track_ids")
    )


# Python's str.split() white space, spelled for DuckDB's regular expressions.
_WS = r"[\s\x{000b}\x{001c}-\x{001f}\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DUPLICATE_RECORDINGS_SQL = rf"""
WITH n AS (
  SELECT al.artist_id, t.track_id,
         lower(regexp_replace(regexp_replace(nfc_normalize(t.name), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS normalized_name
  FROM tracks t JOIN albums al ON t.album_id = al.album_id
  WHERE t.track_id IS NOT NULL AND t.name IS NOT NULL
)
SELECT artist_id, normalized_name, count(DISTINCT track_id)::BIGINT AS track_count,
       list_sort(list(DISTINCT track_id)) AS track_ids
FROM n GROUP BY artist_id, normalized_name HAVING count(DISTINCT track_id) >= 2
"""


# ------------------------------------------------------------ overlaps


def playlist_overlap(lib: Library, min_shared: int = 5) -> DataFrame:
    """Pairs of playlists sharing at least ``min_shared`` tracks, with Jaccard."""
    pairs = pair_counts(lib.playlist_tracks, "track_id", "playlist_id", min_shared, "playlist_id")
    return pairs.select(
        "playlist_id_a",
        "playlist_id_b",
        F.col("shared").alias("shared_tracks"),
        (F.col("shared") / (F.col("groups_a") + F.col("groups_b") - F.col("shared"))).alias("jaccard"),
    )


PLAYLIST_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks WHERE track_id IS NOT NULL),
n AS (SELECT playlist_id, count(*) AS n FROM s GROUP BY playlist_id),
p AS (SELECT a.playlist_id AS playlist_id_a, b.playlist_id AS playlist_id_b, count(*) AS shared
      FROM s a JOIN s b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.playlist_id_a, p.playlist_id_b, p.shared::BIGINT AS shared_tracks,
       p.shared::DOUBLE / (na.n + nb.n - p.shared) AS jaccard
FROM p JOIN n na ON na.playlist_id = p.playlist_id_a JOIN n nb ON nb.playlist_id = p.playlist_id_b
"""


def artist_cooccurrence(lib: Library, min_playlists: int = 3) -> DataFrame:
    """Pairs of album artists whose tracks share at least ``min_playlists`` playlists."""
    reach = (
        lib.playlist_tracks.select("playlist_id", "track_id")
        .join(lib.tracks.select("track_id", "album_id"), "track_id")
        .join(lib.albums.select("album_id", "artist_id"), "album_id")
        .select("playlist_id", "artist_id")
    )
    pairs = pair_counts(reach, "playlist_id", "artist_id", min_playlists, "artist_id")
    return pairs.select("artist_id_a", "artist_id_b", F.col("shared").alias("playlists"))


ARTIST_COOCCURRENCE_SQL = """
WITH r AS (
  SELECT DISTINCT pt.playlist_id, al.artist_id
  FROM playlist_tracks pt JOIN tracks t ON pt.track_id = t.track_id JOIN albums al ON t.album_id = al.album_id
  WHERE al.artist_id IS NOT NULL
)
SELECT a.artist_id AS artist_id_a, b.artist_id AS artist_id_b, count(*)::BIGINT AS playlists
FROM r a JOIN r b ON a.playlist_id = b.playlist_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


# -------------------------------------------------------------- MinHash


def similar_playlists_minhash(
    lib: Library, threshold: float = 0.5, bands: int = 50, rows: int = 3
) -> DataFrame:
    """Playlist pairs with Jaccard similarity at least ``threshold``.

    MinHash bands propose candidate pairs (a pair at Jaccard 0.6 is missed
    with probability about 5e-6 with the default 50 bands of 3 rows), and
    each candidate's Jaccard is then computed exactly from the memberships,
    so reported values carry no estimation error.
    """
    sets = _track_sets(lib)
    sigs = minhash_signatures(sets, "playlist_id", "track_id", bands * rows)
    cands = lsh_candidates(sigs, "playlist_id", bands, rows)
    sizes = sets.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"))
    inter = (
        cands.join(sets.withColumnRenamed("playlist_id", "a"), "a")
        .join(sets.withColumnRenamed("playlist_id", "b"), ["b", "track_id"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(F.col("playlist_id").alias("a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("playlist_id").alias("b"), F.col("n").alias("nb"))
    scored = inter.join(sa, "a").join(sb, "b").select(
        F.col("a").alias("playlist_id_a"),
        F.col("b").alias("playlist_id_b"),
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )
    return scored.filter(F.col("jaccard") >= threshold)


# ------------------------------------------------------- approximations


def approx_distinct_artists_per_playlist(lib: Library, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct album artists per playlist from a theta sketch.

    The sketch is exact while a playlist has fewer than 2**lg_nom_entries
    artists and keeps a relative standard error near 1/sqrt(2**lg) beyond.
    """
    reach = (
        lib.playlist_tracks.select("playlist_id", "track_id")
        .join(lib.tracks.select("track_id", "album_id"), "track_id")
        .join(lib.albums.select("album_id", "artist_id"), "album_id")
        .filter(F.col("artist_id").isNotNull())
    )
    return reach.groupBy("playlist_id").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("artist_id", lg_nom_entries))).cast("bigint").alias(
            "approx_artists"
        )
    )


def approx_duration_quantiles(lib: Library, k: int = 1000) -> DataFrame:
    """Median and 90th percentile of member durations per playlist from a KLL sketch.

    Each result is an actual duration of the playlist; KLL keeps every value
    while a playlist has few, and bounds the rank error for larger ones.
    """
    joined = lib.playlist_tracks.select("playlist_id", "track_id").join(
        lib.tracks.select("track_id", "duration_ms"), "track_id"
    ).filter(F.col("duration_ms").isNotNull())
    sk = joined.groupBy("playlist_id").agg(F.kll_sketch_agg_bigint("duration_ms", k).alias("sk"))
    return sk.select(
        "playlist_id",
        F.kll_sketch_get_quantile_bigint("sk", F.lit(0.5)).cast("bigint").alias("p50_ms"),
        F.kll_sketch_get_quantile_bigint("sk", F.lit(0.9)).cast("bigint").alias("p90_ms"),
    )


def top_featured_artists(lookups: DataFrame, share: float = 0.01) -> DataFrame:
    """Artists holding at least ``share`` of all lookup rows, with their row counts.

    Counts are reduced map-side before the shuffle, so the hot artist costs
    one partial row per input partition; the total is a one-row aggregate.
    """
    rows = lookups.filter(F.col("artist_id").isNotNull()).select("artist_id")
    counts = rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_m"))
    one = F.lit(1).alias("_k")
    return (
        counts.select("*", one)
        .join(F.broadcast(total.select("*", one)), "_k")
        .filter(F.col("approx_rows") >= F.lit(share) * F.col("_m"))
        .select("artist_id", "approx_rows")
    )
