"""The standard exploration run: every standard analysis written to its own folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow.library import Library
from crateflow.plans import analyses as A
from crateflow.plans import quality as Q

# The standard analyses, with their default parameters, in report order.
STANDARD_ANALYSES = {
    "playlist_sizes": A.playlist_sizes,
    "top_tracks": A.top_tracks,
    "artist_popularity_tiers": A.artist_popularity_tiers,
    "playlist_diversity": A.playlist_diversity,
    "playlist_avg_duration": A.playlist_avg_duration,
    "playlist_explicit_share": A.playlist_explicit_share,
    "most_featured_artists": A.most_featured_artists,
    "artist_popularity_rank": A.artist_popularity_rank,
    "album_release_sequence": A.album_release_sequence,
    "playlist_size_categories": A.playlist_size_categories,
    "album_release_years": A.album_release_years,
    "track_playlist_counts": A.track_playlist_counts,
    "unnamed_tracks": Q.unnamed_tracks,
    "missing_genre_count": Q.missing_genre_count,
}


def exploration_report(spark: SparkSession, lib: Library, out_dir: str) -> DataFrame:
    """Write each standard analysis to ``<out_dir>/<analysis>`` and count its rows.

    Folders are overwritten, so a rerun replaces earlier results. The
    counts are read back from the written folders.
    """
    parts = []
    for name, fn in STANDARD_ANALYSES.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        fn(lib).write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("analysis"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
