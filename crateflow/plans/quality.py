"""Constraint audits and genre cleaning.

The storage layer enforces only key uniqueness through the loader; foreign
keys and documented NOT NULL columns are audited here and never rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.functions import columns as C
from crateflow.library import Library, read_table
from crateflow.sources.tables import update_where


def _all_non_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _primary_key_counts(lib: Library) -> list[DataFrame]:
    """Per table: rows with a null key column plus surplus rows per non-null key."""
    out = []
    for table, keys in schemas.PRIMARY_KEYS.items():
        df = lib.table(table).select(*keys)
        keyed = _all_non_null(list(keys))
        per_key = df.filter(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        surplus = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        nulls = df.agg(F.count_if(~keyed).alias("v"))
        total = surplus.unionByName(nulls).agg(F.sum("v").cast("bigint").alias("violations"))
        out.append(
            total.select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(",".join(keys)).alias("columns"),
                "violations",
            )
        )
    return out


def _foreign_key_orphans(lib: Library, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    refs = lib.table(child).select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
    parents = lib.table(parent).select(F.col(pcol).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    return refs.join(parents, "_ref", "left_anti")


def audit_constraints(lib: Library) -> DataFrame:
    """Violation counts of 5 primary keys, 4 foreign keys and 9 NOT NULL columns.

    Always 18 rows; a rule without violations reports 0.
    """
    parts = _primary_key_counts(lib)
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        orphans = _foreign_key_orphans(lib, child, col, parent, pcol)
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(col).alias("columns"),
                "violations",
            )
        )
    # One pass per table for all of its NOT NULL columns.
    by_table: dict[str, list[str]] = {}
    for table, col in schemas.NOT_NULL_COLUMNS:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        counts = lib.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("violations")) for c in cols])
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("rule"),
                F.col("s.columns").alias("columns"),
                F.col("s.violations").cast("bigint").alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


AUDIT_CONSTRAINTS_SQL = """
SELECT 'artists' AS table_name, 'primary_key' AS rule, 'artist_id' AS columns,
  ((SELECT count(*) FROM artists WHERE artist_id IS NULL)
   + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id)))::BIGINT AS violations
UNION ALL SELECT 'albums', 'primary_key', 'album_id',
  ((SELECT count(*) FROM albums WHERE album_id IS NULL)
   + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM albums WHERE album_id IS NOT NULL GROUP BY album_id)))::BIGINT
UNION ALL SELECT 'tracks', 'primary_key', 'track_id',
  ((SELECT count(*) FROM tracks WHERE track_id IS NULL)
   + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id)))::BIGINT
UNION ALL SELECT 'playlists', 'primary_key', 'playlist_id',
  ((SELECT count(*) FROM playlists WHERE playlist_id IS NULL)
   + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM playlists WHERE playlist_id IS NOT NULL GROUP BY playlist_id)))::BIGINT
UNION ALL SELECT 'playlist_tracks', 'primary_key', 'playlist_id,track_id',
  ((SELECT count(*) FROM playlist_tracks WHERE playlist_id IS NULL OR track_id IS NULL)
   + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM playlist_tracks
        WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY playlist_id, track_id)))::BIGINT
UNION ALL SELECT 'albums', 'foreign_key', 'artist_id',
  (SELECT count(*) FROM albums c WHERE c.artist_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM artists p WHERE p.artist_id = c.artist_id))::BIGINT
UNION ALL SELECT 'tracks', 'foreign_key', 'album_id',
  (SELECT count(*) FROM tracks c WHERE c.album_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM albums p WHERE p.album_id = c.album_id))::BIGINT
UNION ALL SELECT 'playlist_tracks', 'foreign_key', 'playlist_id',
  (SELECT count(*) FROM playlist_tracks c WHERE c.playlist_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = c.playlist_id))::BIGINT
UNION ALL SELECT 'playlist_tracks', 'foreign_key', 'track_id',
  (SELECT count(*) FROM playlist_tracks c WHERE c.track_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM tracks p WHERE p.track_id = c.track_id))::BIGINT
UNION ALL SELECT 'artists', 'not_null', 'name', (SELECT count(*) FROM artists WHERE name IS NULL)::BIGINT
UNION ALL SELECT 'albums', 'not_null', 'name', (SELECT count(*) FROM albums WHERE name IS NULL)::BIGINT
UNION ALL SELECT 'albums', 'not_null', 'release_date', (SELECT count(*) FROM albums WHERE release_date IS NULL)::BIGINT
UNION ALL SELECT 'tracks', 'not_null', 'popularity', (SELECT count(*) FROM tracks WHERE popularity IS NULL)::BIGINT
UNION ALL SELECT 'tracks', 'not_null', 'duration_ms', (SELECT count(*) FROM tracks WHERE duration_ms IS NULL)::BIGINT
UNION ALL SELECT 'tracks', 'not_null', 'explicit', (SELECT count(*) FROM tracks WHERE explicit IS NULL)::BIGINT
UNION ALL SELECT 'playlists', 'not_null', 'name', (SELECT count(*) FROM playlists WHERE name IS NULL)::BIGINT
UNION ALL SELECT 'playlists', 'not_null', 'owner', (SELECT count(*) FROM playlists WHERE owner IS NULL)::BIGINT
UNION ALL SELECT 'playlists', 'not_null', 'num_tracks', (SELECT count(*) FROM playlists WHERE num_tracks IS NULL)::BIGINT
"""


def constraint_violation_rows(lib: Library) -> DataFrame:
    """The key values behind the key audit, with how many rows carry each."""
    parts = []
    for table, keys in schemas.PRIMARY_KEYS.items():
        df = lib.table(table).select(*keys)
        keyed = _all_non_null(list(keys))
        value = F.concat_ws(",", *keys) if len(keys) > 1 else F.col(keys[0])
        dups = (
            df.filter(keyed)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") >= 2)
            .select(value.alias("value"), "row_count")
        )
        nulls = (
            df.filter(~keyed)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 0)
            .select(F.lit(None).cast("string").alias("value"), "row_count")
        )
        parts.append(
            dups.unionByName(nulls).select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(",".join(keys)).alias("columns"),
                "value",
                "row_count",
            )
        )
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        orphans = _foreign_key_orphans(lib, child, col, parent, pcol)
        parts.append(
            orphans.groupBy("_ref")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(col).alias("columns"),
                F.col("_ref").alias("value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


CONSTRAINT_VIOLATION_ROWS_SQL = """
SELECT 'artists' AS table_name, 'primary_key' AS rule, 'artist_id' AS columns, artist_id AS value, count(*)::BIGINT AS row_count
FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) >= 2
UNION ALL SELECT 'artists', 'primary_key', 'artist_id', NULL, count(*) FROM artists WHERE artist_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'albums', 'primary_key', 'album_id', album_id, count(*) FROM albums WHERE album_id IS NOT NULL GROUP BY album_id HAVING count(*) >= 2
UNION ALL SELECT 'albums', 'primary_key', 'album_id', NULL, count(*) FROM albums WHERE album_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'tracks', 'primary_key', 'track_id', track_id, count(*) FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) >= 2
UNION ALL SELECT 'tracks', 'primary_key', 'track_id', NULL, count(*) FROM tracks WHERE track_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'playlists', 'primary_key', 'playlist_id', playlist_id, count(*) FROM playlists WHERE playlist_id IS NOT NULL GROUP BY playlist_id HAVING count(*) >= 2
UNION ALL SELECT 'playlists', 'primary_key', 'playlist_id', NULL, count(*) FROM playlists WHERE playlist_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'playlist_tracks', 'primary_key', 'playlist_id,track_id', playlist_id || ',' || track_id, count(*)
FROM playlist_tracks WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL GROUP BY playlist_id, track_id HAVING count(*) >= 2
UNION ALL SELECT 'playlist_tracks', 'primary_key', 'playlist_id,track_id', NULL, count(*)
FROM playlist_tracks WHERE playlist_id IS NULL OR track_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'albums', 'foreign_key', 'artist_id', artist_id, count(*) FROM albums c
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists p WHERE p.artist_id = c.artist_id) GROUP BY artist_id
UNION ALL SELECT 'tracks', 'foreign_key', 'album_id', album_id, count(*) FROM tracks c
WHERE album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM albums p WHERE p.album_id = c.album_id) GROUP BY album_id
UNION ALL SELECT 'playlist_tracks', 'foreign_key', 'playlist_id', playlist_id, count(*) FROM playlist_tracks c
WHERE playlist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = c.playlist_id) GROUP BY playlist_id
UNION ALL SELECT 'playlist_tracks', 'foreign_key', 'track_id', track_id, count(*) FROM playlist_tracks c
WHERE track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tracks p WHERE p.track_id = c.track_id) GROUP BY track_id
"""


def unnamed_tracks(lib: Library) -> DataFrame:
    """Stored tracks whose name is null, exactly as stored."""
    return lib.tracks.filter(F.col("name").isNull())


UNNAMED_TRACKS_SQL = "SELECT * FROM tracks WHERE name IS NULL"


def missing_genre_count(lib: Library) -> DataFrame:
    """Number of stored artists whose genres is null or the empty string."""
    return lib.artists.agg(F.count_if(C.missing_text(F.col("genres"))).alias("missing_genres"))


MISSING_GENRE_COUNT_SQL = "SELECT count(*)::BIGINT AS missing_genres FROM artists WHERE genres IS NULL OR genres = ''"


def fill_missing_genres_frame(artists: DataFrame, value: str = C.UNKNOWN_GENRE) -> DataFrame:
    """The artists table with null or empty genres set to ``value``."""
    return artists.withColumn(
        "genres", F.when(C.missing_text(F.col("genres")), F.lit(value)).otherwise(F.col("genres"))
    )


def fill_missing_genres(spark: SparkSession, root: str, value: str = C.UNKNOWN_GENRE) -> DataFrame:
    """Durably set missing genres in the stored artists table and reopen it."""
    update_where(spark, root, "artists", {"genres": F.lit(value)}, C.missing_text(F.col("genres")))
    return read_table(spark, root, "artists")


FILL_MISSING_GENRES_SQL = """
SELECT artist_id, name, CASE WHEN genres IS NULL OR genres = '' THEN 'Unknown Genre' ELSE genres END AS genres
FROM artists
"""
