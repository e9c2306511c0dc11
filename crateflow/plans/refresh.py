"""Refresh of a loaded library: latest values replace stale ones, and removed memberships go.

Loading keeps the first value it ever saw of a key. A refresh brings every
keyed row up to the last arrival in the feeds. Each table is one keyed merge:
the feeds shrink to one row per key before they meet the stored rows, and the
merged table is published as a new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import latest_version, read_folder
from crateflow.plans import normalize
from crateflow.plans.load import landed_items
from crateflow.sources import feeds
from crateflow.sources.tables import publish_version

REPORT = "table_name string, rows_updated long, rows_removed long, row_count long"


def last_values(rows: DataFrame, key: str, order_by: tuple[str, ...], **values: str) -> DataFrame:
    """``key, fresh``: per non-null key the ``values`` of its last row.

    Combined before the shuffle, so a hot key sends one row per task.
    """
    fresh = F.struct(*(F.col(source).alias(column) for column, source in values.items()))
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(fresh, F.struct(*order_by)).alias("fresh"))


def latest_rows(table: str, listed: DataFrame, items: DataFrame, lookups: DataFrame) -> DataFrame:
    """What the feeds last said about each key of ``table``."""
    arrival = normalize.ARRIVAL
    if table == "playlists":
        return last_values(listed, "playlist_id", ("batch_id", "playlist_pos"), name="name", owner="owner", num_tracks="num_tracks")
    if table == "albums":
        return last_values(items, "album_id", arrival, name="album_name", release_date="release_date")
    if table == "tracks":
        same = {c: c for c in ("album_id", "popularity", "duration_ms", "explicit")}
        return last_values(items, "track_id", arrival, name="track_name", **same)
    names = last_values(items, "artist_id", arrival, name="artist_name")
    found = lookups.filter(F.size("payload.genres") > 0).withColumn("genres", F.array_join("payload.genres", ","))
    genres = last_values(found, "artist_id", ("batch_id", "seq"), genres="genres").withColumnRenamed("fresh", "found")
    both = F.struct("fresh.name", "found.genres").alias("fresh")
    return names.join(genres, "artist_id", "left").select("artist_id", both)


def merge_latest(before: DataFrame, latest: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``before`` with the values of ``latest`` where that has the key, and ``changed``.

    Nulls replace values too, except in the columns ``keep``.
    """
    known = F.col("fresh").isNotNull()
    new = {c: F.col("fresh")[c] for c in latest.schema["fresh"].dataType.names}
    new = {c: F.when(known, F.coalesce(v, F.col(c)) if c in keep else v).otherwise(F.col(c)) for c, v in new.items()}
    changed = reduce(Column.__or__, [~v.eqNullSafe(F.col(c)) for c, v in new.items()])
    columns = [new.get(c, F.col(c)).alias(c) for c in before.columns]
    return before.join(latest, key, "left").select(*columns, changed.alias("changed"), F.lit(False).alias("removed"))


def current_memberships(before: DataFrame, complete: DataFrame, items: DataFrame) -> DataFrame:
    """``before`` with ``removed``: rows that the last fetch in ``complete`` of their playlist no longer holds."""
    last = complete.groupBy("playlist_id").agg(F.max("batch_id").alias("batch_id"))
    tracks = items.filter("track_id is not null").join(last, ["playlist_id", "batch_id"], "left_semi").select("playlist_id", "track_id")
    fetched = last.select("playlist_id", F.lit(True).alias("fetched"))
    rows = before.join(tracks.distinct().withColumn("held", F.lit(True)), ["playlist_id", "track_id"], "left").join(fetched, "playlist_id", "left")
    gone = F.col("fetched").isNotNull() & F.col("held").isNull() & F.col("track_id").isNotNull()
    return rows.select(*before.columns, F.lit(False).alias("changed"), gone.alias("removed"))


def refresh_library(
    spark: SparkSession, landing: str, root: str, max_playlists: int = 30, items: DataFrame | None = None
) -> DataFrame:
    """Bring the library at ``root`` up to the last values in the feeds under ``landing``.

    The feeds must have been loaded before. Playlists take name, owner and size
    from their last listing; tracks, albums and first-credited artists take
    their values from their last item, nulls included. Albums keep their artist.
    Genres come from an artist's last lookup that found any. A playlist that
    was fetched completely keeps only the tracks of its last complete fetch.
    Rows with a null key stay as they are; rows that share a key all change.
    ``items`` are the :func:`crateflow.plans.load.landed_items` if the caller has them already.

    Returns ``table_name, rows_updated, rows_removed, row_count``. Refreshing
    again changes nothing.
    """
    listings, pages, lookups = (feeds.open_feed(spark, landing, f) for f in feeds.LOADED_FEEDS)
    listed = feeds.playlist_listings(listings, max_playlists)
    items = landed_items(spark, landing, max_playlists) if items is None else items
    report = []
    for table in schemas.WRITE_ORDER:
        number, folder = latest_version(spark, root, table)
        before = read_folder(spark, folder, table)
        if table == "playlist_tracks":
            rows = current_memberships(before, feeds.complete_fetches(feeds.page_ends(pages, listed)), items)
        else:
            latest = latest_rows(table, listed, items, lookups)
            rows = merge_latest(before, latest, schemas.PRIMARY_KEYS[table][0], keep=("genres",))
        # Counted by the tasks that write, so that no table is worked out twice.
        seen = Observation(f"refresh {table}")
        counts = (F.count_if("changed").alias("updated"), F.count_if("removed").alias("removed"), F.count_if(~F.col("removed")).alias("stay"))
        publish_version(spark, root, table, rows.observe(seen, *counts).filter("not removed"), after=number)
        report.append((table, seen.get["updated"], seen.get["removed"], seen.get["stay"]))
    return spark.createDataFrame(report, REPORT)


# ------------------------------------------------ reference statement (DuckDB)


def _refresh_sql() -> str:
    from crateflow.plans import normalize as N
    from crateflow.sources.feeds import COMPLETE_FETCHES_SQL, READ_PLAYLIST_LISTINGS_SQL

    order = "batch_id DESC, playlist_pos DESC, page_no DESC, item_pos DESC"

    def updated(table: str, key: str, latest: str, pairs: dict[str, str]) -> str:
        differ = " OR ".join(f"s.{c} IS DISTINCT FROM {v}" for c, v in pairs.items())
        return f"(SELECT count(*) FROM b_{table} s JOIN ({latest}) l ON s.{key} = l.{key} WHERE {differ})"

    def last_item(key: str) -> str:
        return f"SELECT DISTINCT ON ({key}) * FROM i WHERE {key} IS NOT NULL ORDER BY {key}, {order}"

    artists = f"""SELECT a.*, g.found FROM ({last_item("artist_id")}) a LEFT JOIN (
        SELECT DISTINCT ON (artist_id) artist_id, array_to_string(payload.genres, ',') AS found FROM artist_lookups
        WHERE len(payload.genres) > 0 ORDER BY artist_id, batch_id DESC, seq DESC) g ON a.artist_id = g.artist_id"""
    playlists = f"""SELECT DISTINCT ON (playlist_id) * FROM ({READ_PLAYLIST_LISTINGS_SQL}) x
        WHERE playlist_id IS NOT NULL ORDER BY playlist_id, batch_id DESC, playlist_pos DESC"""
    changed = {
        "artists": updated("artists", "artist_id", artists, {"name": "l.artist_name", "genres": "coalesce(l.found, s.genres)"}),
        "albums": updated("albums", "album_id", last_item("album_id"), {"name": "l.album_name", "release_date": "l.release_date"}),
        "tracks": updated(
            "tracks", "track_id", last_item("track_id"),
            {"name": "l.track_name", **{c: f"l.{c}" for c in ("album_id", "popularity", "duration_ms", "explicit")}},
        ),
        "playlists": updated("playlists", "playlist_id", playlists, {c: f"l.{c}" for c in ("name", "owner", "num_tracks")}),
        "playlist_tracks": "0",
    }
    gone = f"""(SELECT count(*) FROM b_playlist_tracks s
        JOIN (SELECT playlist_id, max(batch_id) AS batch_id FROM ({COMPLETE_FETCHES_SQL}) c GROUP BY playlist_id) c ON c.playlist_id = s.playlist_id
        WHERE s.track_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM i WHERE i.playlist_id = s.playlist_id AND i.batch_id = c.batch_id AND i.track_id = s.track_id))"""
    builds = {
        "artists": N.BUILD_ARTISTS_SQL, "albums": N.BUILD_ALBUMS_SQL, "tracks": N.BUILD_TRACKS_SQL,
        "playlists": N.BUILD_PLAYLISTS_SQL, "playlist_tracks": N.BUILD_PLAYLIST_TRACKS_SQL,
    }
    loaded = ", ".join(f"b_{t} AS ({sql})" for t, sql in builds.items())
    rows = [
        f"SELECT '{t}' AS table_name, {changed[t]}::BIGINT AS rows_updated, {removed}::BIGINT AS rows_removed, "
        f"(SELECT count(*) FROM b_{t})::BIGINT - {removed} AS row_count"
        for t in builds
        for removed in [gone if t == "playlist_tracks" else "0"]
    ]
    return f"WITH i AS MATERIALIZED ({N.FLATTEN_TRACK_ITEMS_SQL}), {loaded} " + " UNION ALL ".join(rows)


REFRESH_LIBRARY_SQL = _refresh_sql()
