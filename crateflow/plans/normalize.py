"""Normalisation of landed feeds into rows of the five library tables.

The flattened items carry their arrival tuple ``(batch_id, playlist_pos,
page_no, item_pos)``: the order in which a serial loader would have met
them. First-write-wins loading picks the earliest arrival per key from
this tuple, so the result never depends on file or partition order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.operators.first_wins import first_per_key
from crateflow.sources import feeds
from crateflow.sources.feeds import KEPT_PAGE_KEYS_SQL, READ_ARTIST_LOOKUPS_SQL, READ_PLAYLIST_LISTINGS_SQL

ARRIVAL: tuple[str, ...] = ("batch_id", "playlist_pos", "page_no", "item_pos")

_TRACK_FIELDS = ("id", "name", "popularity", "duration_ms", "explicit", "album", "artists")


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL]


def usable_track(track: str | Column = "item.track") -> Column:
    """A track that is present and has at least one non-null field."""
    col = F.col(track) if isinstance(track, str) else track
    any_field = reduce(lambda a, b: a | b, [col.getField(f).isNotNull() for f in _TRACK_FIELDS])
    return col.isNotNull() & any_field


def _first_artist(track: Column) -> Column:
    return F.get(track["artists"], 0)


#: What a flat row can take from the track of its item.
TRACK_COLUMNS = {
    "track_id": lambda track: track["id"],
    "track_name": lambda track: track["name"],
    "popularity": lambda track: track["popularity"],
    "duration_ms": lambda track: track["duration_ms"],
    "explicit": lambda track: track["explicit"],
    "album_id": lambda track: track["album"]["id"],
    "album_name": lambda track: track["album"]["name"],
    "release_date": lambda track: track["album"]["release_date"],
    "artist_id": lambda track: _first_artist(track)["id"],
    "artist_name": lambda track: _first_artist(track)["name"],
    "artists": lambda track: track["artists"],
}


def _with_flat_items(pages: DataFrame, columns: list[str]) -> DataFrame:
    """``pages`` whose payload holds only the usable items, as flat structs of ``columns``.

    Done before pages are shuffled, so that the rest of a payload never is.
    """

    def flat(item: Column, place: Column) -> Column:
        fields = [TRACK_COLUMNS[c](item["track"]).alias(c) for c in columns]
        return F.when(usable_track(item["track"]), F.struct(place.cast("bigint").alias("item_pos"), *fields))

    items = F.filter(F.transform("payload.items", flat), lambda item: item.isNotNull())
    payload = F.when(F.col("payload").isNotNull(), F.struct(F.col("payload.next").alias("next"), items.alias("items")))
    return pages.withColumn("payload", payload)


def flatten_track_items(
    pages: DataFrame,
    listings: DataFrame,
    lookups: DataFrame | None,
    max_playlists: int = 30,
    keep_artists: bool = False,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """One flat row per usable playlist item.

    Track and album fields are copied verbatim; the first credited artist
    gives ``artist_id`` and ``artist_name``; ``genres`` comes from that
    artist's first lookup in the same run, or '' when there is none; without
    ``lookups`` that column is left out and the feed is not read. With
    ``keep_artists`` the full credited-artist list and fetch time are kept
    as well, for analyses of co-credits and feed growth. ``columns`` limits what
    is taken from the tracks (:data:`TRACK_COLUMNS`); the rest is not shuffled.
    """
    fields = [c for c in TRACK_COLUMNS if (c in columns if columns is not None else keep_artists or c != "artists")]
    extra = ["fetched_at"] if keep_artists else []
    kept_listing = feeds.playlist_listings(listings, max_playlists)
    page = ["batch_id", "playlist_id", "page_no", *extra]
    kept = feeds.kept_pages(_with_flat_items(pages, fields).select(*page, "payload"), kept_listing)
    placed = kept.join(kept_listing.select("batch_id", "playlist_id", "playlist_pos"), ["batch_id", "playlist_id"])
    if lookups is None:
        return placed.select(*page, "playlist_pos", F.inline("payload.items")).select(*ARRIVAL, "playlist_id", *fields, *extra)
    # Pages and their genres lie together by playlist. As a key, the page number would have whole pages shuffled again.
    same_page = F.expr("p.batch_id = g.batch_id AND p.playlist_id = g.playlist_id AND p.page_no - g.page_no = 0")
    matched = placed.alias("p").join(page_genres(pages, lookups).alias("g"), same_page, "left").select("p.*", "artist_genres")
    flat = matched.select(*page, "playlist_pos", "artist_genres", F.inline("payload.items"))
    last = [c for c in ("artists", *extra) if c in flat.columns]
    genres = F.coalesce(F.col("artist_genres")[F.col("artist_id")], F.lit("")).alias("genres")
    return flat.select(*ARRIVAL, "playlist_id", *[c for c in fields if c not in last], genres, *last)


def page_genres(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each page, the ``artist_genres`` that its run found for the first artists of its items, by artist ID.

    Artists without genres are left out. Rows lie together by run and playlist.
    """
    artists = F.array_distinct(F.transform("payload.items.track.artists", lambda credited: F.get(credited, 0)["id"]))
    credited = pages.select("batch_id", "playlist_id", "page_no", F.explode(artists).alias("artist_id"))
    genres = feeds.artist_lookups(lookups).filter("genres != ''").select("batch_id", "artist_id", "genres")
    found = credited.join(genres, ["batch_id", "artist_id"]).repartition("batch_id", "playlist_id")
    pairs = F.collect_set(F.struct("artist_id", "genres"))  # redelivered pages repeat them
    return found.groupBy("batch_id", "playlist_id", "page_no").agg(F.map_from_entries(pairs).alias("artist_genres"))


def with_genres(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """``items`` with ``genres`` of the artist's first lookup in the same run, '' when there is none."""
    genres = feeds.artist_lookups(lookups).select("batch_id", "artist_id", F.col("genres").alias("_genres"))
    joined = items.join(genres, ["batch_id", "artist_id"], "left")
    return joined.select(*items.columns, F.coalesce(F.col("_genres"), F.lit("")).alias("genres"))


FLATTENED_COLUMNS = (
    "batch_id", "playlist_pos", "page_no", "item_pos", "playlist_id", "track_id", "track_name", "popularity",
    "duration_ms", "explicit", "album_id", "album_name", "release_date", "artist_id", "artist_name", "genres",
)


def track_artists(items: DataFrame) -> DataFrame:
    """Every credited artist of each track in credit order, from the track's earliest item.

    ``items`` must carry the credited artists (flattened with ``keep_artists``).
    Loading keeps only the first artist, and only on the album.
    """
    firsts = first_per_key(items.filter(F.col("track_id").isNotNull()), ["track_id"], arrival_order())
    credits = firsts.select("track_id", F.posexplode("artists").alias("position", "artist"))
    return credits.filter(F.col("artist").isNotNull()).select(
        "track_id",
        F.col("position").cast("bigint").alias("position"),
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
    )


# ------------------------------------------------ rows offered to each table


def playlist_rows(kept_listing: DataFrame) -> DataFrame:
    """Listed playlists as playlist rows, ordered by (batch_id, playlist_pos)."""
    return kept_listing.select("batch_id", "playlist_pos", "playlist_id", "name", "owner", "num_tracks")


def track_rows(items: DataFrame) -> DataFrame:
    return items.select(
        *ARRIVAL, "track_id", F.col("track_name").alias("name"), "album_id", "popularity", "duration_ms", "explicit"
    )


def album_rows(items: DataFrame) -> DataFrame:
    return items.select(*ARRIVAL, "album_id", F.col("album_name").alias("name"), "release_date", "artist_id")


def artist_rows(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each artist's earliest item, and all without an artist ID. Only these are matched with their genres."""
    rows = items.select(*ARRIVAL, "artist_id", F.col("artist_name").alias("name"))
    firsts = first_per_key(rows.filter(F.col("artist_id").isNotNull()), ["artist_id"], arrival_order())
    nameless = rows.filter(F.col("artist_id").isNull()).withColumn("genres", F.lit(""))
    return with_genres(firsts, lookups).unionByName(nameless)


def bridge_rows(items: DataFrame) -> DataFrame:
    return items.select(*ARRIVAL, "playlist_id", "track_id")


#: What the rows of each table take from the tracks of the items.
TABLE_TRACK_COLUMNS = {
    "tracks": ("track_id", "track_name", "album_id", "popularity", "duration_ms", "explicit"),
    "albums": ("album_id", "album_name", "release_date", "artist_id"),
    "artists": ("artist_id", "artist_name"),
    "playlist_tracks": ("track_id",),
}


def columns_for(tables: list[str]) -> tuple[str, ...]:
    """The track columns that items need for the rows of ``tables``."""
    return tuple(c for c in TRACK_COLUMNS if any(c in TABLE_TRACK_COLUMNS[t] for t in tables))


def offered_rows(
    table: str, kept_listing: DataFrame | None, items: DataFrame | None, lookups: DataFrame | None
) -> tuple[DataFrame, list[Column]]:
    """Rows a load offers to ``table`` and the order in which they arrive; only artists need ``lookups``."""
    if table == "playlists":
        return playlist_rows(kept_listing), [F.col("batch_id").asc(), F.col("playlist_pos").asc()]
    if table == "artists":
        return artist_rows(items, lookups), arrival_order()
    builders = {"tracks": track_rows, "albums": album_rows, "playlist_tracks": bridge_rows}
    return builders[table](items), arrival_order()


def table_columns(table: str) -> list[str]:
    return list(schemas.TABLE_SCHEMAS[table].names)


# ------------------------------------------------ reference statements (DuckDB)

FLATTEN_TRACK_ITEMS_SQL = f"""
WITH kp AS ({KEPT_PAGE_KEYS_SQL}),
pg AS (SELECT DISTINCT ON (batch_id, playlist_id, page_no) batch_id, playlist_id, page_no, payload FROM track_pages),
it AS (
  SELECT pg.batch_id, pg.playlist_id, pg.page_no, unnest(pg.payload.items) AS item,
         generate_subscripts(pg.payload.items, 1) - 1 AS item_pos
  FROM pg JOIN kp ON pg.batch_id = kp.batch_id AND pg.playlist_id = kp.playlist_id AND pg.page_no = kp.page_no
),
kl AS ({READ_PLAYLIST_LISTINGS_SQL}),
lk AS ({READ_ARTIST_LOOKUPS_SQL})
SELECT it.batch_id, kl.playlist_pos, it.page_no, it.item_pos::BIGINT AS item_pos, it.playlist_id,
       item.track.id AS track_id, item.track.name AS track_name, item.track.popularity AS popularity,
       item.track.duration_ms AS duration_ms, item.track.explicit AS explicit, item.track.album.id AS album_id,
       item.track.album.name AS album_name, item.track.album.release_date AS release_date,
       item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
       coalesce(lk.genres, '') AS genres
FROM it
JOIN kl ON it.batch_id = kl.batch_id AND it.playlist_id = kl.playlist_id
LEFT JOIN lk ON lk.batch_id = it.batch_id AND lk.artist_id = item.track.artists[1].id
WHERE item.track IS NOT NULL AND (item.track.id IS NOT NULL OR item.track.name IS NOT NULL
  OR item.track.popularity IS NOT NULL OR item.track.duration_ms IS NOT NULL OR item.track.explicit IS NOT NULL
  OR item.track.album IS NOT NULL OR item.track.artists IS NOT NULL)
"""


def _build_sql(table: str, cols: str, src: str, key_cond: str, key: str, order: str) -> str:
    return f"""
WITH src AS ({src})
SELECT {cols} FROM {table}
UNION ALL
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM src WHERE {key_cond}
) f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {table} s WHERE {" AND ".join(f"s.{k} = f.{k}" for k in key.split(", "))})
UNION ALL
SELECT {cols} FROM src WHERE NOT ({key_cond})
"""


_ITEMS_ORDER = "batch_id, playlist_pos, page_no, item_pos"

BUILD_PLAYLISTS_SQL = _build_sql(
    "playlists", "playlist_id, name, owner, num_tracks", READ_PLAYLIST_LISTINGS_SQL,
    "playlist_id IS NOT NULL", "playlist_id", "batch_id, playlist_pos",
)
BUILD_TRACKS_SQL = _build_sql(
    "tracks", "track_id, name, album_id, popularity, duration_ms, explicit",
    f"SELECT *, track_name AS name FROM ({FLATTEN_TRACK_ITEMS_SQL}) i",
    "track_id IS NOT NULL", "track_id", _ITEMS_ORDER,
)
BUILD_ALBUMS_SQL = _build_sql(
    "albums", "album_id, name, release_date, artist_id",
    f"SELECT *, album_name AS name FROM ({FLATTEN_TRACK_ITEMS_SQL}) i",
    "album_id IS NOT NULL", "album_id", _ITEMS_ORDER,
)
BUILD_ARTISTS_SQL = _build_sql(
    "artists", "artist_id, name, genres",
    f"SELECT *, artist_name AS name FROM ({FLATTEN_TRACK_ITEMS_SQL}) i",
    "artist_id IS NOT NULL", "artist_id", _ITEMS_ORDER,
)
BUILD_PLAYLIST_TRACKS_SQL = _build_sql(
    "playlist_tracks", "playlist_id, track_id", FLATTEN_TRACK_ITEMS_SQL,
    "playlist_id IS NOT NULL AND track_id IS NOT NULL", "playlist_id, track_id", _ITEMS_ORDER,
)

TRACK_ARTISTS_SQL = f"""
WITH firsts AS (
  SELECT * FROM ({FLATTEN_TRACK_ITEMS_SQL}) i WHERE track_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY {_ITEMS_ORDER}) = 1
),
pages AS (SELECT DISTINCT ON (batch_id, playlist_id, page_no) batch_id, playlist_id, page_no, payload FROM track_pages),
lists AS (
  SELECT f.track_id, p.payload.items[f.item_pos + 1].track.artists AS artists
  FROM firsts f JOIN pages p USING (batch_id, playlist_id, page_no)
),
credits AS (SELECT track_id, unnest(artists) AS artist, generate_subscripts(artists, 1) - 1 AS position FROM lists)
SELECT track_id, position::BIGINT AS position, artist.id AS artist_id, artist.name AS artist_name
FROM credits WHERE artist IS NOT NULL
"""
