"""Declared schemas of the five library tables and the four landed feeds.

Schemas are declared, never inferred: a feed whose files do not fit its
schema fails the read instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- library

ARTISTS = _struct(("artist_id", StringType()), ("name", StringType()), ("genres", StringType()))

ALBUMS = _struct(
    ("album_id", StringType()),
    ("name", StringType()),
    ("release_date", StringType()),
    ("artist_id", StringType()),
)

TRACKS = _struct(
    ("track_id", StringType()),
    ("name", StringType()),
    ("album_id", StringType()),
    ("popularity", LongType()),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
)

PLAYLISTS = _struct(
    ("playlist_id", StringType()),
    ("name", StringType()),
    ("owner", StringType()),
    ("num_tracks", LongType()),
)

PLAYLIST_TRACKS = _struct(("playlist_id", StringType()), ("track_id", StringType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "artists": ARTISTS,
    "albums": ALBUMS,
    "tracks": TRACKS,
    "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS,
}

# Primary keys of the library tables (one writer guarantees uniqueness).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "artists": ("artist_id",),
    "albums": ("album_id",),
    "tracks": ("track_id",),
    "playlists": ("playlist_id",),
    "playlist_tracks": ("playlist_id", "track_id"),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("albums", "artist_id", "artists", "artist_id"),
    ("tracks", "album_id", "albums", "album_id"),
    ("playlist_tracks", "playlist_id", "playlists", "playlist_id"),
    ("playlist_tracks", "track_id", "tracks", "track_id"),
)

# Columns documented as NOT NULL but not enforced by the storage layer.
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("artists", "name"),
    ("albums", "name"),
    ("albums", "release_date"),
    ("tracks", "popularity"),
    ("tracks", "duration_ms"),
    ("tracks", "explicit"),
    ("playlists", "name"),
    ("playlists", "owner"),
    ("playlists", "num_tracks"),
)

# Parents are written before children so a reader never sees a dangling
# reference that a finished load would have filled.
WRITE_ORDER: tuple[str, ...] = ("artists", "albums", "tracks", "playlists", "playlist_tracks")

# ------------------------------------------------------------------ feeds

LISTING_ITEM = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("owner", _struct(("display_name", StringType()))),
    ("tracks", _struct(("total", LongType()))),
)

PLAYLIST_LISTINGS = _struct(
    ("batch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", _struct(("items", ArrayType(LISTING_ITEM, True)))),
)

TRACK = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("popularity", LongType()),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
    ("album", _struct(("id", StringType()), ("name", StringType()), ("release_date", StringType()))),
    ("artists", ArrayType(_struct(("id", StringType()), ("name", StringType())), True)),
)

TRACK_PAGES = _struct(
    ("batch_id", LongType()),
    ("playlist_id", StringType()),
    ("page_no", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", _struct(("next", StringType()), ("items", ArrayType(_struct(("track", TRACK)), True)))),
)

ARTIST_LOOKUPS = _struct(
    ("batch_id", LongType()),
    ("artist_id", StringType()),
    ("seq", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", _struct(("genres", ArrayType(StringType(), True)))),
)

PAGE_ADDITIONS = _struct(
    ("batch_id", LongType()),
    ("playlist_id", StringType()),
    ("page_no", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", _struct(("items", ArrayType(_struct(("added_at", TimestampType())), True)))),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "playlist_listings": PLAYLIST_LISTINGS,
    "track_pages": TRACK_PAGES,
    "artist_lookups": ARTIST_LOOKUPS,
    "page_additions": PAGE_ADDITIONS,
}

# Columns identifying one API response in each feed.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "playlist_listings": ("batch_id",),
    "track_pages": ("batch_id", "playlist_id", "page_no"),
    "artist_lookups": ("batch_id", "artist_id", "seq"),
    "page_additions": ("batch_id", "playlist_id", "page_no"),
}
