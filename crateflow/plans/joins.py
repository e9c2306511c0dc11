"""Join paths through the library shared by the analyses.

Four tables have a ``name`` column; each is renamed before joining. A track
reaches an artist only through its album. The dimension chain (tracks,
albums, artists) is joined before the large membership bridge so the bridge
is joined once against an already narrowed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.library import Library


def playlists_named(lib: Library) -> DataFrame:
    return lib.playlists.withColumnRenamed("name", "playlist_name")


def tracks_named(lib: Library) -> DataFrame:
    return lib.tracks.withColumnRenamed("name", "track_name")


def albums_named(lib: Library) -> DataFrame:
    return lib.albums.withColumnRenamed("name", "album_name")


def artists_named(lib: Library) -> DataFrame:
    return lib.artists.withColumnRenamed("name", "artist_name")


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The smallest row of each ``key``, compared column by column with nulls first, as enforced libraries keep it."""
    return rows.groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("_row")).select("_row.*")


def track_artists(lib: Library, track_cols: list[str], artist_cols: list[str]) -> DataFrame:
    """Tracks inner-joined to their album and the album's artist.

    Null or dangling album and artist keys drop out, as in an inner join.
    """
    tracks = tracks_named(lib).select("album_id", *track_cols)
    albums = lib.albums.select("album_id", "artist_id")
    artists = artists_named(lib).select("artist_id", *[c for c in artist_cols if c != "artist_id"])
    return tracks.join(albums, "album_id").join(artists, "artist_id")


def memberships(lib: Library, track_cols: list[str]) -> DataFrame:
    """Bridge rows inner-joined to stored playlists and stored tracks."""
    bridge = lib.playlist_tracks.select("playlist_id", "track_id")
    tracks = tracks_named(lib).select("track_id", *track_cols)
    playlists = playlists_named(lib).select("playlist_id", "playlist_name")
    return bridge.join(tracks, "track_id").join(playlists, "playlist_id")


def membership_artists(lib: Library, track_cols: list[str], artist_cols: list[str]) -> DataFrame:
    """Bridge rows joined through playlists, tracks, albums and artists."""
    dims = track_artists(lib, ["track_id", *track_cols], artist_cols)
    bridge = lib.playlist_tracks.select("playlist_id", "track_id")
    playlists = playlists_named(lib).select("playlist_id", "playlist_name")
    return bridge.join(dims, "track_id").join(playlists, "playlist_id")
