"""Helpers shared by the tests: DuckDB views of a table folder and row comparison."""

from __future__ import annotations

import math
import pathlib

import duckdb

FEEDS = ("playlist_listings", "track_pages", "artist_lookups", "page_additions")
TABLES = ("playlists", "playlist_tracks", "tracks", "albums", "artists")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS + TABLES:
        path = pathlib.Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """``df`` holds the same columns and the same multiset of rows as ``sql``."""
    rel = con.sql(sql)
    assert df.columns == [d[0] for d in rel.description]
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
