"""Analyses and loads over small tables built here, with answers worked out by hand."""

import datetime as dt

import pytest

from crateflow import jobs, schemas
from crateflow.library import library_from_frames, table_path
from crateflow.plans import feed_reports as R
from crateflow.sources.tables import copy_tables, create_tables

ROWS = {
    "artists": [("a1", "Ada", "rock"), ("a2", "Bo", ""), (None, "Nobody", None)],
    "albums": [("l1", "First", "2001-05-01", "a1"), ("l2", "Second", "1999", "a2"), ("l3", "Undated", None, "a1")],
    "tracks": [
        ("t1", "One", "l1", 90, 60_000, True),
        ("t2", None, "l2", 40, 120_000, False),
        ("t3", "Three", "l1", None, 180_000, None),
        ("t4", "Lost", "gone", 99, 240_000, True),
    ],
    "playlists": [("p1", "Mix", "me", 25), ("p2", "Mix", "you", 20), ("p3", "Empty", None, None)],
    "playlist_tracks": [("p1", "t1"), ("p1", "t2"), ("p2", "t1"), ("p2", None), ("p1", "t3")],
}


@pytest.fixture(scope="module")
def frames(spark):
    return {name: spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]) for name, rows in ROWS.items()}


@pytest.fixture(scope="module")
def lib(spark, frames):
    return library_from_frames(spark, **frames)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_copying_a_library_without_all_tables(spark, frames, work):
    frames["artists"].write.parquet(table_path(f"{work}/old", "artists"))
    copy_tables(spark, f"{work}/old", f"{work}/new")
    create_tables(spark, f"{work}/new")
    counts = {t: spark.read.parquet(table_path(f"{work}/new", t)).count() for t in schemas.TABLE_SCHEMAS}
    assert counts == {t: 3 if t == "artists" else 0 for t in counts}


def test_growth_months_are_utc_in_any_session(spark):
    at = dt.datetime(2024, 1, 31, 20, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        items = spark.createDataFrame([("t", "a", at)], "track_id string, artist_id string, fetched_at timestamp")
        assert tuples(R.feed_growth_by_month(items)) == [("2024-01", 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_skipped_items_count_once_for_a_playlist_listed_twice(spark, small):
    tables = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in ("playlist_listings", "track_pages", "artist_lookups")}
    at = dt.datetime(2024, 1, 1)
    entry = ("p", "Twice", ("me",), (2,))
    listings = spark.createDataFrame([(1, at, ([entry, entry],))], tables["playlist_listings"].schema)
    track = ("t", "Song", 5, 1000, False, ("l", "Album", "2001"), [("a", "Ada")])
    pages = spark.createDataFrame([(1, "p", 0, at, (None, [(track,), (None,)]))], tables["track_pages"].schema)
    row = R.batch_fetch_report(listings, pages, tables["artist_lookups"].limit(0)).first()
    assert (row.items_kept, row.items_skipped) == (2, 1)


def test_load_reports_all_tables(spark, small):
    assert {r.table_name for r in jobs.load_library(spark, small).collect()} == set(schemas.TABLE_SCHEMAS)


def test_exploration_report_counts_its_results(spark, small):
    counts = {r[0]: r[1] for r in jobs.exploration_report(spark, small).collect()}
    assert counts["top_tracks"] == 10 and all(n >= 0 for n in counts.values())


def test_repeated_keys_give_one_row(spark, odd):
    for job, keys in ((jobs.membership_wide_view, ["playlist_id", "track_id"]), (jobs.hidden_gems, ["track_id"]), (jobs.top_tracks_per_playlist, ["playlist_id", "track_id"])):
        rows = job(spark, odd)
        assert rows.count() == rows.select(*keys).distinct().count() > 0
