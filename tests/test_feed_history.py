"""History jobs over landed feeds, on small rows built here with known answers."""

from __future__ import annotations

import datetime as dt

from crateflow import schemas
from crateflow.plans import feed_reports as R
from crateflow.plans import normalize as N

T0 = dt.datetime(2025, 1, 1)


def _lookups(spark, rows):
    """Lookup rows (batch_id, artist_id, seq, genres or None for a failed lookup)."""
    data = [
        (b, a, s, T0 + dt.timedelta(hours=b), None if g is None else {"genres": g}) for b, a, s, g in rows
    ]
    return spark.createDataFrame(data, schemas.ARTIST_LOOKUPS)


def test_genre_drift_reports_changes_between_successful_first_lookups(spark):
    # Made-up artists and genres for the test.
    lookups = _lookups(
        spark,
        [
            (1, "artistA", 0, ["indie rock", "dream pop"]),
            (2, "artistA", 0, None),
            (3, "artistA", 0, ["dream pop", "shoegaze"]),
            (3, "artistA", 1, ["ignored: not the first lookup of run 3"]),
            (4, "artistA", 0, ["shoegaze", "dream pop"]),
            (4, "artistA", 0, ["shoegaze", "dream pop"]),
            (5, "artistA", 0, ["shoegaze", "dream pop"]),
            (1, "artistB", 0, []),
            (2, "artistB", 0, ["ambient", None]),
            (3, "artistB", 0, ["ambient"]),
            (1, None, 0, ["no artist id"]),
            (1, "artistC", 0, ["solo"]),
        ],
    )
    got = sorted(tuple(r) for r in R.artist_genre_drift(lookups).collect())
    assert got == [
        ("artistA", 3, 1, "indie rock,dream pop", "dream pop,shoegaze", ["shoegaze"], ["indie rock"]),
        ("artistA", 4, 3, "dream pop,shoegaze", "shoegaze,dream pop", [], []),
        ("artistB", 2, 1, "", "ambient", ["ambient"], []),
    ]


def _listings(spark, rows):
    """Listing rows (batch_id, [(playlist_id, name)] or None for a failed listing)."""
    data = []
    for b, items in rows:
        payload = None
        if items is not None:
            payload = {
                "items": [
                    {"id": p, "name": n, "owner": {"display_name": "someone"}, "tracks": {"total": 1}} for p, n in items
                ]
            }
        data.append((b, T0 + dt.timedelta(hours=b), payload))
    return spark.createDataFrame(data, schemas.PLAYLIST_LISTINGS)


def test_rename_history_compares_consecutive_kept_listings(spark):
    # Made-up playlist IDs and names for the test.
    listings = _listings(
        spark,
        [
            (1, [("p1", "Road Trip"), ("p2", None)]),
            (2, None),
            (3, [("p1", "road trip "), ("p2", None), ("p1", "second position, ignored")]),
            (4, [("p1", "road trip "), ("p2", "Chill")]),
            (5, [("p2", "Chill")]),
            (5, [("p2", "Chill")]),
        ],
    )
    got = sorted(tuple(r) for r in R.playlist_rename_history(listings).collect())
    assert got == [("p1", 3, 1, "Road Trip", "road trip "), ("p2", 4, 3, None, "Chill")]


def test_rename_history_only_sees_the_first_listed_playlists(spark):
    many = [(f"q{i:02d}", "same") for i in range(31)]
    renamed = [(f"q{i:02d}", "same" if i < 30 else "renamed") for i in range(31)]
    listings = _listings(spark, [(1, many), (2, renamed)])
    assert R.playlist_rename_history(listings, max_playlists=30).count() == 0
    assert R.playlist_rename_history(listings, max_playlists=31).count() == 1


def _page(spark, rows):
    """Page rows (batch_id, playlist_id, page_no, next link, items or None for a failed page)."""
    data = [(b, p, n, T0, None if items is None else {"next": link, "items": items}) for b, p, n, link, items in rows]
    return spark.createDataFrame(data, schemas.TRACK_PAGES)


def test_refetch_worklist_names_the_first_page_missing_from_the_latest_fetch(spark):
    # Made-up feeds: "cut" was complete in run 1 only, "none" never landed.
    listings = _listings(spark, [(1, [("cut", "a"), ("whole", "b")]), (2, [("cut", "a"), ("none", "c")])])
    pages = _page(
        spark,
        [(1, "cut", 0, None, []), (1, "whole", 0, None, []), (2, "cut", 0, "more", []), (2, "cut", 1, None, None)],
    )
    lookups = _lookups(spark, [(1, "lost", 0, None), (2, "lost", 0, None), (1, "empty", 0, []), (2, "empty", 0, None)])
    got = sorted(tuple(r) for r in R.refetch_worklist(listings, pages, lookups).collect())
    assert got == [("genres", "lost", 2, None), ("tracks", "cut", 2, 1), ("tracks", "none", 2, 0)]


def test_track_artists_come_whole_from_the_earliest_item(spark):
    def item(*artists):
        credits = [a and {"id": a, "name": a.upper()} for a in artists]
        return {"track": {"id": "t", "name": "song", "artists": credits}}

    # Made-up credits: the second run lists another artist, which changes nothing.
    listings = _listings(spark, [(1, [("p", "a")]), (2, [("p", "a")])])
    pages = _page(spark, [(2, "p", 0, None, [item("z")]), (1, "p", 0, None, [item("x", None, "y", "x"), item("w")])])
    items = N.flatten_track_items(pages, listings, None, keep_artists=True)
    got = sorted(tuple(r) for r in N.track_artists(items).collect())
    assert got == [("t", 0, "x", "X"), ("t", 2, "y", "Y"), ("t", 3, "x", "X")]
