"""Refresh, enforcement of keys and membership history: repeatable, and right on small tables made here."""

from __future__ import annotations

from datetime import datetime

from crateflow import schemas
from crateflow.library import open_library
from crateflow.plans import history as H
from crateflow.plans.load import load_library
from crateflow.plans.refresh import refresh_library
from crateflow.plans.repair import enforce_constraints
from crateflow.sources.tables import copy_tables


def test_second_refresh_changes_nothing(spark, small, work):
    copy_tables(spark, small, work)
    load_library(spark, small, work)
    first = {r.table_name: r for r in refresh_library(spark, small, work).collect()}
    assert sum(r.rows_updated for r in first.values()) > 0
    second = {r.table_name: r for r in refresh_library(spark, small, work).collect()}
    assert all((r.rows_updated, r.rows_removed, r.row_count) == (0, 0, first[t].row_count) for t, r in second.items())
    assert {t: open_library(spark, work).table(t).count() for t in second} == {t: r.row_count for t, r in second.items()}


def test_kept_rows_are_all_kept_again(spark, odd, work):
    library = open_library(spark, odd)
    outcomes = enforce_constraints(library, f"{work}/clean").collect()
    for table in schemas.TABLE_SCHEMAS:
        assert sum(r.row_count for r in outcomes if r.table_name == table) == library.table(table).count()
    kept = {r.table_name: r.row_count for r in outcomes if r.outcome == "kept"}
    again = enforce_constraints(open_library(spark, f"{work}/clean"), f"{work}/again").collect()
    assert {(r.table_name, r.outcome): r.row_count for r in again} == {(t, "kept"): n for t, n in kept.items()}
    aside = spark.read.parquet(f"{work}/clean/set_aside/tracks.parquet").groupBy("outcome").sum("row_count").collect()
    assert {tuple(r) for r in aside} == {(r.outcome, r.row_count) for r in outcomes if r.table_name == "tracks" and r.outcome != "kept"}


def day(n: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, n, hour)


def feeds_of_one_playlist(spark):
    """Three complete fetches of playlist p and one that broke off."""

    def page(batch, no, tracks, more=False):
        items = [(None if t is None else (t, t, popularity, 1, False, None, [("a", "A")]),) for t, popularity in tracks]
        return batch, "p", no, day(batch, 12), ("more" if more else None, items)

    listings = [(b, day(b, 10), ([("p", "P", ("o",), (2,))],)) for b in (1, 5, 9, 12)]
    pages = [
        page(1, 0, [("x", 10), (None, 0)], more=True),
        page(1, 1, [("y", 20), ("x", 10)]),
        page(5, 0, [("y", 25)]),
        page(9, 0, [("x", 40), ("y", 30)], more=True),  # the next page never landed
        page(12, 0, [("z", 50), ("y", 35)]),
    ]
    added = [(1, "p", 0, day(1), ([(day(1, 6),), (None,)],)), (1, "p", 1, day(1), ([(day(1, 2),)],)), (12, "p", 0, day(12), ([(day(10),), (None,)],))]
    frames = (("playlist_listings", listings), ("track_pages", pages + pages[:1]), ("page_additions", added + added[:1]))
    return [spark.createDataFrame(rows, schemas.FEED_SCHEMAS[name]) for name, rows in frames]


def test_membership_history_by_hand(spark):
    listings, pages, additions = feeds_of_one_playlist(spark)
    history = H.membership_history(listings, pages, additions)
    assert sorted(map(tuple, history.collect())) == [
        ("p", "x", day(1, 6), 1, 1, 5, 4 + 4 / 24),
        ("p", "y", day(1, 2), 1, 12, None, 11 + 8 / 24),
        ("p", "z", day(10), 12, 12, None, 2 + 10 / 24),
    ]


def test_popularity_when_added_by_hand(spark):
    from crateflow.plans.normalize import flatten_track_items

    listings, pages, _ = feeds_of_one_playlist(spark)
    items = flatten_track_items(pages, listings, None, keep_artists=True)
    rows = [("q", "x", day(9, 12)), ("q", "y", day(1, 11)), ("r", "y", day(9, 11)), ("r", "x", datetime(2024, 3, 5)), ("r", "new", day(3)), ("s", "y", None)]
    asked = spark.createDataFrame(rows, "playlist_id string, track_id string, added_at timestamp")
    assert {tuple(r) for r in H.popularity_when_added(asked, items).collect()} == {
        ("q", "x", day(9, 12), 40, day(9, 12), 40),
        ("q", "y", day(1, 11), None, None, 35),
        ("r", "y", day(9, 11), 25, day(5, 12), 35),
        ("r", "x", datetime(2024, 3, 5), 40, day(9, 12), 40),
        ("r", "new", day(3), None, None, None),
    }
