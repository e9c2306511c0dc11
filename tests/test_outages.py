"""Outages on failures made here, in any order of landing and across midnight."""

from __future__ import annotations

from datetime import datetime, timedelta

from crateflow import schemas
from crateflow.streaming.outages import stream_fetch_outages


def at(minutes: float) -> datetime:
    return datetime(2024, 5, 1, 23, 30) + timedelta(minutes=minutes)


def land(spark, folder, feed, rows):
    spark.createDataFrame(rows, schemas.FEED_SCHEMAS[feed]).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}.parquet")


def test_late_failures_join_outages_after_a_restart(spark, work):
    landing = f"{work}/landing"
    fine = ([],)
    land(spark, landing, "playlist_listings", [(1, at(0), None), (1, at(0), None), (2, at(500), fine)])
    land(spark, landing, "track_pages", [(1, "p", 0, at(9.9), None), (1, "p", 1, at(12), (None, [])), (1, "q", 0, at(35), None)])
    land(spark, landing, "artist_lookups", [(1, None, 0, at(25), None), (3, "a", 1, at(45), None)])
    land(spark, landing, "page_additions", [(2, "p", 0, at(54.5), None)])
    first = sorted(map(tuple, stream_fetch_outages(spark, landing, f"{work}/state", 1).collect()))
    # Ten minutes apart is not one outage.
    assert first == [(at(0), at(9.9), 1, 1, 0, 0, 1), (at(35), at(35), 0, 1, 0, 0, 1), (at(45), at(54.5), 0, 0, 1, 1, 2)]
    land(spark, landing, "track_pages", [(1, "q", 0, at(35), None), (1, "r", 0, at(19), None), (1, "r", 1, at(28), None), (4, "r", 0, at(40), None)])
    second = stream_fetch_outages(spark, landing, f"{work}/state", 1).collect()
    assert [tuple(r) for r in second] == [(at(0), at(54.5), 1, 5, 1, 1, 4)]
