"""Streaming jobs end where the batch statements end, in any split into micro-batches.

The track pages are split into several files landed one micro-batch each,
in an order that mixes runs, so early runs' pages arrive after later ones
and redelivered copies fall into different micro-batches. A stop part way
is rehearsed by draining with only some files landed, then landing the
rest and draining again with the same work folder.
"""

from __future__ import annotations

import pathlib

from support import assert_same_rows, duck
from pyspark.sql import functions as F

from crateflow.library import open_library
from crateflow.plans import normalize as N
from crateflow.plans.load import LOAD_LIBRARY_SQL
from crateflow.sources.feeds import open_feed
from crateflow.sources.tables import copy_tables, update_where
from crateflow.streaming import feed_stats as FS
from crateflow.streaming import load as SL

PARTS = 4


def _land_in_parts(spark, src: str, feed: str, dest: pathlib.Path, parts: int = PARTS) -> list[pathlib.Path]:
    """Write ``feed`` as ``parts`` files whose rows are spread by a hash, not by run."""
    df = open_feed(spark, src, feed)
    staged = dest / f"_split_{feed}"
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).write.partitionBy("_part").parquet(
        str(staged)
    )
    out = []
    for k in range(parts):
        files = sorted((staged / f"_part={k}").glob("*.parquet"))
        for i, f in enumerate(files):
            target = dest / f"{feed}.parquet" / f"part-{k:03d}-{i:03d}.parquet"
            target.parent.mkdir(parents=True, exist_ok=True)
            out.append((f, target))
    return out


def _copy(pairs) -> None:
    for src, dst in pairs:
        dst.write_bytes(src.read_bytes())


def test_hourly_volume_over_many_micro_batches_and_a_restart(spark, small, tmp_path):
    landing = tmp_path / "landing"
    pairs = _land_in_parts(spark, small, "track_pages", landing)
    work = str(tmp_path / "work")
    pages_path = str(landing / "track_pages.parquet")
    _copy(pairs[:2])
    FS.hourly_fetch_volume(spark, pages_path, work, max_files_per_trigger=1)
    _copy(pairs[2:])
    result = FS.hourly_fetch_volume(spark, pages_path, work, max_files_per_trigger=1)
    assert_same_rows(result, duck(small), FS.HOURLY_FETCH_VOLUME_SQL)


def test_membership_counts_over_many_micro_batches_and_a_restart(spark, small, tmp_path):
    landing = tmp_path / "landing"
    pairs = _land_in_parts(spark, small, "track_pages", landing)
    listings = open_feed(spark, small, "playlist_listings")
    work = str(tmp_path / "work")
    pages_path = str(landing / "track_pages.parquet")
    _copy(pairs[:1])
    FS.membership_counts(spark, pages_path, listings, work, max_files_per_trigger=1)
    _copy(pairs[1:])
    result = FS.membership_counts(spark, pages_path, listings, work, max_files_per_trigger=1)
    assert_same_rows(result, duck(small), FS.MEMBERSHIP_COUNTS_SQL)


def test_membership_counts_ignore_a_replayed_micro_batch(spark, small, tmp_path):
    landing = tmp_path / "landing"
    pairs = _land_in_parts(spark, small, "track_pages", landing)
    _copy(pairs)
    listings = open_feed(spark, small, "playlist_listings")
    work = str(tmp_path / "work")
    pages_path = str(landing / "track_pages.parquet")
    first = FS.membership_counts(spark, pages_path, listings, work, max_files_per_trigger=2)
    before = sorted(first.collect())
    # Draining again with nothing new lands no micro-batch and changes nothing.
    again = FS.membership_counts(spark, pages_path, listings, work, max_files_per_trigger=2)
    assert sorted(again.collect()) == before


def test_membership_counts_take_pages_that_land_before_their_listing(spark, small, tmp_path):
    listings = open_feed(spark, small, "playlist_listings")
    pages_path, work = f"{small}/track_pages.parquet", str(tmp_path / "work")
    assert FS.membership_counts(spark, pages_path, listings.filter("false"), work).count() == 0
    result = FS.membership_counts(spark, pages_path, listings, work)
    assert_same_rows(result, duck(small), FS.MEMBERSHIP_COUNTS_SQL)


def test_stream_load_ends_where_the_batch_load_ends(spark, small, tmp_path):
    landing = tmp_path / "landing"
    for feed in ("playlist_listings", "artist_lookups", "track_pages"):
        _copy(_land_in_parts(spark, small, feed, landing, parts=3))
    work = str(tmp_path / "work")
    root = str(tmp_path / "library")
    copy_tables(spark, small, root)
    counts = SL.stream_load(spark, str(landing), root, work, max_files_per_trigger=1)
    assert_same_rows(counts, duck(small), LOAD_LIBRARY_SQL)
    # Opened anew, every table holds row for row what the batch load builds.
    lib = open_library(spark, root)
    builds = {
        "artists": N.BUILD_ARTISTS_SQL,
        "albums": N.BUILD_ALBUMS_SQL,
        "tracks": N.BUILD_TRACKS_SQL,
        "playlists": N.BUILD_PLAYLISTS_SQL,
        "playlist_tracks": N.BUILD_PLAYLIST_TRACKS_SQL,
    }
    con = duck(small)
    for table, sql in builds.items():
        assert_same_rows(lib.table(table), con, sql)


def test_stream_load_resumes_after_rows_staged_without_a_refresh(spark, small, tmp_path):
    landing = tmp_path / "landing"
    parts = {feed: _land_in_parts(spark, small, feed, landing, parts=2) for feed in
             ("playlist_listings", "artist_lookups", "track_pages")}
    for feed in ("playlist_listings", "artist_lookups", "track_pages"):
        _copy(parts[feed][:1])
    work, root = str(tmp_path / "work"), str(tmp_path / "library")
    copy_tables(spark, small, root)
    SL.stream_load(spark, str(landing), root, work, max_files_per_trigger=1)
    # Only listings and lookups land next: no page micro-batch refreshes,
    # so the final refresh must pick them up.
    _copy(parts["playlist_listings"][1:])
    _copy(parts["artist_lookups"][1:])
    SL.stream_load(spark, str(landing), root, work, max_files_per_trigger=1)
    _copy(parts["track_pages"][1:])
    counts = SL.stream_load(spark, str(landing), root, work, max_files_per_trigger=1)
    assert_same_rows(counts, duck(small), LOAD_LIBRARY_SQL)
    con = duck(small)
    lib = open_library(spark, root)
    assert_same_rows(lib.table("artists"), con, N.BUILD_ARTISTS_SQL)
    assert_same_rows(lib.table("playlists"), con, N.BUILD_PLAYLISTS_SQL)


def test_stream_load_keeps_updates_made_between_refreshes_and_versions_in_use(spark, small, tmp_path):
    work, root = str(tmp_path / "work"), str(tmp_path / "library")
    copy_tables(spark, small, root)
    SL.stream_load(spark, small, root, work)
    opened = open_library(spark, root).artists
    rows = opened.count()
    update_where(spark, root, "artists", {"genres": F.lit("none")}, F.col("genres") == "")
    # A refresh over the same staged rows is what a replay after a stop does.
    SL.refresh(spark, root, work)
    again = open_library(spark, root).artists
    keyed = F.col("artist_id").isNotNull()
    assert again.filter(keyed).count() == opened.filter(keyed).count()
    assert again.filter(F.col("genres") == "").filter(keyed).count() == 0
    assert opened.count() == rows
