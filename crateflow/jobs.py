"""Every job as a function of ``(spark, root)``.

``root`` is a folder holding the library tables (``<table>.parquet``) and,
for the loading jobs, the landed feeds beside them. Read-only jobs return
lazy DataFrames over that folder. Jobs that write never touch ``root``:
they copy what they change into a fresh folder under the session's
checkpoint folder and return the result read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crateflow.library import open_library
from crateflow.plans import analyses as A
from crateflow.plans import quality as Q
from crateflow.session import new_work_dir, stored
from crateflow.sources.tables import copy_tables


def _lib(spark: SparkSession, root: str):
    return open_library(spark, root)


# ---------------------------------------------------------------- analyses


def playlist_sizes(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_sizes(_lib(spark, root))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return A.top_tracks(_lib(spark, root))


def artist_popularity_tiers(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_popularity_tiers(_lib(spark, root))


def artist_popularity_tiers_all(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_popularity_tiers_all(_lib(spark, root))


def playlist_diversity(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_diversity(_lib(spark, root))


def playlist_diversity_all(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_diversity_all(_lib(spark, root))


def playlist_avg_duration(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_avg_duration(_lib(spark, root))


def playlist_explicit_share(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_explicit_share(_lib(spark, root))


def most_featured_artists(spark: SparkSession, root: str) -> DataFrame:
    return A.most_featured_artists(_lib(spark, root))


def most_featured_artists_all(spark: SparkSession, root: str) -> DataFrame:
    return A.most_featured_artists_all(_lib(spark, root))


def artist_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_popularity_rank(_lib(spark, root))


def artist_popularity_rank_all(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_popularity_rank_all(_lib(spark, root))


def album_release_sequence(spark: SparkSession, root: str) -> DataFrame:
    return A.album_release_sequence(_lib(spark, root))


def album_release_sequence_all(spark: SparkSession, root: str) -> DataFrame:
    return A.album_release_sequence_all(_lib(spark, root))


def playlist_size_categories(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_size_categories(_lib(spark, root))


def album_release_years(spark: SparkSession, root: str) -> DataFrame:
    return A.album_release_years(_lib(spark, root))


def track_playlist_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.track_playlist_counts(_lib(spark, root))


def track_playlist_counts_all(spark: SparkSession, root: str) -> DataFrame:
    return A.track_playlist_counts_all(_lib(spark, root))


def release_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.release_year_trend(_lib(spark, root))


def artist_top_track(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_top_track(_lib(spark, root))


def playlist_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_profile(_lib(spark, root))


def size_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.size_category_summary(_lib(spark, root))


def artist_genres_exploded(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_genres_exploded(_lib(spark, root))


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_popularity(_lib(spark, root))


def playlist_genre_diversity(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_genre_diversity(_lib(spark, root))


def artist_release_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_release_gaps(_lib(spark, root))


def artist_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.artist_catalog_summary(_lib(spark, root))


def owner_playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.owner_playlist_summary(_lib(spark, root))


def top_tracks_per_playlist(spark: SparkSession, root: str) -> DataFrame:
    return A.top_tracks_per_playlist(_lib(spark, root))


def hidden_gems(spark: SparkSession, root: str) -> DataFrame:
    return A.hidden_gems(_lib(spark, root))


def playlist_size_drift(spark: SparkSession, root: str) -> DataFrame:
    return A.playlist_size_drift(_lib(spark, root))


def membership_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return A.membership_wide_view(_lib(spark, root))


# ----------------------------------------------------------------- quality


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_constraints(_lib(spark, root))


def constraint_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.constraint_violation_rows(_lib(spark, root))


def unnamed_tracks(spark: SparkSession, root: str) -> DataFrame:
    return Q.unnamed_tracks(_lib(spark, root))


def missing_genre_count(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_genre_count(_lib(spark, root))


def fill_missing_genres(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing genres in a working copy of the artists table and read it back."""
    work = new_work_dir(spark, "fill-genres")
    copy_tables(spark, root, work, ["artists"])
    return Q.fill_missing_genres(spark, work)


# ------------------------------------------------------------ feeds and load


def _feeds(spark: SparkSession, root: str):
    from crateflow.sources import feeds as FD

    return (
        FD.open_feed(spark, root, "playlist_listings"),
        FD.open_feed(spark, root, "track_pages"),
        FD.open_feed(spark, root, "artist_lookups"),
    )


def read_playlist_listings(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.sources import feeds as FD

    listings, _, _ = _feeds(spark, root)
    return FD.playlist_listings(listings)


def read_track_pages(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.sources import feeds as FD

    listings, pages, _ = _feeds(spark, root)
    return FD.track_pages(pages, listings)


def read_artist_lookups(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.sources import feeds as FD

    _, _, lookups = _feeds(spark, root)
    return FD.artist_lookups(lookups)


def flatten_track_items(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import normalize as N

    listings, pages, lookups = _feeds(spark, root)
    return N.flatten_track_items(pages, listings, lookups)


def _load_into_copy(spark: SparkSession, root: str, tables: list[str], purpose: str) -> str:
    """Copy the stored ``tables`` to a fresh folder and load the feeds of ``root`` into it."""
    from crateflow.plans.load import load_library as run_load

    work = new_work_dir(spark, purpose)
    copy_tables(spark, root, work, tables)
    run_load(spark, root, work, tables=tables)
    return work


def _build(spark: SparkSession, root: str, table: str) -> DataFrame:
    from crateflow.library import read_table

    work = _load_into_copy(spark, root, [table], f"build-{table}")
    return read_table(spark, work, table)


def build_playlists(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "playlists")


def build_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "tracks")


def build_albums(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "albums")


def build_artists(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "artists")


def build_playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "playlist_tracks")


def build_track_artists(spark: SparkSession, root: str) -> DataFrame:
    """Write the bridge of tracks and all their credited artists; return it as stored."""
    from crateflow.plans import normalize as N

    return stored(N.track_artists(_credited_items(spark, root, "track_id", "artists")), "track-artists")


def load_library(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds into a copy of the stored library; row counts per table."""
    from crateflow.plans.load import table_counts

    work = _load_into_copy(spark, root, list(_TABLES), "load")
    return table_counts(spark, work)


def resume_load_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load after its third table write, restart it; keyed rows per table."""
    from crateflow.plans.load import resume_load

    work = new_work_dir(spark, "resume")
    copy_tables(spark, root, work)
    return resume_load(spark, root, work, stop_after_writes=3)


def refresh_library(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds into a copy of the stored library and refresh it; changes per table."""
    from crateflow.plans.load import landed_items
    from crateflow.plans.load import load_library as run_load
    from crateflow.plans.refresh import refresh_library as run_refresh

    work = new_work_dir(spark, "refresh")
    copy_tables(spark, root, work)
    items = landed_items(spark, root)
    run_load(spark, root, work, items=items)
    return run_refresh(spark, root, work, items=items)


def keep_analyses_current(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds into a copy of the stored library; what each run changed in artist reach and playlist diversity."""
    from crateflow.plans.current import keep_analyses_current as run_update

    work = new_work_dir(spark, "current")
    copy_tables(spark, root, f"{work}/library")
    return run_update(spark, root, f"{work}/library", f"{work}/analyses")


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored library without key violations, and the rows set aside; rows per table and outcome."""
    from crateflow.plans.repair import enforce_constraints as run_repair

    return run_repair(_lib(spark, root), new_work_dir(spark, "enforced"))


def publish_library_release(spark: SparkSession, root: str) -> DataFrame:
    """Load, refresh, enforce, fill and publish the stored library as a release; rows per table and stage."""
    from crateflow.plans.release import publish_release

    return publish_release(spark, root, root, new_work_dir(spark, "releases"))


_TABLES = ("artists", "albums", "tracks", "playlists", "playlist_tracks")


# ------------------------------------------------------------ feed reports


def compact_landed_feeds(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    return R.compact_feeds(spark, root, new_work_dir(spark, "compacted-feeds"))


def batch_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    listings, pages, lookups = _feeds(spark, root)
    return R.batch_fetch_report(listings, pages, lookups)


def track_popularity_history(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    return R.track_popularity_history(_credited_items(spark, root, "track_id", "popularity"))


def artist_genre_drift(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    _, _, lookups = _feeds(spark, root)
    return R.artist_genre_drift(lookups)


def refetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    return R.refetch_worklist(*_feeds(spark, root))


def playlist_rename_history(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    listings, _, _ = _feeds(spark, root)
    return R.playlist_rename_history(listings)


def playlist_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    listings, pages, _ = _feeds(spark, root)
    return R.playlist_changes_between_runs(listings, pages)


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    """When playlists took up each track, and how long they kept it."""
    from crateflow.plans import history as H
    from crateflow.sources import feeds as FD

    listings, pages, _ = _feeds(spark, root)
    return H.membership_history(listings, pages, FD.open_feed(spark, root, "page_additions"))


def listening_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import history as H

    return H.listening_trend_by_month(membership_history(spark, root), _credited_items(spark, root, "track_id", "release_date", "artist_id", "explicit"))


def popularity_when_added(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import history as H

    return H.popularity_when_added(stored(membership_history(spark, root), "memberships"), _credited_items(spark, root, "track_id", "popularity"))


def feed_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import feed_reports as R

    return R.feed_growth_by_month(_credited_items(spark, root, "track_id", "artist_id"))


# ------------------------------------------------------ similarity, sketches


def duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.duplicate_recordings(_lib(spark, root))


def duplicate_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists with nearly the same name, and whether their genres and titles say that they are one."""
    from crateflow.plans.duplicate_artists import duplicate_artists as find_pairs

    return find_pairs(_lib(spark, root))


def playlist_overlap(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.playlist_overlap(_lib(spark, root))


def artist_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.artist_cooccurrence(_lib(spark, root))


def frequent_track_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of tracks that many playlists hold together, none of which can be extended."""
    from crateflow.plans.track_sets import frequent_track_sets as find_sets

    return find_sets(_lib(spark, root).playlist_tracks)


def similar_playlists_minhash(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.similar_playlists_minhash(_lib(spark, root))


def approx_distinct_artists_per_playlist(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.approx_distinct_artists_per_playlist(_lib(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    return S.approx_duration_quantiles(_lib(spark, root))


def approx_top_featured_artists(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import similarity as S

    _, _, lookups = _feeds(spark, root)
    return S.top_featured_artists(lookups)


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the standard analyses under a fresh folder; row count per analysis."""
    from crateflow.plans.report import exploration_report as run_report

    return run_report(spark, _lib(spark, root), new_work_dir(spark, "exploration"))


# ------------------------------------------------------------------ graph


def _credited_items(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Usable playlist items with all their artists, or only ``columns`` of each track, without reading the genre lookups."""
    from crateflow.plans import normalize as N

    listings, pages, _ = _feeds(spark, root)
    return N.flatten_track_items(pages, listings, None, keep_artists=True, columns=columns or None)


def artist_components(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import graph as G

    return G.artist_components(_credited_items(spark, root, "track_id", "artists"))


def artist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import graph as G

    return G.artist_pagerank(_credited_items(spark, root, "track_id", "artists"))


def artist_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of artists who credit each other far more than they credit outsiders."""
    from crateflow.plans.communities import artist_communities as find_communities

    return find_communities(_credited_items(spark, root, "track_id", "artists"))


# ----------------------------------------------------------------- models


def recommend_tracks(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import learn as ML

    lib = _lib(spark, root)
    return ML.recommend_tracks(ML.membership_pairs(lib), lib.tracks)


def forecast_track_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Popularity of each track 30 days after the last reading in the feeds."""
    from crateflow.plans.forecast import forecast_track_popularity as run_forecast

    return run_forecast(_credited_items(spark, root, "track_id", "popularity"))


def predict_missing_explicit(spark: SparkSession, root: str) -> DataFrame:
    from crateflow.plans import learn as ML

    return ML.predict_missing_explicit(_lib(spark, root))


# -------------------------------------------------------------- streaming


def stream_hourly_fetch_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pages, failed pages and items per fetch hour, drained from the track pages stream."""
    from crateflow.sources.feeds import feed_path
    from crateflow.streaming import feed_stats as FS

    return FS.hourly_fetch_volume(spark, feed_path(root, "track_pages"), new_work_dir(spark, "hourly-volume"))


def stream_playlist_membership_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks and runs per playlist, kept current as track pages stream in."""
    from crateflow.sources.feeds import feed_path, open_feed
    from crateflow.streaming import feed_stats as FS

    listings = open_feed(spark, root, "playlist_listings")
    return FS.membership_counts(
        spark, feed_path(root, "track_pages"), listings, new_work_dir(spark, "membership-counts")
    )


def stream_load_library(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds, read as streams, into a copy of the stored library; row counts per table."""
    from crateflow.streaming import load as SL

    copy = new_work_dir(spark, "streamed-library")
    copy_tables(spark, root, copy)
    return SL.stream_load(spark, root, copy, new_work_dir(spark, "stream-load"))


def stream_fetch_outages(spark: SparkSession, root: str) -> DataFrame:
    """When the service failed, for how long and what it cost, from all four feeds read as streams."""
    from crateflow.streaming import outages as O

    return O.stream_fetch_outages(spark, root, new_work_dir(spark, "outages"))
