"""Analyses kept up to date equal those worked out anew after every run."""

from __future__ import annotations

import pytest
from support import TABLES

from crateflow import jobs
from crateflow.plans import current
from crateflow.plans import normalize as N
from crateflow.sources.feeds import LOADED_FEEDS
from crateflow.sources.tables import copy_tables

BUILDS = {"playlists": N.BUILD_PLAYLISTS_SQL, "tracks": N.BUILD_TRACKS_SQL, "albums": N.BUILD_ALBUMS_SQL, "artists": N.BUILD_ARTISTS_SQL, "playlist_tracks": N.BUILD_PLAYLIST_TRACKS_SQL}


def test_new_rows_are_chosen_once_and_narrow(spark, small, monkeypatch):
    offered, known_new = {}, []
    choose, insert = current.new_rows_for, current.insert_if_absent
    monkeypatch.setattr(current, "new_rows_for", lambda rows, held, keys, order: offered.update({tuple(keys): rows.columns}) or choose(rows, held, keys, order))
    monkeypatch.setattr(current, "insert_if_absent", lambda *args: known_new.append(args[5:]) or insert(*args))
    jobs.keep_analyses_current(spark, small)
    assert offered["playlist_id", "track_id"] == ["playlist_id", "track_id", "batch_id"]
    assert known_new == [(True,)] * len(TABLES)
