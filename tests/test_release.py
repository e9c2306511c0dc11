"""A published release is clean, counts add up, and readers switch to it in one step."""

from __future__ import annotations

import pytest

from crateflow import jobs
from crateflow.library import open_library
from crateflow.plans import release as R
from crateflow.plans.quality import audit_constraints, missing_genre_count


def test_release_of_odd_tables(spark, odd, work, monkeypatch):
    assert R.current_release(spark, work) == (0, None)
    rows = {r.table_name: r for r in R.publish_release(spark, odd, odd, work).collect()}
    number, root = R.current_release(spark, work)
    library = open_library(spark, root)
    assert number == 1 and len(rows) == 5
    loaded = {r.table_name: r.row_count for r in jobs.load_library(spark, odd).collect()}
    for table, r in rows.items():
        assert r.stored_rows == open_library(spark, odd).table(table).count() and r.loaded_rows == loaded[table]
        assert r.published_rows == r.refreshed_rows - r.set_aside_rows == library.table(table).count()
    assert not [r for r in audit_constraints(library).collect() if r.rule != "not_null" and r.violations]
    assert missing_genre_count(library).first()[0] == 0
    assert spark.read.parquet(f"{root}/exploration/playlist_sizes").count() == rows["playlists"].published_rows

    def stop(*_):
        raise RuntimeError("stopped")

    # A job that stops before its last step leaves readers with the release they have.
    monkeypatch.setattr(R, "exploration_report", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        R.publish_release(spark, odd, odd, work)
    assert R.current_release(spark, work) == (1, root)
