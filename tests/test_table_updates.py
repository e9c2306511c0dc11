"""Updates of library tables: stopped at each step, raced, and read while they run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import latest_version, read_table, table_path
from crateflow.plans.quality import fill_missing_genres
from crateflow.sources import files, tables

ROWS = [("a1", "Ada", ""), ("a2", "Bo", None), ("a3", "Cy", "jazz")]
FILLED = {"a1": "none", "a2": "none", "a3": "jazz"}


@pytest.fixture()
def root(spark, work) -> str:
    spark.createDataFrame(ROWS, schemas.TABLE_SCHEMAS["artists"]).write.parquet(table_path(work, "artists"))
    return work


def genres(df) -> dict:
    return {r.artist_id: r.genres for r in df.collect()}


@pytest.mark.parametrize("step", ["write_text", "rename"])
def test_stopped_update_changes_nothing_and_blocks_nothing(spark, root, monkeypatch, step):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(files, step, stop)
        with pytest.raises(KeyboardInterrupt):
            fill_missing_genres(spark, root, "none")
    assert genres(read_table(spark, root, "artists")) == {"a1": "", "a2": None, "a3": "jazz"}
    assert genres(fill_missing_genres(spark, root, "none")) == FILLED


def test_table_can_be_opened_at_every_step(spark, root, monkeypatch):
    opened = []

    def watched(step):
        def run(*args):
            opened.append(genres(read_table(spark, root, "artists")))
            step(*args)
            opened.append(genres(read_table(spark, root, "artists")))

        return run

    for name in ("write_text", "rename"):
        monkeypatch.setattr(files, name, watched(getattr(files, name)))
    before = read_table(spark, root, "artists")
    fill_missing_genres(spark, root, "none")
    old = {"a1": "", "a2": None, "a3": "jazz"}
    assert opened == [old, old, old, FILLED]
    assert genres(before) == old
    assert genres(read_table(spark, root, "artists")) == FILLED


def test_update_that_missed_another_one_raises(spark, root):
    number, _ = latest_version(spark, root, "artists")
    stale = read_table(spark, root, "artists")
    fill_missing_genres(spark, root, "none")
    with pytest.raises(RuntimeError, match="run the update again"):
        tables.publish_version(spark, root, "artists", stale, after=number)
    assert genres(read_table(spark, root, "artists")) == FILLED


def test_inserts_copies_and_new_tables_follow_the_last_version(spark, root):
    fill_missing_genres(spark, root, "none")
    new = spark.createDataFrame([("a1", "Other", "pop"), ("a4", "Di", "folk")], schemas.TABLE_SCHEMAS["artists"])
    tables.insert_if_absent(spark, new, root, "artists", [F.col("name")])
    tables.create_tables(spark, root)
    tables.copy_tables(spark, root, f"{root}/copy")
    for place in (root, f"{root}/copy"):
        assert genres(read_table(spark, place, "artists")) == FILLED | {"a4": "folk"}
    assert read_table(spark, root, "tracks").count() == 0
