"""Jobs over the feeds move only what they need of the page payloads."""

import pathlib

import pytest

from pyspark.sql import functions as F

from crateflow import jobs
from crateflow.operators import components
from crateflow.plans import communities, graph, normalize
from crateflow.plans.load import landed_items, load_library
from crateflow.plans.refresh import refresh_library
from crateflow.sources import feeds
from crateflow.sources.tables import copy_tables, new_table_rows
from support import rows_of


def shuffled_bytes(df) -> int:
    """What all exchanges in the plan of ``df`` wrote."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleBytesWritten").value()
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return total


def shuffled_columns(df) -> list[str]:
    """The columns of each exchange in the plan of ``df``."""
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind == "ShuffleExchangeExec":
            found.append(plan.output().mkString(" "))
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return found


def test_fetch_report_shuffles_counts_of_pages(spark, small):
    pages = pathlib.Path(small, "track_pages.parquet").stat().st_size
    assert shuffled_bytes(jobs.batch_fetch_report(spark, small)) < pages / 2


def test_items_are_stored_without_genres(spark, small):
    """Only the rows that a load adds to the artists are matched with their lookups."""
    assert "genres" not in landed_items(spark, small).columns


def test_genres_are_found_without_shuffling_the_items_again(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        columns = shuffled_columns(jobs.flatten_track_items(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len([c for c in columns if "payload" in c or "track_name" in c]) == 1


def test_components_read_the_items_once(spark, small):
    assert not [f for f in jobs.artist_components(spark, small).inputFiles() if "track_pages" in f]


@pytest.mark.parametrize("shared", [True, False])
def test_load_and_refresh_can_share_the_items(spark, small, work, shared):
    copy_tables(spark, small, work)
    items = landed_items(spark, small) if shared else None
    load_library(spark, small, work, items=items)
    assert rows_of(refresh_library(spark, small, work, items=items).collect()) == rows_of(jobs.refresh_library(spark, small).collect())


def test_complete_fetches_are_found_without_the_items(spark, small):
    listings, pages = (feeds.open_feed(spark, small, f) for f in ("playlist_listings", "track_pages"))
    kept = feeds.playlist_listings(listings)
    ends, tracks = feeds.page_ends(pages, kept), feeds.page_tracks(pages, kept)
    assert shuffled_bytes(ends) < shuffled_bytes(tracks) / 4
    assert rows_of(ends.collect()) == rows_of(tracks.select(*ends.columns).collect())


def test_memberships_are_inserted_without_their_arrival(spark):
    rows = spark.range(2000).select(
        *(F.xxhash64("id", F.lit(c)).alias(c) for c in ("batch_id", "playlist_pos", "page_no", "item_pos")),
        F.lit("p").alias("playlist_id"), F.when(F.col("id") > 1, F.col("id").cast("string")).alias("track_id"),
    )
    held = spark.createDataFrame([("p", "7"), ("q", "8")], "playlist_id string, track_id string")
    new = new_table_rows("playlist_tracks", rows.unionByName(rows), held, [F.col("batch_id")])
    assert shuffled_bytes(new) < 2000 * 4 * 8
    assert new.count() == 1997 + 4  # each pair once, and every row without a track


def test_additions_meet_their_readings_in_one_join(spark, small):
    plan = jobs.popularity_when_added(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


@pytest.mark.parametrize("module, job", [(graph, graph.weighted_pagerank), (communities, communities.communities)])
def test_rounds_collect_no_nodes_on_the_driver(spark, monkeypatch, module, job):
    plans, store = [], module.stored

    def seen(df, purpose):
        plans.append((purpose, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, purpose)

    for m in (module, components):
        monkeypatch.setattr(m, "stored", seen)
    links = [("a", "b", 2), ("b", "c", 1), ("c", "d", 2)]
    weights = spark.createDataFrame(links + [(b, a, w) for a, b, w in links], "a string, b string, w long")
    assert job(spark.createDataFrame([(n,) for n in "abcd"], "artist_id string"), weights).count() == 4
    rounds = [plan for purpose, plan in plans[2:] if purpose in ("ranks", "choices", "communities", "edges")]
    assert rounds and not [plan for plan in rounds if "BroadcastHashJoin" in plan]


@pytest.mark.parametrize("job", [jobs.stream_load_library, jobs.stream_playlist_membership_counts])
def test_streamed_pages_are_not_shuffled_whole(spark, small, monkeypatch, job):
    dropped, drop = [], feeds.drop_redeliveries
    monkeypatch.setattr(feeds, "drop_redeliveries", lambda df, feed: dropped.append(feed) or drop(df, feed))
    assert job(spark, small).count()
    assert {*dropped} == {"playlist_listings"}


def test_a_load_of_one_table_shuffles_what_it_needs(spark, small, work, monkeypatch):
    flat, flatten = [], normalize.flatten_track_items
    monkeypatch.setattr(normalize, "flatten_track_items", lambda *a, **k: flat.append(flatten(*a, **k)) or flat[-1])
    load_library(spark, small, work, tables=["artists"])
    (items,) = flat
    assert items.columns == [*normalize.ARRIVAL, "playlist_id", "artist_id", "artist_name"]
    assert shuffled_bytes(items) < shuffled_bytes(flatten(*(feeds.open_feed(spark, small, f) for f in ("track_pages", "playlist_listings")), None)) / 2
