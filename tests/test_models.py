"""Learned jobs: shape of their output and accuracy on held-out rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from crateflow.library import open_library
from crateflow.plans import learn as ML


@pytest.fixture(scope="module")
def mid(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_most_held_tracks_on_withheld_pairs(spark, data_dir, scale):
    lib = open_library(spark, str(data_dir / scale))
    pairs = ML.membership_pairs(lib).cache()
    bucket = F.pmod(F.xxhash64("playlist_id", "track_id"), F.lit(10))
    test, train = pairs.filter(bucket == 0), pairs.filter(bucket != 0)
    hits = ML.recommend_tracks(train, lib.tracks).join(test, ["playlist_id", "track_id"]).count()
    top = train.groupBy("track_id").count().orderBy(F.desc("count"), "track_id").limit(10)
    # Recommending the ten most held tracks to every playlist hits exactly
    # the withheld pairs of those tracks.
    baseline = test.join(top.select("track_id"), "track_id", "left_semi").count()
    assert hits > baseline


def test_of_equally_held_tracks_the_one_held_together_with_the_playlists_own_comes_first(spark):
    # Made-up playlists of two tastes; "a5" and "b5" are held equally often.
    rows = [(f"{taste}-{i}", f"{taste}{j}") for taste in "ab" for i in range(6) for j in range(6) if j != 5 or i < 4]
    pairs = spark.createDataFrame(rows, "playlist_id string, track_id string")
    recs = ML.recommend_tracks(pairs, pairs.select("track_id").distinct()).collect()
    place = {(r.playlist_id, r.track_id): r.position for r in recs}
    assert place["a-5", "a5"] < place["a-5", "b5"]
    assert place["b-5", "b5"] < place["b-5", "a5"]


def test_a_lone_playlist_gets_every_track_it_lacks(spark):
    pairs = spark.createDataFrame([("p", "t1"), ("p", "t2")], "playlist_id string, track_id string")
    tracks = spark.createDataFrame([(f"t{i}",) for i in range(1, 6)] + [(None,)], "track_id string")
    recs = ML.recommend_tracks(pairs, tracks).collect()
    assert sorted(r.track_id for r in recs) == ["t3", "t4", "t5"]
    assert ML.recommend_tracks(pairs.limit(0), tracks).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_recommendations_are_unheld_distinct_and_ordered(spark, request, folder):
    lib = open_library(spark, request.getfixturevalue(folder))
    pairs = ML.membership_pairs(lib)
    recs = ML.recommend_tracks(pairs, lib.tracks).cache()
    assert recs.join(pairs, ["playlist_id", "track_id"]).count() == 0
    assert recs.groupBy("playlist_id", "track_id").count().filter("count > 1").count() == 0
    w = Window.partitionBy("playlist_id").orderBy("position")
    assert recs.withColumn("prev", F.lag("score").over(w)).filter(F.col("prev") < F.col("score")).count() == 0
    stored = lib.tracks.filter(F.col("track_id").isNotNull()).select("track_id").distinct().count()
    per = recs.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"))
    held = pairs.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("h"))
    short = per.join(held, "playlist_id").filter((F.col("n") != F.least(F.lit(10), stored - F.col("h"))) | (F.col("m") != F.col("n")))
    assert short.count() == 0
    assert per.count() == held.count()


def test_explicit_model_beats_majority_label_on_held_out_tracks(spark, mid):
    lib = open_library(spark, mid)
    toks = ML._track_tokens(lib)
    labelled = toks.filter(F.col("explicit").isNotNull())
    bucket = F.pmod(F.xxhash64("track_id"), F.lit(5))
    train, test = labelled.filter(bucket != 0), labelled.filter(bucket == 0)
    tf, model = ML.explicit_model(train)
    scored = ML.score_explicit(tf, model, test).join(test.select("track_id", "explicit"), "track_id")
    n = scored.count()
    accuracy = scored.filter(F.col("explicit_pred") == F.col("explicit")).count() / n
    share = test.agg(F.avg(F.col("explicit").cast("double"))).first()[0]
    assert accuracy > max(share, 1 - share)


def test_explicit_predictions_cover_unlabelled_tracks_once(spark, odd):
    lib = open_library(spark, odd)
    out = ML.predict_missing_explicit(lib).cache()
    unlabelled = lib.tracks.filter(F.col("track_id").isNotNull() & F.col("explicit").isNull())
    assert out.count() == out.select("track_id").distinct().count()
    assert set(r[0] for r in out.select("track_id").collect()) == set(
        r[0] for r in unlabelled.select("track_id").distinct().collect()
    )
    bad = out.filter(
        (F.col("probability") < 0) | (F.col("probability") > 1) | (F.col("explicit_pred") != (F.col("probability") >= 0.5))
    )
    assert bad.count() == 0


def test_explicit_predictions_can_be_written_after_an_observed_query(spark, small, work):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    out = ML.predict_missing_explicit(open_library(spark, small))
    out.write.parquet(f"{work}/predictions")
    assert spark.read.parquet(f"{work}/predictions").count() == out.count()
