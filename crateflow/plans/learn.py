"""Models learned from the library: track recommendations and explicit-flag prediction.

Recommendations come from Spark ML's alternating least squares over the
playlists' memberships; the explicit-flag model is Spark ML logistic
regression over hashed sparse features, whose gradients are summed with a
tree reduce. No playlist, track or label set passes through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateflow.functions.columns import genre_list
from crateflow.library import Library
from crateflow.operators.first_wins import first_per_key
from crateflow.operators.ranking import numbered_top, top_n_per_group
from crateflow.session import checkpoint_dir, new_work_dir, stored

#: ALS takes playlist and track numbers up to this.
MAX_ID = 2**31 - 1
#: Memberships in one block of ALS, about.
BLOCK_RATINGS = 2_000_000


# ------------------------------------------------------------ recommend


def membership_pairs(lib: Library) -> DataFrame:
    """Distinct non-null (playlist_id, track_id) pairs whose track is stored."""
    stored = lib.tracks.filter(F.col("track_id").isNotNull()).select("track_id")
    return (
        lib.playlist_tracks.filter(F.col("track_id").isNotNull())
        .select("playlist_id", "track_id")
        .distinct()
        .join(stored.distinct(), "track_id", "left_semi")
    )


def recommend_tracks(
    pairs: DataFrame,
    tracks: DataFrame,
    k: int = 10,
    affinity_weight: float = 1.0,
    dimensions: int = 8,
) -> DataFrame:
    """The ``k`` best tracks that each playlist of ``pairs`` does not hold, out of ``tracks``.

    Implicit-feedback ALS learns from all memberships which tracks are held
    together. A track scores ``log(1 + playlists holding it) + affinity_weight *
    affinity``, where affinity is the product of the playlist's and the track's
    factors.

    Nothing scores every playlist against every track. A playlist holding ``n``
    tracks considers two lists of ``k + n``: the most held tracks, and those
    strongest in the playlist's own strongest dimension. The first alone holds
    ``k`` tracks it lacks, so a playlist gets fewer only if there are no more.
    """
    spark = pairs.sparkSession
    checkpoint_dir(spark)  # ALS cuts its lineage there
    held = pairs.select("playlist_id", "track_id")
    pop = held.groupBy("track_id").agg(F.count(F.lit(1)).alias("pop"))
    known = tracks.filter(F.col("track_id").isNotNull()).select("track_id").distinct()
    # A track's number is its place among the most held, so the head of that list needs no join.
    ranked = stored(numbered_top(known.join(pop, "track_id", "left").fillna(0, ["pop"]), "pop", "track_id", MAX_ID), "tracks")
    sizes = held.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"))
    playlists = stored(numbered_top(sizes, "n", "playlist_id", MAX_ID, "p"), "playlists")
    numbers = held.join(ranked.select("track_id", "r"), "track_id").join(playlists.select("playlist_id", "p"), "playlist_id")
    ratings = stored(numbers.select("p", "r", F.lit(1.0).alias("held")), "memberships")
    n_ratings, n_tracks = ratings.count(), ranked.count()
    if n_ratings == 0:
        return spark.createDataFrame([], "playlist_id string, position bigint, track_id string, score double")

    als = ALS(
        rank=dimensions, implicitPrefs=True, nonnegative=True, alpha=10.0, regParam=0.1, seed=7,
        userCol="p", itemCol="r", ratingCol="held",
    )
    model = als.setNumBlocks(max(8, n_ratings // BLOCK_RATINGS)).fit(ratings)
    taste = playlists.join(model.userFactors.select(F.col("id").alias("p"), F.col("features").alias("likes")), "p")
    traits = model.itemFactors.select(F.col("id").alias("r"), F.col("features").alias("traits"))

    wanted = F.sequence(F.lit(1), F.least(F.col("n") + k, F.lit(n_tracks)).cast("int"))
    popular = taste.select("p", F.explode(wanted).alias("r"))
    depth = k + playlists.agg(F.max("n")).first()[0]
    strongest = Window.partitionBy("dimension").orderBy(F.col("strength").desc(), F.col("r"))
    lists = (
        traits.select("r", F.posexplode("traits").alias("dimension", "strength"))
        .withColumn("place", F.row_number().over(strongest))
        .filter(F.col("place") <= depth)
    )
    own = F.array_position("likes", F.array_max("likes")).cast("int") - 1
    similar = taste.select("p", own.alias("dimension"), F.explode(wanted).alias("place")).join(lists, ["dimension", "place"])

    candidates = popular.unionByName(similar.select("p", "r")).distinct().join(ratings, ["p", "r"], "left_anti")
    affinity = F.aggregate(F.zip_with("likes", "traits", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (
        candidates.join(ranked.join(traits, "r", "left"), "r")
        .join(taste.select("p", "playlist_id", "likes"), "p")
        .withColumn("score", F.log1p("pop") + F.lit(affinity_weight) * F.coalesce(affinity, F.lit(0.0)))
    )
    best = top_n_per_group(scored, ["playlist_id"], [F.col("score").desc(), F.col("r")], k, "position")
    return best.select("playlist_id", "position", "track_id", "score")


# --------------------------------------------------------- explicit flag


def _track_tokens(lib: Library, use_words: bool = True) -> DataFrame:
    """Stored tracks with one token array of name words, album, artist and genres.

    One row per track ID and label state: a track ID stored both with and
    without a flag yields a labelled row and an unlabelled one. Repeated
    album and artist keys are reduced to one row each before joining, so
    no track fans out.
    """
    albums = (
        lib.albums.filter(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    artists = (
        lib.artists.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.max("genres").alias("genres"))
    )
    tracks = first_per_key(
        lib.tracks.filter(F.col("track_id").isNotNull())
        .select("track_id", "name", "album_id", "explicit", "popularity")
        .withColumn("_unlabelled", F.col("explicit").isNull()),
        ["track_id", "_unlabelled"],
        [F.col("explicit").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("album_id").asc_nulls_last(),
         F.col("popularity").asc_nulls_last()],
    ).drop("_unlabelled")
    t = tracks.join(albums, "album_id", "left").join(artists, "artist_id", "left")
    words = F.filter(F.split(F.lower(F.coalesce("name", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    genres = F.coalesce(genre_list(F.col("genres")), F.array().cast("array<string>"))
    # Single words of the genre names ("hip", "hop", "trap") carry across artists.
    genre_words = F.array_distinct(F.flatten(F.transform(genres, lambda g: F.split(g, r"[\s&-]+"))))
    tokens = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)) if use_words else F.array().cast("array<string>"),
        F.array(
            F.concat(F.lit("al:"), F.coalesce("album_id", F.lit("?"))),
            F.concat(F.lit("ar:"), F.coalesce("artist_id", F.lit("?"))),
            # Popularity in steps of ten, and whether the artist has any genre.
            F.concat(F.lit("pop:"), F.coalesce((F.col("popularity") / 10).cast("int").cast("string"), F.lit("?"))),
            F.when(F.size(genres) == 0, F.lit("g0:none")).otherwise(F.lit("g0:some")),
        ),
        F.transform(genres, lambda g: F.concat(F.lit("g:"), g)),
        F.transform(genre_words, lambda g: F.concat(F.lit("gw:"), g)),
    )
    return t.select("track_id", "explicit", tokens.alias("tokens"))


def explicit_model(labelled: DataFrame, num_features: int = 1 << 18, reg: float = 0.03, max_iter: int = 50):
    """Logistic regression on hashed tokens of ``labelled`` (track_id, explicit, tokens)."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)
    train = tf.transform(labelled).select("features", F.col("explicit").cast("double").alias("label"))
    lr = LogisticRegression(regParam=reg, maxIter=max_iter, elasticNetParam=0.0)
    # A fitted model holds on to its session, which cannot be sent to executors once it has observed a query.
    # One read back from storage does not.
    path = new_work_dir(labelled.sparkSession, "explicit-model")
    lr.fit(train).write().save(path)
    return tf, LogisticRegressionModel.load(path)


def score_explicit(tf: HashingTF, model, rows: DataFrame) -> DataFrame:
    """``(track_id, explicit_pred, probability)`` for rows of (track_id, tokens)."""
    p1 = F.get(F.col("_prob_arr"), 1)
    scored = model.transform(tf.transform(rows))
    return scored.select("track_id", vector_to_array("probability").alias("_prob_arr")).select(
        "track_id", (p1 >= 0.5).alias("explicit_pred"), p1.alias("probability")
    )


def predict_missing_explicit(lib: Library) -> DataFrame:
    """Predicted explicit flag for stored tracks whose flag is missing."""
    toks = _track_tokens(lib)
    tf, model = explicit_model(toks.filter(F.col("explicit").isNotNull()))
    return score_explicit(tf, model, toks.filter(F.col("explicit").isNull()))
