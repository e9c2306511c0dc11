"""Artists stored under several IDs, found by similar names and told apart by genres and titles.

Names may differ by one character in eight. Two names within ``d`` edits share
at least one of ``d + 1`` segments of the longer one, nearly in place (Li et al.,
2011), so names are joined on segments and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateflow.functions.columns import UNKNOWN_GENRE, genre_list
from crateflow.functions.text import plain_name
from crateflow.library import Library
from crateflow.session import stored

#: Characters of the longer name for each edit allowed.
PER_EDIT = 8


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``name_a < name_b`` of the distinct, non-empty ``name`` within an edit in eight characters, with ``name_distance``."""
    sized = names.select("name", F.length("name").alias("size"))
    # Segments of the name as the longer of a pair.
    edits = f"size div {PER_EDIT}"
    segments = sized.select("name", "size", F.expr(f"explode(sequence(0, {edits}))").alias("part")).select(
        F.col("name").alias("long"),
        F.col("size").alias("long_size"),
        "part",
        F.expr(f"substring(name, part * size div ({edits} + 1) + 1, (part + 1) * size div ({edits} + 1) - part * size div ({edits} + 1))").alias("piece"),
    )
    # Where such a segment can stand in a name that is as long or shorter: edits before it and after it move it.
    edits = f"long_size div {PER_EDIT}"
    tried = (
        sized.select("name", "size", F.expr(f"explode(sequence(size, size * {PER_EDIT} div ({PER_EDIT} - 1) + 1))").alias("long_size"))
        .filter(f"long_size - size <= {edits}")
        .select("*", F.expr(f"explode(sequence(0, {edits}))").alias("part"))
        .withColumn("start", F.expr(f"part * long_size div ({edits} + 1)"))
        .withColumn("width", F.expr(f"(part + 1) * long_size div ({edits} + 1) - start"))
        .withColumn("low", F.expr(f"greatest(0, start - part, start + size - long_size - ({edits} - part))"))
        .withColumn("high", F.expr(f"least(size - width, start + part, start + size - long_size + ({edits} - part))"))
        .filter("low <= high")
        .select(F.col("name").alias("short"), "long_size", "part", "width", F.expr("explode(sequence(low, high))").alias("at"))
        .select("short", "long_size", "part", F.expr("substring(short, at + 1, width)").alias("piece"))
        .distinct()
    )
    pairs = tried.join(segments, ["long_size", "part", "piece"]).filter("short <> long")
    ordered = pairs.select(F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b")).distinct()
    measured = ordered.withColumn("name_distance", F.levenshtein("name_a", "name_b").cast("long"))
    return measured.filter(f"name_distance <= greatest(length(name_a), length(name_b)) div {PER_EDIT}")


def _shared(pairs: DataFrame, owned: DataFrame, value: str, count: str) -> DataFrame:
    """How many different ``value`` both artists of each pair have; pairs that share none are left out."""
    a = owned.select(F.col("artist_id").alias("artist_id_a"), value)
    b = owned.select(F.col("artist_id").alias("artist_id_b"), value)
    both = pairs.select("artist_id_a", "artist_id_b").join(a, "artist_id_a").join(b, ["artist_id_b", value])
    return both.groupBy("artist_id_a", "artist_id_b").agg(F.count(F.lit(1)).alias(count))


def duplicate_artists(lib: Library, least_shared: int = 2) -> DataFrame:
    """Pairs of artists with nearly the same name, and whether they are the same artist.

    They are if they share ``least_shared`` genres and track titles. Names and
    titles are compared without accents, case and extra white space. Of rows with
    one artist ID the smallest counts, as in enforced libraries. Artists without an
    ID or name are left out.
    """
    keyed = lib.artists.filter("artist_id is not null")
    single = keyed.groupBy("artist_id").agg(F.min(F.struct(*lib.artists.columns)).alias("kept")).select("kept.*")
    artists = stored(single.select("artist_id", plain_name(F.col("name")).alias("name"), "genres").filter("name <> ''"), "artist-names")
    ids = artists.select("artist_id", "name")
    names = ids.select("name").distinct()
    alike = similar_names(names).unionByName(names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).cast("long").alias("name_distance")))
    a, b = (ids.select(F.col("artist_id").alias(f"id_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
    pairs = alike.join(a, "name_a").join(b, "name_b").filter("id_a <> id_b and (name_a <> name_b or id_a < id_b)")
    pairs = stored(pairs.select(F.least("id_a", "id_b").alias("artist_id_a"), F.greatest("id_a", "id_b").alias("artist_id_b"), "name_distance"), "artist-pairs")

    paired = pairs.select(F.explode(F.array("artist_id_a", "artist_id_b")).alias("artist_id")).distinct()
    genres = artists.join(paired, "artist_id").select("artist_id", F.explode(genre_list(F.col("genres"))).alias("genre")).filter(F.col("genre") != UNKNOWN_GENRE)
    albums = lib.albums.select("album_id", "artist_id").join(paired, "artist_id").distinct()
    titles = lib.tracks.select("album_id", "name").join(albums, "album_id").select("artist_id", plain_name(F.col("name")).alias("title")).filter("title <> ''").distinct()
    keys = ["artist_id_a", "artist_id_b"]
    counted = pairs.join(_shared(pairs, genres, "genre", "genres"), keys, "left").join(_shared(pairs, titles, "title", "titles"), keys, "left")
    shared = counted.select(*keys, "name_distance", F.coalesce("genres", F.lit(0)).alias("shared_genres"), F.coalesce("titles", F.lit(0)).alias("shared_titles"))
    return shared.withColumn("same_artist", F.col("shared_genres") + F.col("shared_titles") >= least_shared)
