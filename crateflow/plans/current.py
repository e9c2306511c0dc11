"""Two analyses kept up to date run by run: how many playlists feature each artist, and how diverse playlists are.

Loading only ever adds rows. So a joined row of playlist, membership, track, album
and artist exists from the run on that adds the last of them, and all values after
every run follow from one pass over the joined rows, however many runs are new.

What each update changed is stored by run. The values after a run are the last ones
up to it (:func:`values_after`), so every run's results are kept without writing
unchanged ones again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import read_table
from crateflow.plans import normalize
from crateflow.session import stored
from crateflow.sources import feeds, files
from crateflow.sources.tables import create_tables, insert_if_absent, new_rows_for

CHANGES = "batch_id long, measure string, subject string, old_value long, new_value long"
#: Stands for the rows that the library holds before any run is counted.
STORED = -(2**63)
#: Ending of the files that name an update's last run and folder.
RECORDED = ".recorded"


def _dated_tables(spark: SparkSession, landing: str, root: str, update: str, last: int | None, newest: int, max_playlists: int) -> dict[str, DataFrame]:
    """The library's tables with the rows that runs up to ``newest`` add, and ``run``, which added each row.

    New rows are written under ``update``. Those without a key would be new each
    time, so they count only in runs after ``last``.
    """
    listings, pages, lookups = (feeds.open_feed(spark, landing, f).filter(F.col("batch_id") <= newest) for f in feeds.LOADED_FEEDS)
    kept = stored(feeds.playlist_listings(listings, max_playlists), "kept-listings")
    items = stored(normalize.flatten_track_items(pages, listings, None, max_playlists), "items")
    tables = {}
    for table, schema in schemas.TABLE_SCHEMAS.items():
        keys = schemas.PRIMARY_KEYS[table]
        rows, order = normalize.offered_rows(table, kept, items, lookups)
        if last is not None:
            rows = rows.filter(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]) | (F.col("batch_id") > last))
        if {*keys} == {*schema.names}:  # of equal rows only the run matters, not the place in it
            rows, order = rows.select(*keys, "batch_id"), [F.col("batch_id")]
        held = read_table(spark, root, table)
        new = new_rows_for(rows, held, list(keys), order).select(*schema.names, F.col("batch_id").alias("run"))
        new.write.parquet(f"{update}/rows/{table}")
        tables[table] = held.withColumn("run", F.lit(STORED)).unionByName(spark.read.schema(new.schema).parquet(f"{update}/rows/{table}"))
    return tables


def _changes(tables: dict[str, DataFrame], first_run: int | None) -> DataFrame:
    """Every value that a run changes, and those before the first run, as :data:`CHANGES`.

    Rows of runs before ``first_run`` landed late; they count from that run on.
    """
    run = {t: F.col(f"run_{t}") for t in tables}
    dated = {t: df.withColumnRenamed("run", f"run_{t}") for t, df in tables.items()}
    joined = (
        dated["tracks"].select("track_id", "album_id", run["tracks"])
        .join(dated["albums"].select("album_id", "artist_id", run["albums"]), "album_id")
        .join(dated["artists"].select("artist_id", run["artists"]), "artist_id")
        .join(dated["playlist_tracks"], "track_id")
        .join(dated["playlists"].select("playlist_id", F.col("name").alias("playlist_name"), run["playlists"]), "playlist_id")
    )
    since = F.greatest(*run.values())
    if first_run is not None:
        since = F.when(since == STORED, since).otherwise(F.greatest(since, F.lit(first_run)))
    # One row for each playlist and artist; both analyses start from these.
    pairs = joined.groupBy("playlist_id", "playlist_name", "artist_id", since.alias("run")).agg(F.count(F.lit(1)).alias("tracks"))
    pairs = stored(pairs, "dated-pairs")
    featured = pairs.groupBy("artist_id", "playlist_id").agg(F.min("run").alias("run")).groupBy(F.col("artist_id").alias("subject"), "run").agg(F.count(F.lit(1)).alias("added"))
    artists = pairs.groupBy("playlist_name", "artist_id").agg(F.min("run").alias("run")).groupBy(F.col("playlist_name").alias("subject"), "run").agg(F.count(F.lit(1)).alias("added"))
    tracks = pairs.groupBy(F.col("playlist_name").alias("subject"), "run").agg(F.sum("tracks").alias("added"))
    measures = {"playlist_count": featured, "unique_artists": artists, "total_tracks": tracks}
    added = reduce(DataFrame.unionByName, [df.withColumn("measure", F.lit(m)) for m, df in measures.items()])
    so_far = F.sum("added").over(Window.partitionBy("measure", "subject").orderBy("run"))
    return added.withColumn("new_value", so_far).select(F.col("run").alias("batch_id"), "measure", "subject", (F.col("new_value") - F.col("added")).alias("old_value"), "new_value")


def _updates(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """Last run and folder of each recorded update, in order."""
    names = [n for n in files.list_names(spark, f"{out}/updates") if n.endswith(RECORDED)]
    records = [files.read_text(spark, f"{out}/updates/{n}").split() for n in names]
    return [(int(run), f"{out}/{name}") for run, name in records]


def _add_rows(spark: SparkSession, root: str, update: str, resumed: bool) -> None:
    """Add an update's rows to the library; tables that are done already are left alone.

    The library lacks all of them, unless the update is ``resumed`` after a stop.
    """
    for table in schemas.WRITE_ORDER:
        if not files.path_exists(spark, f"{update}/{table}.done"):
            insert_if_absent(spark, spark.read.parquet(f"{update}/rows/{table}"), root, table, [F.col("run").asc()], not resumed)
            files.write_text(spark, f"{update}/{table}.done", table)


def keep_analyses_current(spark: SparkSession, landing: str, root: str, out: str, max_playlists: int = 30) -> DataFrame:
    """Load the runs that landed since the last update into the library at ``root``; every value they changed.

    ``measure`` is ``playlist_count`` of an artist ID, or ``unique_artists`` or
    ``total_tracks`` of a playlist name. A value that was not there before is 0.

    An update's changes and new rows are recorded before the library changes. After
    a stop, the next call first adds the rows still missing, so no run is counted
    twice. Without new runs nothing changes. Rows of earlier runs that land late
    count with the next run, unless they have no key. Only this job may load into ``root``.
    """
    create_tables(spark, root)
    updates = _updates(spark, out)
    last = None
    if updates:
        last, update = updates[-1]
        _add_rows(spark, root, update, resumed=True)
    runs = feeds.open_feed(spark, landing, "playlist_listings").select("batch_id")
    first, newest = (runs if last is None else runs.filter(F.col("batch_id") > last)).agg(F.min("batch_id"), F.max("batch_id")).first()
    if newest is None:
        return spark.createDataFrame([], CHANGES)
    name = f"update-{uuid.uuid4().hex}"
    tables = _dated_tables(spark, landing, root, f"{out}/{name}", last, newest, max_playlists)
    changes = _changes(tables, None if last is None else first)
    if updates:  # what the library held before is recorded already
        changes = changes.filter(F.col("batch_id") != STORED)
    changes.write.parquet(f"{out}/{name}/changes")
    files.write_text(spark, f"{out}/updates/{len(updates) + 1:010d}{RECORDED}", f"{newest} {name}")
    _add_rows(spark, root, f"{out}/{name}", resumed=False)
    return spark.read.schema(CHANGES).parquet(f"{out}/{name}/changes").filter(F.col("batch_id") != STORED)


def values_after(spark: SparkSession, out: str, run: int) -> DataFrame:
    """``(measure, subject, value)`` of both analyses as they were after ``run``."""
    changes = spark.read.schema(CHANGES).parquet(*[f"{update}/changes" for _, update in _updates(spark, out)])
    return changes.filter(F.col("batch_id") <= run).groupBy("measure", "subject").agg(F.max_by("new_value", "batch_id").alias("value"))
