"""The whole load: landed feeds into the five library tables.

A load reads the three feeds, keeps what a collection run keeps (first 30
listed playlists, pages up to the first gap or failure, the first lookup of
each artist per run), flattens the items once into a staged table and then
appends only new keys to each table, parents before children.

Progress is recorded under ``<root>/_loads/<load_id>/``: the staged items
and one marker per finished table. Restarting a load with the same
``load_id`` reuses the staged items and skips finished tables, so a stop at
any point is recovered by running the load again. A load that runs through
removes what it staged. Keyed inserts filter out keys already stored, so even
a table write that stopped after committing some files adds no duplicate keyed
rows when it is redone; only rows with a null key, which never conflict, can
be appended again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import read_table
from crateflow.plans import normalize
from crateflow.session import stored
from crateflow.sources import feeds, files
from crateflow.sources.tables import create_tables, insert_if_absent


class LoadStopped(RuntimeError):
    """Raised by a load asked to stop part way (used to rehearse recovery)."""


def _progress_dir(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/_loads/{load_id}"


def _stage(spark: SparkSession, df: DataFrame, path: str, written: list[str]) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back; reuse a finished write. Adds what it writes to ``written``."""
    if not files.path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        written.append(path)
    return spark.read.parquet(path)


def landed_items(spark: SparkSession, landing: str, max_playlists: int = 30) -> DataFrame:
    """The flattened items of the feeds under ``landing``, stored for a load and a refresh to share."""
    listings, pages = (feeds.open_feed(spark, landing, f) for f in ("playlist_listings", "track_pages"))
    return stored(normalize.flatten_track_items(pages, listings, None, max_playlists), "items")


def load_library(
    spark: SparkSession,
    landing: str,
    root: str,
    max_playlists: int = 30,
    load_id: str | None = None,
    tables: list[str] | None = None,
    stop_after_writes: int | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """Load the feeds under ``landing`` into the library at ``root``.

    Returns one row per table with its row count after the load. ``tables``
    limits the load to some tables; ``stop_after_writes`` stops the load
    after that many table writes to rehearse a restart. ``items`` are the
    :func:`landed_items` if the caller has them already.
    """
    load_id = load_id or uuid.uuid4().hex
    progress = _progress_dir(root, load_id)
    create_tables(spark, root)

    listings = feeds.open_feed(spark, landing, "playlist_listings")
    pages = feeds.open_feed(spark, landing, "track_pages")
    lookups = feeds.open_feed(spark, landing, "artist_lookups")

    wanted = [t for t in schemas.WRITE_ORDER if tables is None or t in tables]
    wanted = [t for t in wanted if not files.path_exists(spark, f"{progress}/{t}.done")]
    written: list[str] = []
    kept_listing = None
    if "playlists" in wanted:
        kept_listing = _stage(spark, feeds.playlist_listings(listings, max_playlists), f"{progress}/listings.parquet", written)
    if items is None and {*wanted} - {"playlists"}:
        # Only what the tables take from the items is shuffled and staged. A restart may ask for other tables.
        fed = [t for t in schemas.WRITE_ORDER if t != "playlists" and (tables is None or t in tables)]
        flat = normalize.flatten_track_items(pages, listings, None, max_playlists, columns=normalize.columns_for(fed))
        items = _stage(spark, flat, f"{progress}/items-{'-'.join(fed)}.parquet", written)

    for done, table in enumerate(wanted):
        if stop_after_writes is not None and done >= stop_after_writes:
            raise LoadStopped(f"stopped before writing {table}")
        rows, order = normalize.offered_rows(table, kept_listing, items, lookups)
        insert_if_absent(spark, rows, root, table, order)
        files.write_text(spark, f"{progress}/{table}.done", table)
    for path in written:  # a load that was stopped left its own; a later one has no claim on them
        files.delete_own(spark, path)
    return table_counts(spark, root, tables)


def table_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row counts of the library tables as (table_name, row_count)."""
    names = [t for t in schemas.TABLE_SCHEMAS if tables is None or t in tables]
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in names
    ]
    return reduce(DataFrame.unionByName, parts)


def keyed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose key columns are all non-null, per table, as (table_name, keyed_rows)."""
    parts = []
    for t, keys in schemas.PRIMARY_KEYS.items():
        cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        parts.append(
            read_table(spark, root, t).agg(F.count_if(cond).alias("keyed_rows")).select(
                F.lit(t).alias("table_name"), "keyed_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def resume_load(
    spark: SparkSession, landing: str, root: str, stop_after_writes: int, max_playlists: int = 30
) -> DataFrame:
    """Run a load that stops after ``stop_after_writes`` table writes, then restart it.

    Returns the keyed row count per table after the restarted load.
    """
    load_id = uuid.uuid4().hex
    try:
        load_library(spark, landing, root, max_playlists, load_id=load_id, stop_after_writes=stop_after_writes)
    except LoadStopped:
        pass
    load_library(spark, landing, root, max_playlists, load_id=load_id)
    return keyed_counts(spark, root)


# ------------------------------------------------ reference statements (DuckDB)


def _counts_sql(count_expr: dict[str, str], col: str) -> str:
    from crateflow.plans import normalize as N

    builds = {
        "artists": N.BUILD_ARTISTS_SQL,
        "albums": N.BUILD_ALBUMS_SQL,
        "tracks": N.BUILD_TRACKS_SQL,
        "playlists": N.BUILD_PLAYLISTS_SQL,
        "playlist_tracks": N.BUILD_PLAYLIST_TRACKS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, ({count_expr[t]})::BIGINT AS {col} FROM ({sql}) b_{t}" for t, sql in builds.items()
    )


LOAD_LIBRARY_SQL = _counts_sql({t: "count(*)" for t in schemas.TABLE_SCHEMAS}, "row_count")

RESUME_LOAD_AFTER_STOP_SQL = _counts_sql(
    {
        t: "count(*) FILTER (WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in keys) + ")"
        for t, keys in schemas.PRIMARY_KEYS.items()
    },
    "keyed_rows",
)
