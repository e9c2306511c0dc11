"""The library load, kept current while the three feeds arrive as streams.

Each feed is drained by its own streaming query whose micro-batches are
staged durably under ``work/landed/<feed>/mb=<batch id>`` (a replay
rewrites its own folder). After each micro-batch of track pages, and at
the end if rows were staged since, the tables are refreshed: the rows a load offers are
derived from everything staged so far and the new keys are chosen
first-write-wins by arrival tuple against the stored tables, exactly as
the batch load chooses them. Deriving from all staged rows is what lets a
late page of an earlier run still win over a later run's page that landed
first.

A refresh publishes a new version of each table in the library itself: the
rows stored before the stream began, plus those the staged feeds add. Readers
keep the version they opened. ``work/versions/<table>`` names the version
below the stream's own rows; when another job has updated a table since, that
update becomes the version to add to. As in any second load of the same feeds,
keys it holds are left alone and rows without a key are added again.

A refresh costs one pass over the staged feeds and one copy of the tables; on
a busy stream, refresh every few micro-batches (``refresh_every``) rather than
after each one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crateflow import schemas
from crateflow.library import latest_version, read_folder, versions_path
from crateflow.plans import normalize
from crateflow.plans.load import table_counts
from crateflow.sources import feeds, files
from crateflow.sources.tables import create_tables, new_table_rows, publish_version
from crateflow.streaming.sources import drain, feed_stream

FEED_ORDER = ("playlist_listings", "artist_lookups", "track_pages")


def _staged(spark: SparkSession, work: str, feed: str) -> DataFrame:
    path = f"{work}/landed/{feed}"
    schema = schemas.FEED_SCHEMAS[feed]
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _publish_with(spark: SparkSession, root: str, work: str, table: str, rows: DataFrame, order: list) -> None:
    """Publish ``table`` as its rows from before the stream plus what ``rows`` adds to them."""
    record = f"{work}/versions/{table}"
    number, folder = latest_version(spark, root, table)
    # The record lists the version from before the stream, then the stream's own.
    known = (files.read_text(spark, record) or "").split("\n")
    base = known[0] if folder in known else folder
    name = f"rows-{uuid.uuid4().hex}"
    # Written first: should the job stop after publishing, the version is still known as its own.
    files.write_text(spark, record, "\n".join([base, folder, f"{versions_path(root, table)}/{name}"]))
    before = read_folder(spark, base, table)
    added = new_table_rows(table, rows, before, order)
    publish_version(spark, root, table, before.unionByName(added), after=number, name=name)


def refresh(spark: SparkSession, root: str, work: str, max_playlists: int = 30) -> None:
    """Bring the library at ``root`` to what all feeds staged so far make of it."""
    listings = _staged(spark, work, "playlist_listings")
    lookups = _staged(spark, work, "artist_lookups")
    items = normalize.flatten_track_items(_staged(spark, work, "track_pages"), listings, None, max_playlists)
    # Four tables read the items, which are worked out once.
    folder = f"{work}/items-{uuid.uuid4().hex}"
    items.write.option("compression", "zstd").parquet(folder)
    items = spark.read.schema(items.schema).parquet(folder)
    for table in schemas.WRITE_ORDER:
        rows, order = normalize.offered_rows(table, feeds.playlist_listings(listings, max_playlists), items, lookups)
        _publish_with(spark, root, work, table, rows, order)
    files.delete_own(spark, folder)


def stream_load(
    spark: SparkSession,
    landing: str,
    root: str,
    work: str,
    max_playlists: int = 30,
    max_files_per_trigger: int | None = None,
    refresh_every: int = 1,
) -> DataFrame:
    """Drain the feeds under ``landing`` into the library at ``root``; row counts per table.

    Draining again with the same ``work`` after a stop resumes each feed at
    its first unfinished micro-batch.
    """
    create_tables(spark, root)
    # A marker says whether rows were staged after the last published
    # refresh; it is kept with the staged rows, so it survives a stop.
    pending = f"{work}/PENDING"

    def stage(feed: str, refresh_after: bool):
        def handle(df: DataFrame, batch_id: int) -> None:
            files.write_text(spark, pending, "1")
            # Copies may land in any micro-batch, so a refresh drops them, once it has narrowed the rows.
            df.write.mode("overwrite").option("compression", "zstd").parquet(f"{work}/landed/{feed}/mb={batch_id}")
            if refresh_after and batch_id % refresh_every == 0:
                refresh(spark, root, work, max_playlists)
                files.write_text(spark, pending, "0")

        return handle

    for feed in FEED_ORDER:
        stream = feed_stream(spark, feeds.feed_path(landing, feed), feed, max_files_per_trigger)
        drain(stream, stage(feed, feed == "track_pages"), f"{work}/_checkpoints/{feed}")
    # Listings and lookups drain before pages, so a refresh after the last
    # page micro-batch has already seen every staged row.
    if files.read_text(spark, pending) == "1":
        refresh(spark, root, work, max_playlists)
        files.write_text(spark, pending, "0")
    return table_counts(spark, root)
