"""Statistics kept current while track pages stream in.

* :func:`hourly_fetch_volume` is a Structured Streaming aggregation:
  redelivered pages are dropped by a streaming deduplication on the page
  key, and pages, failed pages and items are counted per one-hour window
  of fetch time. Neither operator has a watermark, so a page counts in its
  hour however late it lands; both states are keyed (by page and by hour)
  and live in the state store, checkpointed with the query.
* :func:`membership_counts` keeps, per playlist, the distinct tracks and
  runs seen on kept pages. Whether a page is kept depends on the pages
  before it, which may land later, so each micro-batch stores its pages
  durably (in folders of consecutive runs) and re-decides only the (run, playlist)
  chains it touched, reading just those runs back. Keeping a page is
  monotone: a page that joins the unbroken prefix of its chain never
  leaves it, so re-deciding a chain only ever adds pairs.

Each micro-batch writes to a folder named by its batch id; a replay after
a stop rewrites that folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow.plans.normalize import usable_track
from crateflow.sources import feeds
from crateflow.streaming.sources import drain, feed_stream

PAGE_KEY = ["batch_id", "playlist_id", "page_no"]


# --------------------------------------------------------- hourly volume


def hourly_volume_stream(pages: DataFrame) -> DataFrame:
    """Per-hour page, failed-page and item counts over a stream of track pages."""
    distinct_pages = pages.dropDuplicates(PAGE_KEY)
    return (
        distinct_pages.groupBy(F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("payload").isNull()).alias("failed_pages"),
            F.sum(feeds.item_count()).alias("items"),
        )
        .select(F.col("w.start").alias("window_start"), "pages", "failed_pages", "items")
    )


def hourly_fetch_volume(
    spark: SparkSession, pages_path: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the track pages at ``pages_path`` and return the hourly counts.

    The streaming aggregation runs in update mode; every micro-batch's
    changed hours are written under ``work/updates/mb=<batch id>``, and the
    current value of an hour is its row from the latest micro-batch.
    """
    updates = f"{work}/updates"

    def handle(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{updates}/mb={batch_id}")

    stream = hourly_volume_stream(feed_stream(spark, pages_path, "track_pages", max_files_per_trigger))
    drain(stream, handle, f"{work}/_checkpoint", output_mode="update", name=None)
    return latest_hourly_volume(spark, work)


def latest_hourly_volume(spark: SparkSession, work: str) -> DataFrame:
    """Current hourly counts from the updates written so far."""
    ups = spark.read.parquet(f"{work}/updates")
    latest = ups.groupBy("window_start").agg(F.max_by(F.struct("pages", "failed_pages", "items"), "mb").alias("v"))
    return latest.select(
        "window_start",
        F.col("v.pages").cast("bigint").alias("pages"),
        F.col("v.failed_pages").cast("bigint").alias("failed_pages"),
        F.col("v.items").cast("bigint").alias("items"),
    )


# ------------------------------------------------------ membership counts


def compact_pages(pages: DataFrame) -> DataFrame:
    """Track pages reduced to what keeping and counting need.

    ``payload`` stays null for failed pages; otherwise it keeps the
    ``next`` link, the number of usable items and their non-null track IDs.
    """
    usable = F.filter("payload.items", lambda it: usable_track(it.getField("track")))
    payload = F.when(
        F.col("payload").isNotNull(),
        F.struct(
            F.col("payload.next").alias("next"),
            F.coalesce(F.size(usable), F.lit(0)).cast("bigint").alias("usable_items"),
            F.coalesce(
                F.filter(F.transform(usable, lambda it: it["track"]["id"]), lambda t: t.isNotNull()),
                F.array().cast("array<string>"),
            ).alias("track_ids"),
        ),
    )
    return pages.select(*PAGE_KEY, payload.alias("payload"))


def membership_counts(
    spark: SparkSession,
    pages_path: str,
    listings: DataFrame,
    work: str,
    max_playlists: int = 30,
    max_files_per_trigger: int | None = None,
    runs_per_folder: int = 64,
) -> DataFrame:
    """Drain the track pages at ``pages_path``; return distinct tracks and runs per playlist.

    ``listings`` (a batch DataFrame) decides which playlists each run keeps.
    That is applied when counting, so pages may land before their listing:
    call again with the same ``work`` once more listings are there. Stored pages are grouped in folders of ``runs_per_folder`` consecutive
    runs; pages land roughly in run order, so a micro-batch touches few.
    """
    seen = f"{work}/pages"
    block = F.floor(F.col("batch_id") / F.lit(runs_per_folder)).cast("bigint")

    def handle(df: DataFrame, batch_id: int) -> None:
        new = compact_pages(df).withColumn("run_block", block).persist()
        # Pages may be delivered again, and appends may repeat on a replay;
        # copies of a page are identical and kept_pages keeps one per page
        # number. One file per folder of consecutive runs keeps the file count low.
        new.repartition("run_block").write.mode("append").partitionBy("run_block").parquet(seen)
        touched = new.select("run_block", "batch_id", "playlist_id").distinct()
        # Joining on the folder column lets Spark read only touched folders.
        # A first batch without pages leaves nothing to infer a schema from.
        stored = spark.read.schema(new.schema).parquet(seen).join(touched, ["run_block", "batch_id", "playlist_id"], "left_semi")
        kept = feeds.kept_pages(stored.drop("run_block"), touched).persist()
        pairs = kept.select("playlist_id", "batch_id", F.explode("payload.track_ids").alias("track_id")).distinct()
        runs = kept.filter(F.col("payload.usable_items") > 0).select("playlist_id", "batch_id").distinct()
        pairs.write.mode("overwrite").parquet(f"{work}/tracks/mb={batch_id}")
        runs.write.mode("overwrite").parquet(f"{work}/runs/mb={batch_id}")
        kept.unpersist()
        new.unpersist()

    drain(feed_stream(spark, pages_path, "track_pages", max_files_per_trigger), handle, f"{work}/_checkpoint")
    return current_membership_counts(spark, listings, work, max_playlists)


def current_membership_counts(spark: SparkSession, listings: DataFrame, work: str, max_playlists: int = 30) -> DataFrame:
    """Distinct tracks and runs per playlist from the pairs written so far, for runs whose listing keeps it."""
    kept = feeds.playlist_listings(listings, max_playlists).select("playlist_id", "batch_id").distinct()

    def listed(name: str) -> DataFrame:
        return spark.read.parquet(f"{work}/{name}").join(kept, ["playlist_id", "batch_id"], "left_semi")

    runs = listed("runs").groupBy("playlist_id").agg(
        F.count_distinct("batch_id").cast("bigint").alias("runs")
    )
    tracks = listed("tracks").groupBy("playlist_id").agg(
        F.count_distinct("track_id").cast("bigint").alias("distinct_tracks")
    )
    return runs.join(tracks, "playlist_id", "left").select(
        "playlist_id", F.coalesce("distinct_tracks", F.lit(0)).cast("bigint").alias("distinct_tracks"), "runs"
    )


# ------------------------------------------------ reference statements (DuckDB)

# Hourly counts over distinct pages, computed in one batch pass.
HOURLY_FETCH_VOLUME_SQL = """
SELECT timezone('UTC', date_trunc('hour', fetched_at)) AS window_start,
       count(*)::BIGINT AS pages,
       (count(*) FILTER (WHERE payload IS NULL))::BIGINT AS failed_pages,
       sum(CASE WHEN payload IS NULL OR payload.items IS NULL THEN 0 ELSE len(payload.items) END)::BIGINT AS items
FROM (SELECT DISTINCT ON (batch_id, playlist_id, page_no) * FROM track_pages) p
GROUP BY 1
"""


def _membership_counts_sql() -> str:
    from crateflow.plans.normalize import FLATTEN_TRACK_ITEMS_SQL

    return f"""
SELECT playlist_id, count(DISTINCT track_id)::BIGINT AS distinct_tracks, count(DISTINCT batch_id)::BIGINT AS runs
FROM ({FLATTEN_TRACK_ITEMS_SQL}) items
GROUP BY playlist_id
"""


MEMBERSHIP_COUNTS_SQL = _membership_counts_sql()
