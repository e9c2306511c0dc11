"""Readers of the landed feeds.

A feed holds one row per web-API response: playlist listings, pages of a
playlist's tracks, artist genre lookups, and when a page's tracks were added. Each is read with its declared
nested schema (Parquet, or JSON lines in ``FAILFAST`` mode, so a row that
does not fit the schema fails the read instead of being guessed at).

Redelivered responses are identical copies of a row with the same
response key, so one copy per key is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.operators.first_wins import first_per_key

#: The feeds from which a load fills the library.
LOADED_FEEDS = ("playlist_listings", "track_pages", "artist_lookups")


def feed_path(landing: str, feed: str) -> str:
    return f"{landing.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str | None = None) -> DataFrame:
    """Read a landed feed with its declared schema.

    ``fmt`` is ``"parquet"`` or ``"json"``; by default it follows the path's
    extension. JSON is read in ``FAILFAST`` mode.
    """
    schema = schemas.FEED_SCHEMAS[feed]
    fmt = fmt or ("json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.parquet(path)


def open_feed(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    return read_feed(spark, feed_path(landing, feed), feed)


def drop_redeliveries(df: DataFrame, feed: str) -> DataFrame:
    """One copy per response key; redelivered copies are identical rows."""
    return df.dropDuplicates(list(schemas.FEED_KEYS[feed]))


# ------------------------------------------------------------ listings


def playlist_listings(listings: DataFrame, max_playlists: int = 30) -> DataFrame:
    """The playlists each collection run keeps: the first ``max_playlists`` listed.

    A failed listing (null payload) keeps none. Fields are copied verbatim.
    """
    runs = drop_redeliveries(listings.filter(F.col("payload").isNotNull()), "playlist_listings")
    items = runs.select("batch_id", F.posexplode("payload.items").alias("playlist_pos", "item"))
    return items.filter(F.col("playlist_pos") < max_playlists).select(
        "batch_id",
        F.col("playlist_pos").cast("bigint").alias("playlist_pos"),
        F.col("item.id").alias("playlist_id"),
        F.col("item.name").alias("name"),
        F.col("item.owner.display_name").alias("owner"),
        F.col("item.tracks.total").alias("num_tracks"),
    )


# --------------------------------------------------------------- pages


def kept_pages(pages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The landed pages a load keeps, with their payload.

    For each kept (batch_id, playlist_id) occurrence, page k is kept when
    pages 0..k all landed, none has a null payload and none of pages
    0..k-1 lacks a ``next`` link. One window over the occurrence decides
    this from the data, never from landing order, and also drops
    redelivered copies (equal page numbers are adjacent in page order).
    """
    occ = occurrences.select("batch_id", "playlist_id").distinct()
    scoped = pages.join(occ, ["batch_id", "playlist_id"], "left_semi")
    occ_w = Window.partitionBy("batch_id", "playlist_id")
    ordered = occ_w.orderBy("page_no")
    failed = F.col("payload").isNull()
    last = F.col("payload").isNotNull() & F.col("payload.next").isNull()
    flagged = scoped.select(
        "*",
        F.dense_rank().over(ordered).alias("_landed"),
        F.lag("page_no").over(ordered).alias("_prev_no"),
        F.min(F.when(failed, F.col("page_no"))).over(occ_w).alias("_first_failed"),
        F.min(F.when(last, F.col("page_no"))).over(occ_w).alias("_first_last"),
    )
    keep = (
        (F.col("page_no") == F.col("_landed") - 1)
        & (F.col("_first_failed").isNull() | (F.col("page_no") < F.col("_first_failed")))
        & (F.col("_first_last").isNull() | (F.col("page_no") <= F.col("_first_last")))
        & (F.col("_prev_no").isNull() | (F.col("_prev_no") != F.col("page_no")))
    )
    return flagged.filter(keep).drop("_landed", "_prev_no", "_first_failed", "_first_last")


def item_count(items_col: str = "payload.items"):
    return F.when(F.col(items_col).isNull(), F.lit(0)).otherwise(F.size(items_col)).cast("bigint")


def track_pages(pages: DataFrame, listings: DataFrame, max_playlists: int = 30) -> DataFrame:
    """One row per kept page with the number of entries it carries."""
    kept = kept_pages(pages, playlist_listings(listings, max_playlists))
    return kept.select("batch_id", "playlist_id", "page_no", item_count().alias("item_count"))


def page_tracks(pages: DataFrame, kept_listing: DataFrame) -> DataFrame:
    """The kept pages as ``track_ids`` in item order, and whether the page ``ends`` its playlist.

    Far narrower than the payloads. Items without a track ID hold their place as null.
    """
    ids = F.transform("payload.items", lambda item: item["track"]["id"])
    # Narrowed before the shuffle that decides which pages are kept.
    narrow = F.when(F.col("payload").isNotNull(), F.struct(F.col("payload.next").alias("next"), ids.alias("track_ids")))
    pages = pages.select("batch_id", "playlist_id", "page_no", narrow.alias("payload"))
    return kept_pages(pages, kept_listing).select(
        "batch_id", "playlist_id", "page_no", F.col("payload.next").isNull().alias("ends"), "payload.track_ids"
    )


def page_ends(pages: DataFrame, kept_listing: DataFrame) -> DataFrame:
    """The kept pages without their items: only whether each ``ends`` its playlist."""
    link = F.when(F.col("payload").isNotNull(), F.struct(F.col("payload.next").alias("next")))
    kept = kept_pages(pages.select("batch_id", "playlist_id", "page_no", link.alias("payload")), kept_listing)
    return kept.select("batch_id", "playlist_id", "page_no", F.col("payload.next").isNull().alias("ends"))


def complete_fetches(held: DataFrame) -> DataFrame:
    """``playlist_id, batch_id`` of the fetches in :func:`page_tracks` or :func:`page_ends` that reached the playlist's end."""
    ends = held.groupBy("playlist_id", "batch_id").agg(F.max_by("ends", "page_no").alias("ends"))
    return ends.filter("ends").drop("ends")


# ------------------------------------------------------------- lookups


def artist_lookups(lookups: DataFrame) -> DataFrame:
    """Each run's first lookup per artist, failed or not, with its genres as stored.

    A failed first lookup stays failed: a later success in the same run
    never repairs it. Genres are comma-joined in list order; '' when none.
    """
    genres = F.col("payload.genres")
    found = lookups.filter(F.col("artist_id").isNotNull()).select(
        "batch_id",
        "artist_id",
        "seq",
        F.when(genres.isNotNull(), F.size(genres)).cast("bigint").alias("genre_count"),
        F.coalesce(F.array_join(genres, ","), F.lit("")).alias("genres"),
    )
    return first_per_key(found, ["batch_id", "artist_id"], [F.col("seq").asc()]).drop("seq")


# ------------------------------------------------ reference statements (DuckDB)

READ_PLAYLIST_LISTINGS_SQL = """
WITH l AS (SELECT DISTINCT ON (batch_id) batch_id, payload FROM playlist_listings WHERE payload IS NOT NULL),
e AS (SELECT batch_id, unnest(payload.items) AS it, generate_subscripts(payload.items, 1) AS pos FROM l)
SELECT batch_id, (pos - 1)::BIGINT AS playlist_pos, it.id AS playlist_id, it.name AS name,
       it.owner.display_name AS owner, it.tracks.total AS num_tracks
FROM e WHERE pos <= 30
"""

# A page is kept when every page from 0 to it landed without failing and no
# earlier page was the last; stated with subqueries instead of windows.
KEPT_PAGE_KEYS_SQL = f"""
WITH kl AS (SELECT DISTINCT batch_id, playlist_id FROM ({READ_PLAYLIST_LISTINGS_SQL}) x),
p AS (
  SELECT DISTINCT t.batch_id, t.playlist_id, t.page_no, t.payload IS NULL AS failed,
         (t.payload IS NOT NULL AND t.payload.next IS NULL) AS last,
         CASE WHEN t.payload IS NULL OR t.payload.items IS NULL THEN 0 ELSE len(t.payload.items) END AS item_count
  FROM track_pages t JOIN kl ON t.batch_id = kl.batch_id AND t.playlist_id = kl.playlist_id
)
SELECT a.batch_id, a.playlist_id, a.page_no, a.item_count::BIGINT AS item_count
FROM p a
WHERE NOT a.failed
  AND (SELECT count(DISTINCT b.page_no) FROM p b
       WHERE b.batch_id = a.batch_id AND b.playlist_id = a.playlist_id
         AND b.page_no BETWEEN 0 AND a.page_no AND NOT b.failed) = a.page_no + 1
  AND NOT EXISTS (SELECT 1 FROM p b WHERE b.batch_id = a.batch_id AND b.playlist_id = a.playlist_id
                  AND b.page_no < a.page_no AND b.last)
"""

READ_TRACK_PAGES_SQL = KEPT_PAGE_KEYS_SQL

COMPLETE_FETCHES_SQL = f"""
SELECT l.playlist_id, l.batch_id
FROM (SELECT batch_id, playlist_id, max(page_no) AS page_no FROM ({KEPT_PAGE_KEYS_SQL}) k GROUP BY 1, 2) l
JOIN (SELECT DISTINCT batch_id, playlist_id, page_no FROM track_pages WHERE payload.next IS NULL) p
  ON p.batch_id = l.batch_id AND p.playlist_id = l.playlist_id AND p.page_no = l.page_no
"""

READ_ARTIST_LOOKUPS_SQL = """
SELECT batch_id, artist_id,
       (CASE WHEN payload.genres IS NOT NULL THEN len(payload.genres) END)::BIGINT AS genre_count,
       coalesce(array_to_string(payload.genres, ','), '') AS genres
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, artist_id ORDER BY seq) AS rn
      FROM artist_lookups WHERE artist_id IS NOT NULL) x
WHERE rn = 1
"""
