"""Reports over the landed feeds: what runs fetched, kept and lost, and how
values moved between runs, which first-write-wins loading hides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.plans import normalize
from crateflow.operators.first_wins import first_per_key
from crateflow.session import stored
from crateflow.sources import feeds


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ------------------------------------------------------------- compaction


def compact_feeds(spark: SparkSession, landing: str, out_root: str) -> DataFrame:
    """Write each feed without redelivered copies; report rows in, out and keys.

    Copies are rows identical in every column, payload included. Failed,
    late and stray rows are kept. The compacted feeds keep their schema.
    """
    parts = []
    for feed in feeds.LOADED_FEEDS:
        keys = schemas.FEED_KEYS[feed]
        raw = feeds.open_feed(spark, landing, feed)
        path = feeds.feed_path(out_root, feed)
        raw.dropDuplicates().write.mode("overwrite").parquet(path)
        compacted = feeds.read_feed(spark, path, feed)
        rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = compacted.agg(F.count(F.lit(1)).alias("rows_out"))
        distinct_keys = compacted.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
        # Three one-row aggregates side by side.
        one = F.lit(1).alias("_k")
        parts.append(
            rows_in.select("*", one)
            .join(rows_out.select("*", one), "_k")
            .join(distinct_keys.select("*", one), "_k")
            .select(F.lit(feed).alias("feed"), "rows_in", "rows_out", "distinct_keys")
        )
    return reduce(DataFrame.unionByName, parts)


COMPACT_LANDED_FEEDS_SQL = """
SELECT 'playlist_listings' AS feed, (SELECT count(*) FROM playlist_listings)::BIGINT AS rows_in,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM playlist_listings))::BIGINT AS rows_out,
  (SELECT count(*) FROM (SELECT DISTINCT batch_id FROM playlist_listings))::BIGINT AS distinct_keys
UNION ALL
SELECT 'track_pages', (SELECT count(*) FROM track_pages),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM track_pages)),
  (SELECT count(*) FROM (SELECT DISTINCT batch_id, playlist_id, page_no FROM track_pages))
UNION ALL
SELECT 'artist_lookups', (SELECT count(*) FROM artist_lookups),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM artist_lookups)),
  (SELECT count(*) FROM (SELECT DISTINCT batch_id, artist_id, seq FROM artist_lookups))
"""


# ---------------------------------------------------------- batch report


def batch_fetch_report(listings: DataFrame, pages: DataFrame, lookups: DataFrame, max_playlists: int = 30) -> DataFrame:
    """Per collection run: listed, landed, kept, failed and skipped counts."""
    runs = feeds.drop_redeliveries(listings, "playlist_listings").select(
        "batch_id",
        F.col("payload").isNull().alias("listing_failed"),
        F.when(F.col("payload.items").isNull(), F.lit(0)).otherwise(F.size("payload.items")).cast("bigint").alias(
            "listed"
        ),
    )
    kept_listing = feeds.playlist_listings(listings, max_playlists)
    kept = kept_listing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("kept_playlists"))
    # A page is reduced to its numbers of items before anything is shuffled.
    usable = F.size(F.filter("payload.items", lambda item: normalize.usable_track(item["track"])))
    counts = F.struct(
        F.col("payload.next").alias("next"),
        F.coalesce(usable, F.lit(0)).alias("usable"),
        (F.size(F.coalesce("payload.items", F.array())) - F.coalesce(usable, F.lit(0))).alias("unusable"),
    )
    pages = pages.select("batch_id", "playlist_id", "page_no", F.when(F.col("payload").isNotNull(), counts).alias("payload"))
    landed = (
        feeds.drop_redeliveries(pages, "track_pages")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("pages_landed"),
            F.count_if(F.col("payload").isNull()).alias("pages_failed"),
        )
    )
    kept_pg = feeds.kept_pages(pages, kept_listing)
    # Skipped items count by page: a playlist that is listed twice in a run has its pages once.
    pages_kept = kept_pg.groupBy("batch_id").agg(F.count(F.lit(1)).alias("pages_kept"), F.sum("payload.unusable").alias("items_skipped"))
    listed = kept_pg.join(kept_listing.select("batch_id", "playlist_id"), ["batch_id", "playlist_id"])
    items = listed.groupBy("batch_id").agg(F.sum("payload.usable").alias("items_kept"))
    failed_lookups = (
        feeds.drop_redeliveries(lookups.filter(F.col("payload").isNull()), "artist_lookups")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("lookups_failed"))
    )
    report = runs
    for part in (kept, landed, pages_kept, items, failed_lookups):
        report = report.join(part, "batch_id", "left")
    return report.select(
        "batch_id",
        "listing_failed",
        "listed",
        *[
            _zero(c)
            for c in (
                "kept_playlists",
                "pages_landed",
                "pages_failed",
                "pages_kept",
                "items_kept",
                "items_skipped",
                "lookups_failed",
            )
        ],
    )


def _batch_report_sql() -> str:
    from crateflow.plans.normalize import FLATTEN_TRACK_ITEMS_SQL
    from crateflow.sources.feeds import KEPT_PAGE_KEYS_SQL, READ_PLAYLIST_LISTINGS_SQL

    return f"""
WITH runs AS (SELECT DISTINCT ON (batch_id) batch_id, payload IS NULL AS listing_failed,
                CASE WHEN payload.items IS NULL THEN 0 ELSE len(payload.items) END AS listed
              FROM playlist_listings),
kl AS (SELECT batch_id, count(*) AS n FROM ({READ_PLAYLIST_LISTINGS_SQL}) x GROUP BY batch_id),
pl AS (SELECT batch_id, count(*) AS landed, count(*) FILTER (WHERE failed) AS failed
       FROM (SELECT DISTINCT batch_id, playlist_id, page_no, payload IS NULL AS failed FROM track_pages) p GROUP BY batch_id),
kp AS (SELECT batch_id, count(*) AS n, sum(item_count) AS entries FROM ({KEPT_PAGE_KEYS_SQL}) x GROUP BY batch_id),
kpo AS (SELECT kp2.batch_id, sum(mult.m * kp2.item_count) AS entries
        FROM ({KEPT_PAGE_KEYS_SQL}) kp2
        JOIN (SELECT batch_id, playlist_id, count(*) AS m FROM ({READ_PLAYLIST_LISTINGS_SQL}) y GROUP BY batch_id, playlist_id) mult
          ON kp2.batch_id = mult.batch_id AND kp2.playlist_id = mult.playlist_id
        GROUP BY kp2.batch_id),
it AS (SELECT batch_id, count(*) AS n FROM ({FLATTEN_TRACK_ITEMS_SQL}) z GROUP BY batch_id),
lf AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, artist_id, seq FROM artist_lookups WHERE payload IS NULL) l
       GROUP BY batch_id)
SELECT runs.batch_id, runs.listing_failed, runs.listed::BIGINT AS listed,
       coalesce(kl.n, 0)::BIGINT AS kept_playlists, coalesce(pl.landed, 0)::BIGINT AS pages_landed,
       coalesce(pl.failed, 0)::BIGINT AS pages_failed, coalesce(kp.n, 0)::BIGINT AS pages_kept,
       coalesce(it.n, 0)::BIGINT AS items_kept, (coalesce(kpo.entries, 0) - coalesce(it.n, 0))::BIGINT AS items_skipped,
       coalesce(lf.n, 0)::BIGINT AS lookups_failed
FROM runs
LEFT JOIN kl ON runs.batch_id = kl.batch_id LEFT JOIN pl ON runs.batch_id = pl.batch_id
LEFT JOIN kp ON runs.batch_id = kp.batch_id LEFT JOIN kpo ON runs.batch_id = kpo.batch_id
LEFT JOIN it ON runs.batch_id = it.batch_id LEFT JOIN lf ON runs.batch_id = lf.batch_id
"""


BATCH_FETCH_REPORT_SQL = _batch_report_sql()


# ------------------------------------------------------ popularity history


def track_popularity_history(items: DataFrame) -> DataFrame:
    """How each track's popularity moved across the runs that saw it."""
    arrival = F.struct(*[F.col(c) for c in normalize.ARRIVAL])
    return (
        items.filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("batch_id").alias("runs"),
            F.min_by("popularity", arrival).alias("first_popularity"),
            F.max_by("popularity", arrival).alias("last_popularity"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
    )


def _history_sql() -> str:
    from crateflow.plans.normalize import FLATTEN_TRACK_ITEMS_SQL

    return f"""
WITH i AS (SELECT * FROM ({FLATTEN_TRACK_ITEMS_SQL}) x WHERE track_id IS NOT NULL),
o AS (SELECT track_id, popularity,
        row_number() OVER (PARTITION BY track_id ORDER BY batch_id, playlist_pos, page_no, item_pos) AS r1,
        row_number() OVER (PARTITION BY track_id ORDER BY batch_id DESC, playlist_pos DESC, page_no DESC, item_pos DESC) AS r2
      FROM i)
SELECT g.track_id, g.observations, g.runs, f.popularity AS first_popularity, l.popularity AS last_popularity,
       g.min_popularity, g.max_popularity
FROM (SELECT track_id, count(*)::BIGINT AS observations, count(DISTINCT batch_id)::BIGINT AS runs,
             min(popularity) AS min_popularity, max(popularity) AS max_popularity FROM i GROUP BY track_id) g
JOIN o f ON f.track_id = g.track_id AND f.r1 = 1
JOIN o l ON l.track_id = g.track_id AND l.r2 = 1
"""


TRACK_POPULARITY_HISTORY_SQL = _history_sql()


# ------------------------------------------------------ playlist changes


def playlist_changes_between_runs(listings: DataFrame, pages: DataFrame, max_playlists: int = 30) -> DataFrame:
    """Tracks added and removed between consecutive complete fetches of a playlist.

    A fetch is complete when its kept pages end with a page without a
    ``next`` link. Sets are compared with anti-joins on (playlist, run,
    track), so no playlist's tracks are ever gathered into one row.
    """
    held = stored(feeds.page_tracks(pages, feeds.playlist_listings(listings, max_playlists)), "page-tracks")
    complete = feeds.complete_fetches(held)
    occ = complete.withColumn(
        "previous_batch_id", F.lag("batch_id").over(Window.partitionBy("playlist_id").orderBy("batch_id"))
    )
    sets = held.select("playlist_id", "batch_id", F.explode("track_ids").alias("track_id"))
    sets = sets.filter(F.col("track_id").isNotNull()).distinct()
    sets = sets.join(complete, ["playlist_id", "batch_id"], "left_semi")
    pairs = occ.filter(F.col("previous_batch_id").isNotNull())
    prev_sets = sets.select("playlist_id", F.col("batch_id").alias("previous_batch_id"), "track_id")
    added = (
        sets.join(pairs, ["playlist_id", "batch_id"])
        .join(prev_sets, ["playlist_id", "previous_batch_id", "track_id"], "left_anti")
        .groupBy("playlist_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("added_tracks"))
    )
    removed = (
        prev_sets.join(pairs, ["playlist_id", "previous_batch_id"])
        .join(sets, ["playlist_id", "batch_id", "track_id"], "left_anti")
        .groupBy("playlist_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("removed_tracks"))
    )
    return (
        pairs.join(added, ["playlist_id", "batch_id"], "left")
        .join(removed, ["playlist_id", "batch_id"], "left")
        .select("playlist_id", "batch_id", "previous_batch_id", _zero("added_tracks"), _zero("removed_tracks"))
    )


def _changes_sql() -> str:
    from crateflow.plans.normalize import FLATTEN_TRACK_ITEMS_SQL
    from crateflow.sources.feeds import KEPT_PAGE_KEYS_SQL

    return f"""
WITH kp AS ({KEPT_PAGE_KEYS_SQL}),
pg AS (SELECT DISTINCT ON (batch_id, playlist_id, page_no) batch_id, playlist_id, page_no, payload.next AS nxt FROM track_pages),
lastp AS (SELECT kp.batch_id, kp.playlist_id, max(kp.page_no) AS mx FROM kp GROUP BY 1, 2),
complete AS (SELECT l.batch_id, l.playlist_id FROM lastp l JOIN pg ON pg.batch_id = l.batch_id
             AND pg.playlist_id = l.playlist_id AND pg.page_no = l.mx WHERE pg.nxt IS NULL),
occ AS (SELECT playlist_id, batch_id, lag(batch_id) OVER (PARTITION BY playlist_id ORDER BY batch_id) AS prev FROM complete),
s AS (SELECT DISTINCT playlist_id, batch_id, track_id FROM ({FLATTEN_TRACK_ITEMS_SQL}) i WHERE track_id IS NOT NULL)
SELECT o.playlist_id, o.batch_id, o.prev AS previous_batch_id,
  (SELECT count(*) FROM s a WHERE a.playlist_id = o.playlist_id AND a.batch_id = o.batch_id
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.playlist_id = o.playlist_id AND b.batch_id = o.prev AND b.track_id = a.track_id))::BIGINT AS added_tracks,
  (SELECT count(*) FROM s a WHERE a.playlist_id = o.playlist_id AND a.batch_id = o.prev
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.playlist_id = o.playlist_id AND b.batch_id = o.batch_id AND b.track_id = a.track_id))::BIGINT AS removed_tracks
FROM occ o WHERE o.prev IS NOT NULL
"""


PLAYLIST_CHANGES_BETWEEN_RUNS_SQL = _changes_sql()


# ---------------------------------------------------------- feed growth


def feed_growth_by_month(items: DataFrame) -> DataFrame:
    """Track and first-credited artist IDs seen for the first time, per UTC month.

    ``items`` must carry ``fetched_at`` (flattened with ``keep_artists``).
    """
    zone = items.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("first_seen", zone), "yyyy-MM")

    def firsts(col: str, out: str) -> DataFrame:
        return (
            items.filter(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.min("fetched_at").alias("first_seen"))
            .groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias(out))
        )

    joined = firsts("track_id", "new_tracks").join(firsts("artist_id", "new_artists"), "month", "full")
    return joined.select("month", _zero("new_tracks"), _zero("new_artists"))


def _growth_sql() -> str:
    from crateflow.plans.normalize import FLATTEN_TRACK_ITEMS_SQL

    return f"""
WITH i AS (
  SELECT f.track_id, f.artist_id, p.fetched_at
  FROM ({FLATTEN_TRACK_ITEMS_SQL}) f
  JOIN (SELECT DISTINCT ON (batch_id, playlist_id, page_no) batch_id, playlist_id, page_no, fetched_at FROM track_pages) p
    ON f.batch_id = p.batch_id AND f.playlist_id = p.playlist_id AND f.page_no = p.page_no
),
t AS (SELECT strftime(min(fetched_at) AT TIME ZONE 'UTC', '%Y-%m') AS month FROM i WHERE track_id IS NOT NULL GROUP BY track_id),
a AS (SELECT strftime(min(fetched_at) AT TIME ZONE 'UTC', '%Y-%m') AS month FROM i WHERE artist_id IS NOT NULL GROUP BY artist_id),
tc AS (SELECT month, count(*) AS n FROM t GROUP BY month),
ac AS (SELECT month, count(*) AS n FROM a GROUP BY month)
SELECT coalesce(tc.month, ac.month) AS month, coalesce(tc.n, 0)::BIGINT AS new_tracks, coalesce(ac.n, 0)::BIGINT AS new_artists
FROM tc FULL OUTER JOIN ac ON tc.month = ac.month
"""


FEED_GROWTH_BY_MONTH_SQL = _growth_sql()


# ------------------------------------------------------ genre drift


def artist_genre_drift(lookups: DataFrame) -> DataFrame:
    """Changes of each artist's genre list between the runs that looked it up.

    Each run's first lookup of an artist is the one a load would store;
    failed lookups are skipped, so a change is always between two lists
    the service returned. A row is a run whose list (as stored text)
    differs from the artist's previous successful lookup, with the genres
    it added and dropped, sorted. The window runs per artist over its
    runs, one row per run, never over its items.
    """
    firsts = first_per_key(
        lookups.filter(F.col("artist_id").isNotNull()), ["batch_id", "artist_id"], [F.col("seq").asc()]
    ).filter(F.col("payload").isNotNull())
    genres = F.filter(F.coalesce(F.col("payload.genres"), F.array().cast("array<string>")), lambda g: g.isNotNull())
    listed = firsts.select(
        "artist_id",
        "batch_id",
        F.coalesce(F.array_join(F.col("payload.genres"), ","), F.lit("")).alias("genres"),
        genres.alias("_list"),
    )
    w = Window.partitionBy("artist_id").orderBy("batch_id")
    paired = listed.select(
        "*",
        F.lag("batch_id").over(w).alias("previous_batch_id"),
        F.lag("genres").over(w).alias("previous_genres"),
        F.lag("_list").over(w).alias("_prev_list"),
    )
    return paired.filter(F.col("previous_batch_id").isNotNull() & (F.col("genres") != F.col("previous_genres"))).select(
        "artist_id",
        "batch_id",
        "previous_batch_id",
        "previous_genres",
        "genres",
        F.array_sort(F.array_except("_list", "_prev_list")).alias("genres_added"),
        F.array_sort(F.array_except("_prev_list", "_list")).alias("genres_removed"),
    )


ARTIST_GENRE_DRIFT_SQL = """
WITH f AS (
  SELECT batch_id, artist_id, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, artist_id ORDER BY seq) AS rn
        FROM artist_lookups WHERE artist_id IS NOT NULL) x
  WHERE rn = 1 AND payload IS NOT NULL
),
l AS (
  SELECT artist_id, batch_id, coalesce(array_to_string(payload.genres, ','), '') AS genres,
         list_filter(coalesce(payload.genres, []::VARCHAR[]), lambda g: g IS NOT NULL) AS lst
  FROM f
),
p AS (
  SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(genres) OVER w AS previous_genres, lag(lst) OVER w AS prev_lst
  FROM l WINDOW w AS (PARTITION BY artist_id ORDER BY batch_id)
)
SELECT artist_id, batch_id, previous_batch_id, previous_genres, genres,
       list_sort(list_distinct(list_filter(lst, lambda g: NOT list_contains(prev_lst, g)))) AS genres_added,
       list_sort(list_distinct(list_filter(prev_lst, lambda g: NOT list_contains(lst, g)))) AS genres_removed
FROM p
WHERE previous_batch_id IS NOT NULL AND genres <> previous_genres
"""


# ---------------------------------------------------- playlist renames


def playlist_rename_history(listings: DataFrame, max_playlists: int = 30) -> DataFrame:
    """Runs in which a kept playlist carried a different name than in its previous run.

    Names are compared exactly (case, spaces and accents count) and a null
    name differs from any text. A playlist listed twice in one run takes
    the name at its first position. The window runs per playlist over its
    runs, one row per run.
    """
    kept = feeds.playlist_listings(listings, max_playlists)
    per_run = first_per_key(kept, ["playlist_id", "batch_id"], [F.col("playlist_pos").asc()])
    w = Window.partitionBy("playlist_id").orderBy("batch_id")
    paired = per_run.select(
        "playlist_id",
        "batch_id",
        "name",
        F.lag("batch_id").over(w).alias("previous_batch_id"),
        F.lag("name").over(w).alias("previous_name"),
    )
    return paired.filter(
        F.col("previous_batch_id").isNotNull() & ~F.col("name").eqNullSafe(F.col("previous_name"))
    ).select("playlist_id", "batch_id", "previous_batch_id", "previous_name", "name")


def _rename_sql() -> str:
    return f"""
WITH k AS (
  SELECT playlist_id, batch_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id, batch_id ORDER BY playlist_pos) AS rn
        FROM ({feeds.READ_PLAYLIST_LISTINGS_SQL}) x) y
  WHERE rn = 1
),
p AS (
  SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(name) OVER w AS previous_name
  FROM k WINDOW w AS (PARTITION BY playlist_id ORDER BY batch_id)
)
SELECT playlist_id, batch_id, previous_batch_id, previous_name, name
FROM p WHERE previous_batch_id IS NOT NULL AND name IS DISTINCT FROM previous_name
"""


PLAYLIST_RENAME_HISTORY_SQL = _rename_sql()


# ------------------------------------------------------ what to fetch again


def refetch_worklist(listings: DataFrame, pages: DataFrame, lookups: DataFrame, max_playlists: int = 30) -> DataFrame:
    """What to request again, as (kind, id, batch_id, page_no).

    * ``tracks``: playlists whose latest fetch did not reach a page without a
      ``next`` link, with the first page to request. An earlier complete fetch
      does not help, since the playlist may have changed.
    * ``genres``: artists whose lookups failed in every run. An empty genre
      list is an answer.
    """
    latest = (
        feeds.playlist_listings(listings, max_playlists)
        .filter(F.col("playlist_id").isNotNull())
        .groupBy("playlist_id")
        .agg(F.max("batch_id").alias("batch_id"))
    )
    fetched = feeds.kept_pages(pages, latest).groupBy("batch_id", "playlist_id").agg(
        F.count(F.lit(1)).alias("page_no"), F.bool_or(F.col("payload.next").isNull()).alias("complete")
    )
    tracks = (
        latest.join(fetched, ["batch_id", "playlist_id"], "left")
        .filter(~F.coalesce("complete", F.lit(False)))
        .select(F.lit("tracks").alias("kind"), F.col("playlist_id").alias("id"), "batch_id", _zero("page_no"))
    )
    genres = (
        lookups.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.max("batch_id").alias("batch_id"), F.bool_or(F.col("payload.genres").isNotNull()).alias("answered"))
        .filter(~F.col("answered"))
        .select(F.lit("genres").alias("kind"), F.col("artist_id").alias("id"), "batch_id", F.lit(None).cast("bigint").alias("page_no"))
    )
    return tracks.unionByName(genres)


REFETCH_WORKLIST_SQL = f"""
WITH latest AS (
  SELECT playlist_id, max(batch_id) AS batch_id FROM ({feeds.READ_PLAYLIST_LISTINGS_SQL}) l
  WHERE playlist_id IS NOT NULL GROUP BY playlist_id
),
kept AS ({feeds.KEPT_PAGE_KEYS_SQL}),
ends AS (SELECT DISTINCT batch_id, playlist_id, page_no FROM track_pages WHERE payload IS NOT NULL AND payload.next IS NULL)
SELECT 'tracks' AS kind, playlist_id AS id, batch_id,
       (SELECT count(*) FROM kept k WHERE k.playlist_id = l.playlist_id AND k.batch_id = l.batch_id)::BIGINT AS page_no
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM kept k JOIN ends e USING (batch_id, playlist_id, page_no)
                  WHERE k.playlist_id = l.playlist_id AND k.batch_id = l.batch_id)
UNION ALL
SELECT 'genres', artist_id, max(batch_id), NULL FROM artist_lookups
WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(payload.genres) = 0
"""
