"""When playlists took up tracks, how long they kept them, and how popular the tracks were then.

The time at which an item was added comes from a feed of its own, whose
responses match the track pages position by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateflow.operators.first_wins import first_per_key
from crateflow.plans import normalize
from crateflow.session import stored
from crateflow.sources import feeds


def membership_history(listings: DataFrame, pages: DataFrame, additions: DataFrame, max_playlists: int = 30) -> DataFrame:
    """One row per playlist and track that a complete fetch of the playlist ever held.

    * ``added_at``: the earliest time known for any of the track's items there,
      null if a response is missing or too short everywhere;
    * ``first_batch_id``, ``last_batch_id``: the first and last complete fetch
      with the track; it may be absent in between;
    * ``removed_batch_id``: the next complete fetch after the last, null if the
      track is still there;
    * ``days_kept``: from ``added_at`` to the listing of the run that found the
      track gone, or of the last one that still held it.
    """
    held = stored(feeds.page_tracks(pages, feeds.playlist_listings(listings, max_playlists)), "history-pages")
    complete = feeds.complete_fetches(held)
    following = Window.partitionBy("playlist_id").orderBy("batch_id")
    runs = complete.select("playlist_id", "batch_id", F.lead("batch_id").over(following).alias("removed_batch_id"))
    times = feeds.drop_redeliveries(additions, "page_additions").select("batch_id", "playlist_id", "page_no", F.col("payload.items.added_at").alias("times"))
    page = ["batch_id", "playlist_id", "page_no"]
    items = held.join(complete, ["playlist_id", "batch_id"], "left_semi").join(times, page, "left")
    items = items.select("playlist_id", "batch_id", "times", F.posexplode("track_ids").alias("at", "track_id")).filter("track_id is not null")
    seen = items.groupBy("playlist_id", "track_id").agg(
        F.min(F.get("times", F.col("at"))).alias("added_at"), F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
    )
    ended = seen.join(runs.withColumnRenamed("batch_id", "last_batch_id"), ["playlist_id", "last_batch_id"])
    listed = listings.groupBy(F.col("batch_id").alias("until")).agg(F.min("fetched_at").alias("listed_at"))
    dated = ended.withColumn("until", F.coalesce("removed_batch_id", "last_batch_id")).join(listed, "until", "left")
    days = (F.unix_micros("listed_at") - F.unix_micros("added_at")) / F.lit(86_400_000_000)
    return dated.select(
        "playlist_id", "track_id", "added_at", "first_batch_id", "last_batch_id", "removed_batch_id", days.alias("days_kept")
    )


def utc_month(time: str, zone: str):
    return F.date_format(F.to_utc_timestamp(time, zone), "yyyy-MM")


def listening_trend_by_month(history: DataFrame, items: DataFrame) -> DataFrame:
    """Tracks added to playlists per calendar month (UTC), with their artists, new releases and explicit ones.

    ``history`` is a :func:`membership_history`. A track's release date, first
    artist and flag come from its earliest item. ``new_releases`` came out in
    the year in which they were added.
    """
    zone = history.sparkSession.conf.get("spark.sql.session.timeZone")
    firsts = first_per_key(items.filter(F.col("track_id").isNotNull()), ["track_id"], normalize.arrival_order())
    facts = firsts.select("track_id", "release_date", "artist_id", "explicit")
    added = history.filter("added_at is not null").select("track_id", utc_month("added_at", zone).alias("month")).join(facts, "track_id", "left")
    return added.groupBy("month").agg(
        F.count(F.lit(1)).alias("additions"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_if(F.substring("release_date", 1, 4) == F.substring("month", 1, 4)).alias("new_releases"),
        F.count_if("explicit").alias("explicit_additions"),
    )


def popularity_when_added(history: DataFrame, items: DataFrame) -> DataFrame:
    """How popular each track was when a playlist took it up, and now.

    An as-of join: per addition the track's last reading at or before it, of
    any playlist. Readings and additions of a track stand in one line by time.
    The line of a popular track is cut by month, and each month starts with the
    last reading before it, so no task needs the whole of it. ``items`` must
    carry ``fetched_at``.
    """
    arrival = F.struct(*normalize.ARRIVAL)
    readings = items.filter("track_id is not null and popularity is not null").groupBy("track_id", F.col("fetched_at").alias("at"))
    readings = readings.agg(F.max_by("popularity", arrival).alias("popularity"))
    month = F.date_trunc("month", "at").alias("month")
    seen = stored(readings.select("track_id", month, "at", F.struct("at", "popularity").alias("reading")), "popularity-readings")
    months = seen.groupBy("track_id", "month").agg(F.max("reading").alias("last"))
    asked = history.filter("added_at is not null").select("playlist_id", "track_id", F.col("added_at").alias("at"))
    asked = asked.select("playlist_id", "track_id", month, "at")
    # One row per track and month: what was known when the month began, and the track's last reading of all.
    both = months.unionByName(asked.select("track_id", "month", F.lit(None).cast(months.schema["last"].dataType).alias("last")).distinct())
    line = Window.partitionBy("track_id").orderBy("month")
    before = both.groupBy("track_id", "month").agg(F.max("last").alias("last")).select(
        "track_id", "month", F.last("last", True).over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("last").over(Window.partitionBy("track_id")).alias("now"),
    )
    rows = asked.withColumn("reading", F.lit(None).cast(seen.schema["reading"].dataType)).unionByName(
        seen.withColumn("playlist_id", F.lit(None).cast("string"))
    )
    # At the same moment the reading comes first.
    within = Window.partitionBy("track_id", "month").orderBy("at", F.col("reading").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("then", F.last("reading", True).over(within)).filter("reading is null").join(before, ["track_id", "month"], "left")
    then = F.coalesce("then", "before")
    return found.select(
        "playlist_id", "track_id", F.col("at").alias("added_at"), then["popularity"].alias("popularity_then"), then["at"].alias("read_at"),
        F.col("now.popularity").alias("popularity_now"),
    )


# ------------------------------------------------ reference statements (DuckDB)

MEMBERSHIP_HISTORY_SQL = f"""
WITH complete AS MATERIALIZED ({feeds.COMPLETE_FETCHES_SQL}),
kept AS MATERIALIZED ({feeds.KEPT_PAGE_KEYS_SQL}),
pages AS (SELECT DISTINCT ON (batch_id, playlist_id, page_no) * FROM track_pages),
added AS (SELECT DISTINCT ON (batch_id, playlist_id, page_no) * FROM page_additions),
i AS (
  SELECT p.playlist_id, p.batch_id, p.page_no, unnest(p.payload.items) AS item, generate_subscripts(p.payload.items, 1) AS at
  FROM pages p JOIN kept USING (batch_id, playlist_id, page_no) JOIN complete USING (playlist_id, batch_id)),
seen AS (
  SELECT i.playlist_id, i.item.track.id AS track_id, min(a.payload.items[i.at].added_at) AS added_at,
         min(i.batch_id) AS first_batch_id, max(i.batch_id) AS last_batch_id
  FROM i LEFT JOIN added a ON a.batch_id = i.batch_id AND a.playlist_id = i.playlist_id AND a.page_no = i.page_no
  WHERE i.item.track.id IS NOT NULL GROUP BY ALL),
ended AS (
  SELECT s.*, (SELECT min(c.batch_id) FROM complete c WHERE c.playlist_id = s.playlist_id AND c.batch_id > s.last_batch_id) AS removed_batch_id
  FROM seen s)
SELECT e.*, (epoch_us(l.at) - epoch_us(e.added_at)) / 86400000000 AS days_kept
FROM ended e LEFT JOIN (SELECT batch_id, min(fetched_at) AS at FROM playlist_listings GROUP BY batch_id) l
  ON l.batch_id = coalesce(e.removed_batch_id, e.last_batch_id)
"""

LISTENING_TREND_BY_MONTH_SQL = f"""
WITH firsts AS (
  SELECT * FROM ({normalize.FLATTEN_TRACK_ITEMS_SQL}) i WHERE track_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY batch_id, playlist_pos, page_no, item_pos) = 1),
h AS (SELECT track_id, strftime(added_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM ({MEMBERSHIP_HISTORY_SQL}) m WHERE added_at IS NOT NULL)
SELECT month, count(*)::BIGINT AS additions, count(DISTINCT h.track_id)::BIGINT AS tracks, count(DISTINCT artist_id)::BIGINT AS artists,
       count(*) FILTER (WHERE release_date[1:4] = month[1:4])::BIGINT AS new_releases,
       count(*) FILTER (WHERE explicit)::BIGINT AS explicit_additions
FROM h LEFT JOIN firsts f ON f.track_id = h.track_id GROUP BY month
"""

POPULARITY_WHEN_ADDED_SQL = f"""
WITH pages AS (SELECT DISTINCT batch_id, playlist_id, page_no, fetched_at FROM track_pages),
r AS MATERIALIZED (
  SELECT i.track_id, i.popularity, p.fetched_at AS at
  FROM ({normalize.FLATTEN_TRACK_ITEMS_SQL}) i JOIN pages p USING (batch_id, playlist_id, page_no)
  WHERE i.track_id IS NOT NULL AND i.popularity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.track_id, p.fetched_at ORDER BY i.batch_id DESC, i.playlist_pos DESC, i.page_no DESC, i.item_pos DESC) = 1),
h AS MATERIALIZED (SELECT playlist_id, track_id, added_at FROM ({MEMBERSHIP_HISTORY_SQL}) m WHERE added_at IS NOT NULL),
t AS (SELECT h.*, (SELECT max(r.at) FROM r WHERE r.track_id = h.track_id AND r.at <= h.added_at) AS read_at,
             (SELECT max(r.at) FROM r WHERE r.track_id = h.track_id) AS last_at FROM h)
SELECT t.playlist_id, t.track_id, t.added_at, a.popularity AS popularity_then, t.read_at, b.popularity AS popularity_now
FROM t LEFT JOIN r a ON a.track_id = t.track_id AND a.at = t.read_at LEFT JOIN r b ON b.track_id = t.track_id AND b.at = t.last_at
"""
