"""Outages of the service, from failed responses in all feeds as they stream in.

Each feed's stream appends its failures to a table; Spark's file sink commits
every micro-batch once, so a restart neither loses nor doubles one. Failures
are few, and outages are worked out from that table whenever they are asked for.
So a response that lands very late still counts, and can join two outages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.sources.feeds import feed_path
from crateflow.streaming.sources import feed_stream

#: The report's column for each feed's failures.
COUNTS = {
    "playlist_listings": "failed_listings",
    "track_pages": "failed_pages",
    "artist_lookups": "failed_lookups",
    "page_additions": "failed_additions",
}
FAILURE = "feed string, batch_id long, response string, fetched_at timestamp"
#: A failure so long after the one before begins another outage.
GAP_MINUTES = 10


def failures(rows: DataFrame, feed: str) -> DataFrame:
    """Failed responses of a feed; lookups without an artist always fail and don't count."""
    keys = schemas.FEED_KEYS[feed]
    failed = rows.filter(F.col("payload").isNull())
    if feed == "artist_lookups":
        failed = failed.filter(F.col("artist_id").isNotNull())
    return failed.select(F.lit(feed).alias("feed"), "batch_id", F.to_json(F.struct(*keys)).alias("response"), "fetched_at")


def outages(failed: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Longest series of failures less than ``gap_minutes`` apart, over all feeds and runs.

    Series are first found within each day. Only those at the edge of a day can
    go on in the next, at most two a day, and one small window joins them.
    """
    once = failed.dropDuplicates(["feed", "response"])
    gap = F.expr(f"interval {gap_minutes} minutes")
    # Spark's sessions also take in a row that comes just when they end.
    session = F.session_window("fetched_at", f"{gap_minutes * 60_000_000 - 1} microseconds")
    counts = [F.count_if(F.col("feed") == feed).alias(name) for feed, name in COUNTS.items()]
    days = once.groupBy(F.date_trunc("day", "fetched_at").alias("day"), session).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"), *counts, F.collect_set("batch_id").alias("batches")
    )
    at_edge = (F.col("started_at") < F.col("day") + gap) | (F.col("ended_at") >= F.col("day") + F.expr("interval 1 day") - gap)
    whole, edges = days.filter(~at_edge), days.filter(at_edge)
    line = Window.orderBy("started_at")
    fresh = F.coalesce(F.col("started_at") >= F.lag("ended_at").over(line) + gap, F.lit(True)).cast("int")
    numbered = edges.withColumn("fresh", fresh).withColumn("outage", F.sum("fresh").over(line))
    joined = numbered.groupBy("outage").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in COUNTS.values()),
        F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"),
    )
    columns = ["started_at", "ended_at", *COUNTS.values()]
    return whole.select(*columns, "batches").unionByName(joined.select(*columns, "batches")).select(*columns, F.size("batches").cast("long").alias("runs"))


def stream_fetch_outages(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the four feeds under ``landing`` and return the outages in all that has arrived so far.

    Draining again with the same ``work`` continues after what was read before.
    """
    for feed in COUNTS:
        stream = failures(feed_stream(spark, feed_path(landing, feed), feed, max_files_per_trigger), feed)
        sink = stream.writeStream.format("parquet").option("path", f"{work}/failures/{feed}").option("checkpointLocation", f"{work}/_checkpoints/{feed}")
        sink.trigger(availableNow=True).start().awaitTermination()
    landed = [spark.read.schema(FAILURE).parquet(f"{work}/failures/{feed}") for feed in COUNTS]
    return outages(reduce(DataFrame.unionByName, landed))


# ------------------------------------------------ reference statement (DuckDB)

FETCH_OUTAGES_SQL = """
WITH f AS (
  SELECT DISTINCT 'l' AS feed, batch_id, NULL AS id, NULL AS no, fetched_at FROM playlist_listings WHERE payload IS NULL
  UNION ALL SELECT DISTINCT 'p', batch_id, playlist_id, page_no, fetched_at FROM track_pages WHERE payload IS NULL
  UNION ALL SELECT DISTINCT 'a', batch_id, artist_id, seq, fetched_at FROM artist_lookups WHERE payload IS NULL AND artist_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'd', batch_id, playlist_id, page_no, fetched_at FROM page_additions WHERE payload IS NULL),
s AS (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) >= INTERVAL 10 MINUTE, true) AS fresh FROM f),
o AS (SELECT *, sum(fresh::INT) OVER (ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS outage FROM s)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) FILTER (WHERE feed = 'l')::BIGINT AS failed_listings,
       count(*) FILTER (WHERE feed = 'p')::BIGINT AS failed_pages, count(*) FILTER (WHERE feed = 'a')::BIGINT AS failed_lookups,
       count(*) FILTER (WHERE feed = 'd')::BIGINT AS failed_additions, count(DISTINCT batch_id)::BIGINT AS runs
FROM o GROUP BY outage
"""
