"""Forecasts of track popularity from its course over past runs.

Each track gets a straight line through its readings. A short history says
little about a slope, so slopes shrink towards zero by as much as the whole
table shows to be right: the noise of readings is set against how much the
slopes of tracks truly differ. Everything is a sum per track, combined before
the shuffle, so tracks on every playlist cost no more than others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.plans import normalize

DAY = 86_400_000_000


def day(time: str | Column) -> Column:
    """Days since 1970, with fractions."""
    return F.unix_micros(time) / F.lit(DAY)


@dataclass(frozen=True)
class Trends:
    """Lines of all tracks: ``track_id, last_popularity, middle, level, slope``, and the day of the last reading."""

    lines: DataFrame
    last_day: float

    def expected(self, at: Column) -> Column:
        """The popularity expected on day ``at``, from 0 to 100; for rows joined with ``lines``."""
        line = F.col("level") + F.col("slope") * (at - F.col("middle"))
        return F.greatest(F.lit(0.0), F.least(F.lit(100.0), line))


def fit_trends(items: DataFrame) -> Trends:
    """Fits a line to the readings of each track.

    ``items`` must carry ``fetched_at``. Items without a track ID or a
    popularity are no readings. A track read once, or always at one time, has
    slope 0.
    """
    x, y = day("fetched_at"), F.col("popularity").cast("double")
    readings = items.filter("track_id is not null and popularity is not null")
    sums = readings.groupBy("track_id").agg(
        F.max_by("popularity", F.struct(*normalize.ARRIVAL)).alias("last_popularity"),
        F.max(x).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("middle"),
        F.avg(y).alias("level"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )
    moving = F.col("sxx") > 0
    left_over = F.when(moving & (F.col("n") > 2), F.col("syy") - F.col("sxy") ** 2 / F.col("sxx"))
    total = sums.agg(
        F.max("last").alias("last"),
        F.sum(left_over).alias("left_over"),
        F.sum(F.when(left_over.isNotNull(), F.col("n") - 2)).alias("free"),
        F.sum(F.when(moving, F.col("sxy") ** 2 / F.col("sxx"))).alias("explained"),
        F.count_if(moving).alias("tracks"),
        F.sum("sxx").alias("sxx"),
    ).first()
    noise = (total["left_over"] or 0.0) / (total["free"] or 1)
    spread = ((total["explained"] or 0.0) - total["tracks"] * noise) / (total["sxx"] or 1.0)
    # Without a sign that slopes differ, every track keeps its level.
    slope = F.when(moving, F.col("sxy") / (F.col("sxx") + noise / spread)).otherwise(0.0) if spread > 0 else F.lit(0.0)
    return Trends(sums.select("track_id", "last_popularity", "middle", "level", slope.alias("slope")), total["last"] or 0.0)


def forecast_track_popularity(items: DataFrame, horizon_days: float = 30) -> DataFrame:
    """``track_id, last_popularity, forecast``: popularity expected ``horizon_days`` after the last reading of all."""
    trends = fit_trends(items)
    return trends.lines.select("track_id", "last_popularity", trends.expected(F.lit(trends.last_day + horizon_days)).alias("forecast"))
