"""The popularity forecast against repeating the last value, and on readings made here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crateflow import jobs
from crateflow.plans.forecast import day, fit_trends, forecast_track_popularity
from crateflow.session import stored


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_value_on_withheld_runs(spark, data_dir, scale):
    items = stored(jobs._credited_items(spark, str(data_dir / scale)).drop("artists"), "items").filter("track_id is not null and popularity is not null")
    runs = sorted(r.batch_id for r in items.select("batch_id").distinct().collect())
    first_withheld = runs[-(len(runs) // 5)]
    trends = fit_trends(items.filter(F.col("batch_id") < first_withheld))
    later = items.filter(F.col("batch_id") >= first_withheld).join(trends.lines, "track_id")
    errors = later.agg(F.avg(F.abs(F.col("popularity") - trends.expected(day("fetched_at")))), F.avg(F.abs(F.col("popularity") - F.col("last_popularity")))).first()
    assert errors[0] <= 0.5 * errors[1]


def readings(spark, rows):
    table = [(b, 0, 0, n, t, p, datetime(2024, 1, 1) + timedelta(days=b)) for n, (b, t, p) in enumerate(rows)]
    return spark.createDataFrame(table, "batch_id long, playlist_pos long, page_no long, item_pos long, track_id string, popularity long, fetched_at timestamp")


def test_forecast_of_made_up_readings(spark):
    rising = [(b, "rising", 10 + b) for b in range(0, 60, 10)]
    high = [(b, "high", 50 + b) for b in range(0, 50, 10)]
    rows = [*rising, *high, (50, "once", 33), (3, None, 5), (4, "unread", None)]
    got = {r.track_id: (r.last_popularity, r.forecast) for r in forecast_track_popularity(readings(spark, rows)).collect()}
    assert {*got} == {"rising", "high", "once"}
    assert got["once"] == (33, 33.0) and got["high"] == (90, 100.0)
    assert got["rising"] == (60, pytest.approx(90, abs=1))


def test_forecast_without_readings(spark):
    assert forecast_track_popularity(readings(spark, [(1, "x", 1)]).limit(0)).count() == 0
    assert [tuple(r) for r in forecast_track_popularity(readings(spark, [(1, "x", 7), (9, "x", 7)])).collect()] == [("x", 7, 7.0)]
