"""Parallel numbering of the top rows against a sort in Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crateflow.operators.ranking import global_rank, numbered_top


@pytest.mark.parametrize("limit", [1, 7, 60, 500])
def test_numbered_top_matches_a_full_sort_with_hot_values(spark, limit):
    # Made-up keys; one value is held by most rows, as a hot value would be.
    rows = [(f"k{i:04d}", 1 if i % 5 else (i % 17)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, value long")
    hashed = {k: h for k, h in df.select("key", F.xxhash64("key")).collect()}
    want = sorted(rows, key=lambda r: (-r[1], hashed[r[0]], r[0]))[:limit]
    got = numbered_top(df, "value", "key", limit, bucket_rows=3).select("r", "key", "value").collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == [(i + 1, k, v) for i, (k, v) in enumerate(want)]


@pytest.mark.parametrize("descending", [True, False])
def test_global_rank_matches_rank_where_most_rows_share_a_value(spark, descending):
    # Made-up values: one on most rows, some nulls, the rest spread out.
    rows = [(i, None if i % 11 == 0 else 5.0 if i % 4 else i / 7) for i in range(500)]
    df = spark.createDataFrame(rows, "key long, value double")
    got = {r.key: r.place for r in global_rank(df, "value", "place", descending, buckets=5).collect()}
    known = [v for _, v in rows if v is not None]
    for key, v in rows:
        better = len(known) if v is None else sum(w > v if descending else w < v for w in known)
        assert got[key] == better + 1
    assert len(got) == len(rows)


def test_global_rank_of_an_empty_table_is_empty(spark):
    assert global_rank(spark.createDataFrame([], "value double"), "value").count() == 0
