"""Approximate and graph jobs against brute-force answers computed in Python or DuckDB."""

from __future__ import annotations

import math

import numpy as np
from support import duck

from crateflow import jobs
from crateflow.plans.graph import co_credit_weights


def _credit_lists(spark, root):
    items = jobs._credited_items(spark, root).select("track_id", "artists").collect()
    out = []
    for tid, arts in items:
        ids = sorted({a["id"] for a in (arts or []) if a["id"] is not None})
        if ids:
            out.append((tid, ids))
    return out


def test_components_match_union_find(spark, small):
    lists = _credit_lists(spark, small)
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, ids in lists:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r[0]: (r[1], r[2]) for r in jobs.artist_components(spark, small).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, small):
    lists = _credit_lists(spark, small)
    tracks_of: dict[tuple[str, str], set[str]] = {}
    for tid, ids in lists:
        for a in ids:
            for b in ids:
                if a != b and tid is not None:
                    tracks_of.setdefault((a, b), set()).add(tid)
    linked = sorted({a for ids in map(set, (ids for _, ids in lists)) if len(ids) > 1 for a in ids})
    idx = {a: k for k, a in enumerate(linked)}
    n = len(linked)
    w = np.zeros((n, n))
    for (a, b), tracks in tracks_of.items():
        w[idx[a], idx[b]] = len(tracks)
    col = w.sum(axis=0)
    p = np.divide(w, col, out=np.zeros_like(w), where=col > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * p @ r
        nxt += (1 - nxt.sum()) / n
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = dict(jobs.artist_pagerank(spark, small).collect())
    assert set(got) == set(linked)
    assert max(abs(got[a] - r[idx[a]]) / r[idx[a]] for a in linked) < 1e-3


def test_artists_are_linked_by_items_not_by_tracks(spark):
    rows = [("t1", ["A", "B"]), ("t1", ["A", "C"]), ("t1", ["A", "B"]), ("t2", ["B", "A", None]), (None, ["D", "E"]), ("t3", ["F"])]
    items = spark.createDataFrame([(t, [(i,) for i in ids]) for t, ids in rows], "track_id string, artists array<struct<id: string>>")
    weights, linked = co_credit_weights(items)
    assert {(r.a, r.b): r.w for r in weights.collect()} == {("A", "B"): 2, ("B", "A"): 2, ("A", "C"): 1, ("C", "A"): 1}
    assert {r.artist_id for r in linked.collect()} == set("ABCDE")


def test_minhash_finds_every_similar_pair_with_exact_jaccard(spark, small):
    con = duck(small)
    pairs = con.sql(
        """
        WITH s AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks WHERE track_id IS NOT NULL
                   AND track_id IN (SELECT track_id FROM tracks)),
        n AS (SELECT playlist_id, count(*) n FROM s GROUP BY 1),
        p AS (SELECT a.playlist_id pa, b.playlist_id pb, count(*) sh FROM s a JOIN s b
              ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id GROUP BY 1, 2)
        SELECT pa, pb, sh / (na.n + nb.n - sh) FROM p JOIN n na ON na.playlist_id = pa JOIN n nb ON nb.playlist_id = pb
        """
    ).fetchall()
    exact = {(a, b): j for a, b, j in pairs}
    got = {(r[0], r[1]): r[2] for r in jobs.similar_playlists_minhash(spark, small).collect()}
    must = {k for k, j in exact.items() if j >= 0.6}
    assert must <= set(got)
    for k, j in got.items():
        assert abs(exact[k] - j) < 1e-9 and j >= 0.5


def test_approx_distinct_artists_is_exact_for_small_playlists(spark, small):
    con = duck(small)
    want = dict(
        con.sql(
            """SELECT pt.playlist_id, count(DISTINCT al.artist_id) FROM playlist_tracks pt
               JOIN tracks t ON pt.track_id = t.track_id JOIN albums al ON t.album_id = al.album_id
               WHERE al.artist_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = dict(jobs.approx_distinct_artists_per_playlist(spark, small).collect())
    assert got == want


def test_approx_quantiles_are_member_durations_of_right_rank(spark, small):
    con = duck(small)
    values: dict[str, list[int]] = {}
    for p, d in con.sql(
        """SELECT pt.playlist_id, t.duration_ms FROM playlist_tracks pt JOIN tracks t ON pt.track_id = t.track_id
           WHERE t.duration_ms IS NOT NULL"""
    ).fetchall():
        values.setdefault(p, []).append(d)
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_duration_quantiles(spark, small).collect()}
    assert set(got) == set(values)
    for p, v in values.items():
        v.sort()
        n = len(v)
        for q, x in zip((0.5, 0.9), got[p]):
            assert x in v
            lo, hi = v.index(x) + 1, n - v[::-1].index(x)
            target = math.ceil(q * n)
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_heavy_hitters_hold_every_artist_over_one_percent(spark, small):
    con = duck(small)
    total = con.sql("SELECT count(*) FROM artist_lookups WHERE artist_id IS NOT NULL").fetchall()[0][0]
    exact = dict(
        con.sql("SELECT artist_id, count(*) FROM artist_lookups WHERE artist_id IS NOT NULL GROUP BY 1").fetchall()
    )
    got = dict(jobs.approx_top_featured_artists(spark, small).collect())
    assert {a for a, c in exact.items() if c >= 0.01 * total} <= set(got)
    for a, c in got.items():
        assert exact[a] >= 0.009 * total and abs(c - exact[a]) <= 0.001 * total
