"""Similar names equal a comparison of all pairs; misspelt artists are joined and namesakes are not."""

from __future__ import annotations

import random

from crateflow import jobs
from crateflow.functions.text import plain_name_value
from crateflow.library import library_from_frames, open_library
from crateflow.plans.duplicate_artists import duplicate_artists, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar_by_comparison(names: set[str]) -> set[tuple[str, str, int]]:
    pairs = ((a, b, edits(a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= max(len(a), len(b)) // 8)
    return {(a, b, d) for a, b, d in pairs if d <= max(len(a), len(b)) // 8}


def test_similar_names_equal_all_comparisons(spark):
    draw = random.Random(3)
    names = set()
    for size in [5, 7, 8, 9, 15, 16, 17, 23, 24, 25, 33, 41] * 3:  # made-up names and misspellings of them
        name = "".join(draw.choice("abé") for _ in range(size))
        names.add(name)
        for _ in range(6):
            letters = list(name)
            for _ in range(draw.randint(1, size // 8 + 1)):
                at = draw.randrange(len(letters))
                letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "𝄞"])
            names.add("".join(letters))
    names.discard("")
    got = [tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == similar_by_comparison(names)


def test_misspelt_artists_and_namesakes(spark):
    # Made-up artists: one misspelt, one namesake without anything in common, repeated and odd rows.
    artists = [("a1", "Björk  Quartet", "jazz, folk"), ("a2", "bjork quartett", "folk,jazz,Unknown Genre"), ("a3", "BJORK QUARTET ", "Unknown Genre"),
               ("a4", "Nova", "pop"), ("a5", "Novu", "pop"), ("a6", None, "pop"), (None, "Nova", "pop"), ("a7", " ", "pop"), ("a8", "nova", None), ("a8", "nova", "pop"), ("a4", "Nova", "pop")]
    albums = [("l1", "L", None, "a4"), ("l1", "L", None, "a4"), ("l8", "L", None, "a8"), ("l3", "L", None, "a3"), (None, None, None, None)]
    tracks = [("t1", "Übermorgen", "l1", 1, 1, True), ("t2", "ubermorgen", "l8", 1, 1, True), ("t3", "Two", "l1", 1, 1, True), ("t4", " two", "l8", 1, 1, True), ("t4", " two", "l8", 1, 1, True), ("t5", None, "l8", 1, 1, True)]
    lib = library_from_frames(
        spark,
        artists=spark.createDataFrame(artists, "artist_id string, name string, genres string"),
        albums=spark.createDataFrame(albums, "album_id string, name string, release_date string, artist_id string"),
        tracks=spark.createDataFrame(tracks, "track_id string, name string, album_id string, popularity long, duration_ms long, explicit boolean"),
    )
    assert sorted(map(tuple, duplicate_artists(lib).collect())) == [
        ("a1", "a2", 1, 2, 0, True), ("a1", "a3", 0, 0, 0, False), ("a2", "a3", 1, 0, 0, False), ("a4", "a8", 0, 0, 2, True)
    ]


def test_odd_tables(spark, odd):
    rows: dict[str, list] = {}
    for r in open_library(spark, odd).artists.filter("artist_id is not null").collect():
        rows.setdefault(r.artist_id, []).append(((r.name is not None, r.name), (r.genres is not None, r.genres)))
    names = {i: plain_name_value(min(found)[0][1]) for i, found in rows.items()}
    ids: dict[str, list[str]] = {}
    for i, name in names.items():
        if name:
            ids.setdefault(name, []).append(i)
    want = {(*sorted((a, b)), d) for x, y, d in similar_by_comparison(set(ids)) for a in ids[x] for b in ids[y]}
    want |= {(a, b, 0) for same in ids.values() for a in same for b in same if a < b}
    genres = {i: {g.strip() for g in (min(found)[1][1] or "").split(",")} - {"", "Unknown Genre"} for i, found in rows.items()}
    lib = open_library(spark, odd)
    titles: dict[str, set] = {}
    for r in lib.tracks.join(lib.albums.select("album_id", "artist_id"), "album_id").select("artist_id", "name").collect():
        titles.setdefault(r.artist_id, set()).add(plain_name_value(r.name))
    shared = [(a, b, d, len(genres[a] & genres[b]), len((titles.get(a, set()) & titles.get(b, set())) - {None, ""})) for a, b, d in want]
    got = jobs.duplicate_artists(spark, odd).collect()
    assert sorted(map(tuple, got)) == sorted((*pair, pair[3] + pair[4] >= 2) for pair in shared)
