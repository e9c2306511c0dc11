"""Column expressions shared by the analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size threshold and labels of the playlist size categories.
SHORT_PLAYLIST = "Short Playlist"
LARGE_PLAYLIST = "Large Playlist"

# Popularity tier labels, highest tier first.
TIER_SUPERSTAR = "🔥 Superstar"
TIER_RISING = "⭐ Rising Artist"
TIER_UNDERRATED = "🌱 Underrated Gem"

UNKNOWN_TRACK = "Unknown Track"
UNKNOWN_GENRE = "Unknown Genre"


def size_category(num_tracks: Column, threshold: int = 20) -> Column:
    """'Short Playlist' below the threshold, 'Large Playlist' from it, null for null."""
    return F.when(num_tracks < threshold, F.lit(SHORT_PLAYLIST)).when(
        num_tracks >= threshold, F.lit(LARGE_PLAYLIST)
    )


def popularity_tier(mean: Column, high: float = 80, mid: float = 60) -> Column:
    """Tier label from an unrounded mean; a null mean falls to the lowest tier."""
    return (
        F.when(mean >= high, F.lit(TIER_SUPERSTAR))
        .when(mean >= mid, F.lit(TIER_RISING))
        .otherwise(F.lit(TIER_UNDERRATED))
    )


def year_text(release_date: Column) -> Column:
    """First four characters of a release date, kept as text ('0000' stays)."""
    return F.substring(release_date, 1, 4)


def known_year(release_date: Column) -> Column:
    """The four-digit year prefix as a number, null when unknown or '0000'."""
    prefix = year_text(release_date)
    return F.when(prefix.rlike("^[0-9]{4}$") & (prefix != "0000"), prefix.cast("bigint"))


def known_year_text(release_date: Column) -> Column:
    """The four-digit year prefix as text, null when unknown or '0000'."""
    prefix = year_text(release_date)
    return F.when(prefix.rlike("^[0-9]{4}$") & (prefix != "0000"), prefix)


def genre_list(genres: Column) -> Column:
    """Comma-joined genre text as a list: parts trimmed, empty parts and repeats dropped."""
    parts = F.transform(F.split(genres, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def missing_text(c: Column) -> Column:
    """Null or exactly the empty string; white space is not missing."""
    return c.isNull() | (c == "")


def true_count(c: Column) -> Column:
    """Rows where a boolean is true; null counts as false (0 on no rows)."""
    return F.count_if(F.coalesce(c, F.lit(False)))


def ms_to_minutes(c: Column) -> Column:
    return c / F.lit(60000.0)
