"""The recurring job: load new runs, refresh, enforce the keys, fill genres, and publish the result whole.

A release is a library root of its own. Readers find the current one through a
pointer that is renamed into place after everything else is written, so they see
the release before or the new one, never tables of both. A job that stops early
leaves a folder that no pointer names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow.library import POINTER, open_library
from crateflow.plans.load import landed_items, load_library, table_counts
from crateflow.plans.quality import fill_missing_genres
from crateflow.plans.refresh import refresh_library
from crateflow.plans.repair import enforce_constraints
from crateflow.plans.report import exploration_report
from crateflow.sources import files
from crateflow.sources.tables import copy_tables


def _pointers(out: str) -> str:
    return f"{out.rstrip('/')}/_releases"


def current_release(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """Number and library root of the last release under ``out``; 0 and None before the first."""
    numbers = [int(n.removesuffix(POINTER)) for n in files.list_names(spark, _pointers(out)) if n.endswith(POINTER)]
    if not numbers:
        return 0, None
    return max(numbers), f"{out.rstrip('/')}/{files.read_text(spark, f'{_pointers(out)}/{max(numbers):010d}{POINTER}')}"


def _switch(spark: SparkSession, out: str, name: str, after: int) -> None:
    """Make ``name`` the release after number ``after``; raises if another job published one first."""
    pointer, draft = f"{_pointers(out)}/{after + 1:010d}{POINTER}", f"{_pointers(out)}/{name}.draft"
    files.write_text(spark, draft, name)
    if not files.path_exists(spark, pointer):
        files.rename(spark, draft, pointer)
    if files.read_text(spark, pointer) != name:
        raise RuntimeError("another release was published in the meantime; run the job again")


def publish_release(spark: SparkSession, landing: str, root: str, out: str, max_playlists: int = 30) -> DataFrame:
    """Publish the library at ``root``, with the feeds under ``landing``, as a new release under ``out``.

    ``root`` itself is only read. The release holds the five tables without key
    violations or missing genres, ``set_aside`` with the rows that did not fit,
    and ``exploration`` with the standard analyses. Returns one row per table:
    its rows before the job, after loading and after refreshing, those set
    aside, and those published.
    """
    before, _ = current_release(spark, out)
    name = f"release-{uuid.uuid4().hex}"
    release, work = f"{out.rstrip('/')}/{name}", f"{out.rstrip('/')}/{name}/_work"
    copy_tables(spark, root, work)
    stored = table_counts(spark, root).withColumnRenamed("row_count", "stored_rows")
    items = landed_items(spark, landing, max_playlists)
    loaded = load_library(spark, landing, work, max_playlists, items=items).withColumnRenamed("row_count", "loaded_rows")
    refreshed = refresh_library(spark, landing, work, max_playlists, items).select("table_name", F.col("row_count").alias("refreshed_rows"))
    outcomes = enforce_constraints(open_library(spark, work), release)
    kept = F.col("outcome") == "kept"
    judged = outcomes.groupBy("table_name").agg(
        F.sum(F.when(kept, 0).otherwise(F.col("row_count"))).alias("set_aside_rows"), F.sum(F.when(kept, F.col("row_count")).otherwise(0)).alias("published_rows")
    )
    counts = stored.join(loaded, "table_name").join(refreshed, "table_name").join(judged, "table_name", "left")
    counts.na.fill(0).write.parquet(f"{release}/counts")
    fill_missing_genres(spark, release)
    exploration_report(spark, open_library(spark, release), f"{release}/exploration")
    files.delete_own(spark, work)
    _switch(spark, out, name, before)
    return spark.read.schema(counts.schema).parquet(f"{release}/counts")
