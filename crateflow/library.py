"""A library root: five Parquet tables read with their declared schemas.

A root holds ``artists``, ``albums``, ``tracks``, ``playlists`` and
``playlist_tracks`` as ``<root>/<table>.parquet``. Opening a root reads each
table lazily; nothing is scanned until an action runs. Updates write new
versions of a table beside it, and opening the root picks the last one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crateflow import schemas
from crateflow.sources import files

#: Ending of the files that name a version's folder.
POINTER = ".version"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def versions_path(root: str, table: str) -> str:
    """Folder of the versions that updates have written, and of the pointers that publish them."""
    return f"{root.rstrip('/')}/_{table}.versions"


def pointer_path(root: str, table: str, number: int) -> str:
    return f"{versions_path(root, table)}/{number:010d}{POINTER}"


def latest_version(spark: SparkSession, root: str, table: str) -> tuple[int, str]:
    """Number and folder of the table's last published version.

    A table that was never updated has version 0, in its own folder. Only
    reads: a version without a pointer is one whose update did not finish.
    """
    numbers = [int(n.removesuffix(POINTER)) for n in files.list_names(spark, versions_path(root, table)) if n.endswith(POINTER)]
    if not numbers:
        return 0, table_path(root, table)
    last = max(numbers)
    return last, f"{versions_path(root, table)}/{files.read_text(spark, pointer_path(root, table, last))}"


def read_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(folder)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_folder(spark, latest_version(spark, root, table)[1], table)


@dataclass(frozen=True)
class Library:
    """The five library tables as DataFrames."""

    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    playlists: DataFrame
    playlist_tracks: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to ``spark.sql`` under their own names."""
        for name in schemas.TABLE_SCHEMAS:
            self.table(name).createOrReplaceTempView(prefix + name)


def open_library(spark: SparkSession, root: str) -> Library:
    """Open the five tables under ``root`` with their declared schemas."""
    return Library(**{name: read_table(spark, root, name) for name in schemas.TABLE_SCHEMAS})


def library_from_frames(spark: SparkSession, **frames: DataFrame) -> Library:
    """Build a library from DataFrames; missing tables are empty."""
    tables = {}
    for name, schema in schemas.TABLE_SCHEMAS.items():
        df = frames.get(name)
        tables[name] = df.select(*schema.names) if df is not None else spark.createDataFrame([], schema)
    return Library(**tables)
