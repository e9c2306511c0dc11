"""Landed feeds read as streams, and a runner that drains them.

A feed lands as a folder of Parquet or JSON-lines files, or as one file.
Spark's file stream source watches folders, so a single-file feed is read
as its parent folder filtered to that file name. Every stream carries the
feed's declared schema: a streaming read never infers one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crateflow import schemas
from crateflow.sources import files


def feed_stream(
    spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None, fmt: str | None = None
) -> DataFrame:
    """A streaming DataFrame over the landed files of ``feed`` at ``path``."""
    fmt = fmt or ("json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet")
    reader = spark.readStream.schema(schemas.FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    folder = path.rstrip("/")
    if not files.is_dir(spark, folder):
        reader = reader.option("pathGlobFilter", posixpath.basename(folder))
        folder = posixpath.dirname(folder)
    return reader.json(folder) if fmt == "json" else reader.parquet(folder)


def drain(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything the stream holds now, in micro-batches, then stop.

    ``handle_batch(df, batch_id)`` runs once per micro-batch; progress is
    kept at ``checkpoint``, so draining again after a stop resumes with the
    first unfinished micro-batch and replays it with the same ``batch_id``.
    Handlers therefore write each micro-batch's output to a path named by
    its id, which makes a replay overwrite rather than add.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
