"""Session settings and the shared working folder.

Jobs that write intermediate tables (loads, checkpoints, streaming state)
place them under the folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes written state with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; a cluster's own values win where already set.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "crateflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A session with a local master may run without the setting; it then gets a
    temporary folder of its own. On a cluster a missing setting raises: data
    written to a machine-local folder is lost with the executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can read and write")
        path = tempfile.mkdtemp(prefix="crateflow-")
        spark.sparkContext.setCheckpointDir(path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/crateflow/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage at the cost of one write. Unlike ``DataFrame.checkpoint``
    it runs the plan once, and columns can still be pruned when it is read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
