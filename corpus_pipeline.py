"""Prepares a training corpus: from raw documents to piece IDs.

Each stage reads what the one before has written. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow.llm.jobs import piece_model_file
from crateflow.llm.line_quality import quality, train_line_model
from crateflow.llm.mixing import mix
from crateflow.llm.pieces import encode_text, load_pieces
from crateflow.llm.repeats import drop_repeats
from crateflow.llm.simhash import drop_near_duplicates
from crateflow.session import stored

#: Target shares of all tokens. Poor text that the quality rules let pass leaves the corpus.
MIX_WEIGHTS = {"good": 0.98, "toxic": 0.02}


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    model = train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality("text", model)["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds too."""
    return drop_repeats(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Uses each document as often as the target weights ask for."""
    return mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), MIX_WEIGHTS, at_most=("toxic",))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece IDs for training."""
    encoded = docs.withColumn("token_ids", encode_text("text", load_pieces(piece_model_file())))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", keep_passages_once),
    ("mixing", mix_domains),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
