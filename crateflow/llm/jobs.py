"""The corpus operators as jobs over a folder of tables.

Each takes ``(spark, root)``; ``root`` holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet. Tokenizer jobs read their vocabulary
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow.llm.filter_audit import document_filters, filter_interactions
from crateflow.llm.license_scan import scan_licenses
from crateflow.llm.line_quality import quality, train_line_model
from crateflow.llm.mixing import mixing_rates
from crateflow.llm.nearest import nearest_neighbours
from crateflow.llm.packing import pack_documents
from crateflow.llm.pieces import decode_ids, encode_text, load_pieces
from crateflow.llm.repeats import repeated_passages
from crateflow.llm.sharding import balanced_shards
from crateflow.llm.simhash import near_duplicate_groups
from crateflow.llm.token_counts import PieceCounter, model_pieces, token_counts
from crateflow.llm.warc import derive_records

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: The token that ends each packed document.
END_TOKEN = 2
#: Target shares of the corpus by domain.
MIX_WEIGHTS = {"good": 0.85, "poor": 0.14, "toxic": 0.01}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that documents state, with their lines and wording."""
    return scan_licenses(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, root, "embeddings"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece IDs of every document, and whether decoding them gives its text back."""
    model = load_pieces(piece_model_file())
    docs = _table(spark, root, "documents").select("doc_id", "text")
    encoded = docs.withColumn("token_ids", encode_text("text", model))
    same = decode_ids("token_ids", model) == F.col("text")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("restored"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document, and whether it is kept."""
    docs = _table(spark, root, "documents")
    model = train_line_model(docs, _table(spark, root, "labels"))
    return docs.select("doc_id", quality("text", model).alias("q")).select("doc_id", "q.*")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    counter = PieceCounter(model_pieces(piece_model_file()))
    docs = _table(spark, root, "documents")
    return docs.select("doc_id", token_counts("text", counter).alias("t")).select("doc_id", "t.*")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return repeated_passages(_table(spark, root, "documents"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that domains reach their target shares."""
    return mixing_rates(_table(spark, root, "documents"), _table(spark, root, "labels"), MIX_WEIGHTS)


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text WARC records of every page."""
    return derive_records(_table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard out of 40, and a place in it, for every document."""
    rows = balanced_shards(_table(spark, root, "documents"), shards=40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    rows = document_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "capitals", "symbols", "copy")), strict=True))
    labels = {"good": F.col("good"), "toxic": F.col("toxic")}
    return filter_interactions(rows, F.coalesce("source", F.lit("")), filters, labels)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    pieces = pack_documents(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), 4096, END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
