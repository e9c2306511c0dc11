"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 majority votes over the hashes of a text's word shingles,
so texts that share most shingles differ in few bits. Fingerprints within the
radius are found without comparing all pairs: each emits every variant that
differs in up to half the radius, and two of them within the radius meet at a
variant between them.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.operators.components import component_roots
from crateflow.session import stored

SEED = 42
#: Shingles whose hash bits are unpacked at a time.
VOTE_BLOCK = 1 << 16


def fingerprint_value(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it holds no word."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    cuts = map(slice, starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), "<u8", count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, VOTE_BLOCK):
        block = hashes[at : at + VOTE_BLOCK]
        votes += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer words than a shingle is hashed whole; a null text, or one without
    words, gets 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_value(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(x, y)``, ``x > y``, that connect all fingerprints ``fp`` within ``max_bits``.

    ``fingerprints`` holds distinct values. All values that emitted the same
    variant lie within ``max_bits`` of each other, so linking them to the
    smallest keeps every connection. Distinct values also bound such a bucket
    by the number of variants, however many documents share a fingerprint.
    ``max_bits`` must be even: with an odd radius a bucket can hold values
    that are one bit too far apart.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = fingerprints.select("fp", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    buckets = variants.groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")).agg(F.collect_list("fp").alias("fps"))
    pairs = buckets.filter(F.size("fps") > 1).select(F.explode("fps").alias("x"), F.array_min("fps").alias("y"))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    return pairs.filter((F.col("x") > F.col("y")) & near).distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ID reachable over links of at most
    ``max_bits`` differing bits. ``fingerprint`` has 16 hexadecimal digits.
    Rows with a null ID take part but never name a component; a component of
    such rows alone has a null ID. Other columns of ``docs`` are not read. An
    empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("fp")), "fingerprints")
    values = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(close_fingerprints(values.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    members = stored(values.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root")), "groups")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ID.

    Repeated rows of that ID count as one document. Rows with a null ID have
    no place in that order and stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    named = docs.join(first, doc_id, "left_semi").dropDuplicates([doc_id])
    return named.unionByName(docs.filter(F.col(doc_id).isNull()))
