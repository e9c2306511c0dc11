"""Sketch-based operators: MinHash signatures and banded candidate search.

Approximate distinct counts and quantiles use Spark's built-in mergeable
sketches (theta and KLL), which aggregate partially on each executor and
merge small fixed-size states in the shuffle, so their cost per group does
not grow with the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, num_hashes: int, seed: int = 17) -> DataFrame:
    """One row per set with ``num_hashes`` MinHash values in an array ``sig``.

    Hash i of an item is ``xxhash64(seed + i, item)``; the signature value is
    its minimum over the set. All minima are ordinary partial aggregates.
    """
    mins = [F.min(F.xxhash64(F.lit(seed + i), F.col(item_col))).alias(f"_h{i}") for i in range(num_hashes)]
    agg = members.groupBy(set_col).agg(*mins)
    return agg.select(set_col, F.array(*[F.col(f"_h{i}") for i in range(num_hashes)]).alias("sig"))


def lsh_candidates(signatures: DataFrame, set_col: str, bands: int, rows: int) -> DataFrame:
    """Candidate pairs ``a < b`` whose signatures agree on all rows of some band.

    A pair with Jaccard similarity J becomes a candidate with probability
    ``1 - (1 - J**rows) ** bands``.
    """
    banded = signatures.select(
        set_col,
        F.posexplode(
            F.array(
                *[F.xxhash64(*[F.col("sig")[b * rows + r] for r in range(rows)]) for b in range(bands)]
            )
        ).alias("band", "bucket"),
    )
    left = banded.select("band", "bucket", F.col(set_col).alias("a"))
    right = banded.select("band", "bucket", F.col(set_col).alias("b"))
    return left.join(right, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
