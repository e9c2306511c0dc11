"""Nearest neighbours by cross-polytope hashing.

Vectors are turned by pseudo-random rotations (sign flips and fast Hadamard
transforms) and hashed to the nearest signed axis. Close vectors tend to share
an axis. Each query also looks at the next-nearest axes, and everything found
is ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateflow.session import stored

#: Queries that are compared with all rows at a time, where hashing found too few.
SCAN_QUERIES = 2048
#: Rows of one bucket that a task compares with the bucket's queries at a time.
PIECE_ROWS = 20_000
#: Queries whose exact neighbours tell how large the buckets must be.
SAMPLE_QUERIES = 200
FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``tables`` hash functions for vectors of ``dimensions`` components and at most ``longest`` length.

    ``axes`` lists how many rotated axes each part of a hash chooses from.
    """

    dimensions: int
    longest: float
    tables: int
    axes: tuple[int, ...]
    seed: int = 11

    @staticmethod
    def sized(dimensions: int, longest: float, rows: int, tables: int, bucket_rows: int) -> CrossPolytopeHash:
        """Hashes with as many values as ``rows`` need for about ``bucket_rows`` rows a bucket."""
        width, wanted, axes = 1 << dimensions.bit_length(), rows / bucket_rows, []
        while wanted > 1.5:
            axes.append(min(width, max(1, round(wanted / 2))))
            wanted /= 2 * axes[-1]
        return CrossPolytopeHash(dimensions, longest, tables, tuple(axes))

    def _raised(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose angles order candidates by inner product: one more component makes up for length."""
        width = 1 << self.dimensions.bit_length()
        out = np.zeros((len(x), width))
        out[:, : self.dimensions] = x / (np.linalg.norm(x, axis=1, keepdims=True) if query else self.longest)
        if not query:
            out[:, self.dimensions] = np.sqrt(np.maximum(0, 1 - (out**2).sum(axis=1)))
        return out

    def buckets(self, x: np.ndarray, query: bool, probes: int = 1) -> np.ndarray:
        """Bucket numbers by row, table and probe, the likeliest first."""
        raised = self._raised(x, query)
        random = np.random.default_rng(self.seed)
        out = []
        for table in range(self.tables):
            code = np.zeros((len(x), 1), np.int64)
            loss = np.zeros((len(x), 1))
            for axes in self.axes:
                turned = raised
                for _ in range(3):
                    turned = hadamard(turned * random.choice([-1.0, 1.0], raised.shape[1]))
                signed = np.hstack([turned[:, :axes], -turned[:, :axes]])
                few = min(probes, signed.shape[1])
                best = np.argsort(-signed, axis=1, kind="stable")[:, :few]
                value = np.take_along_axis(signed, best, axis=1)
                loss = (loss[:, :, None] + (value[:, :1] - value)[:, None, :] ** 2).reshape(len(x), -1)
                code = (code[:, :, None] * (2 * axes) + best[:, None, :]).reshape(len(x), -1)
                order = np.argsort(loss, axis=1, kind="stable")[:, :probes]
                loss, code = np.take_along_axis(loss, order, axis=1), np.take_along_axis(code, order, axis=1)
            out.append(code * self.tables + table)
        return np.stack(out, axis=1)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product for each query, itself left out; ties to smaller IDs."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    scores = queries @ rows.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > 4 * k:
        # All that score at least as well as the k-th best take part, so that ties are settled by ID.
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        at, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        at, column = np.nonzero(scores > -np.inf)
    found = pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[column], "score": scores[at, column]})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id", sort=False).head(k)


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` where the vector is whole, finite and not zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.filter(F.col("vec_id").isNotNull() & F.forall("v", fine) & F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id"])


def scan_nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact search: every query against every row, a block of queries at a time."""
    blocks = max(1, -(-queries.count() // SCAN_QUERIES))
    out = rows.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        some = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(some):
            ids, asked = some["vec_id"].to_numpy(), matrix(some["v"])

            def compare(batches: Iterator[pd.DataFrame], ids=ids, asked=asked) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    yield best_pairs(ids, asked, batch["vec_id"].to_numpy(), matrix(batch["v"]), k)

            out = out.unionByName(rows.mapInPandas(compare, FOUND))
    return out


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def fitting_hash(
    rows: DataFrame, queries: DataFrame, k: int, dimensions: int, longest: float, tables: int, probes: int, bucket_rows: int, recall: float
) -> CrossPolytopeHash:
    """Hashes with which queries find at least ``recall`` of their neighbours.

    The more buckets there are, the smaller a part of them the same probes
    reach. So buckets are doubled in size until a sample of queries, compared
    with all rows, finds enough.
    """
    count, sample = rows.count(), None
    while True:
        hashing = CrossPolytopeHash.sized(dimensions, longest, count, tables, bucket_rows)
        if np.prod([2.0 * axes for axes in hashing.axes]) <= probes:
            return hashing
        if sample is None:
            asked = stored(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES), "sample")
            nearest = _top(scan_nearest(rows, asked, k), k).select("query_id", "vec_id").join(rows, "vec_id").select("query_id", "v").toPandas()
            sample = asked.toPandas()
            if nearest.empty:
                return hashing
            owner = pd.Index(sample["vec_id"]).get_indexer(nearest["query_id"])
        probed = hashing.buckets(matrix(sample["v"]), True, probes)[owner]
        if (probed == hashing.buckets(matrix(nearest["v"]), False)).any(axis=(1, 2)).mean() >= recall:
            return hashing
        bucket_rows *= 2


def nearest_neighbours(
    table: DataFrame,
    every: int = 20,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tables: int = 6,
    probes: int = 12,
    bucket_rows: int = 400,
    recall: float = 0.95,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Queries are the rows whose ID is divisible by ``every``; each is compared
    with all other rows. Nearness is the inner product in double precision.
    Vectors that are null, zero, or hold null or non-finite components take no
    part. Vectors are compared with those that have as many components. Of
    equal vectors only the ``k + 1`` smallest IDs are searched, since no other
    can be among the nearest. A query for which hashing finds fewer than ``k``
    rows is compared with all of them. Buckets hold about ``bucket_rows`` rows,
    or more where a sample of queries would find less than ``recall`` of the
    nearest.
    """
    whole = stored(usable_vectors(table, vec_id, vector), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    kinds = whole.groupBy(F.size("v").alias("d")).agg(F.max(square).alias("square"), F.count("*").alias("n")).orderBy("d").collect()
    found = table.sparkSession.createDataFrame([], FOUND)
    few = [kind.d for kind in kinds if kind.n <= bucket_rows]
    if few:
        found = found.unionByName(_compare_all(whole.filter(F.size("v").isin(few)), every, k))
    for kind in kinds:
        if kind.n > bucket_rows:
            alike = whole.filter(F.size("v") == kind.d)
            found = found.unionByName(_search(alike, every, k, kind.d, float(kind.square) ** 0.5, tables, probes, bucket_rows, recall))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _compare_all(whole: DataFrame, every: int, k: int) -> DataFrame:
    """Exact search among the few vectors of each number of components."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["v"])
        asked = ids % every == 0
        if not asked.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_pairs(ids[asked], vectors[asked], ids, vectors, k)

    return whole.groupBy(F.size("v")).applyInPandas(compare, FOUND)


def _search(
    whole: DataFrame, every: int, k: int, dimensions: int, longest: float, tables: int, probes: int, bucket_rows: int, recall: float
) -> DataFrame:
    """Rows of ``FOUND`` for vectors that all have ``dimensions`` components."""
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    rows = stored(whole.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("vec_id", "v"), "vectors")
    queries = whole.filter(F.col("vec_id") % every == 0)
    hashing = fitting_hash(rows, queries, k, dimensions, longest, tables, probes, bucket_rows, recall)

    def placed(query: bool):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    codes = hashing.buckets(matrix(batch["v"]), query, probes if query else 1)
                    each = codes.shape[1] * codes.shape[2]
                    yield batch.loc[batch.index.repeat(each)].assign(bucket=codes.ravel())

        return place

    schema = "vec_id long, v array<double>, bucket long"
    filed = stored(rows.mapInPandas(placed(False), schema), "buckets")
    asked = queries.mapInPandas(placed(True), schema)
    # A crowded bucket is cut into pieces; each meets all of the bucket's queries.
    pieces = filed.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(PIECE_ROWS)).cast("int").alias("pieces"))
    filed = filed.join(pieces, "bucket").withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")).drop("pieces")
    asked = asked.join(pieces, "bucket").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        parts = []
        for at in range(0, len(left), SCAN_QUERIES):
            some = left.iloc[at : at + SCAN_QUERIES]
            parts.append(best_pairs(some["vec_id"].to_numpy(), matrix(some["v"]), right["vec_id"].to_numpy(), matrix(right["v"]), k))
        return pd.concat(parts)

    met = asked.groupBy("bucket", "piece").cogroup(filed.groupBy("bucket", "piece")).applyInPandas(compare, FOUND)
    found = stored(_top(met, k), "found").drop("rank")
    full = found.groupBy("query_id").agg(F.count("*").alias("found")).filter(F.col("found") >= k)
    short = stored(queries.join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"), "short")
    return found.unionByName(scan_nearest(rows, short, k))
