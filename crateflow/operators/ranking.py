"""Ranking operators that do not funnel every row into one task.

``Window.orderBy`` without ``partitionBy`` moves the whole input to a single
partition. :func:`global_rank` instead counts the rows of each distinct
value, ranks the values range by range in parallel, and joins the ranks back.
Ties share a rank exactly as ``rank()`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateflow.session import stored


def global_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank_position",
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Better means higher when ``descending``; null values rank after all
    others and share one rank. Only distinct values with their counts are
    ranked, in parallel across ``buckets`` ranges, so a value that most rows
    share costs no more than any other.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    rows = stored(df, "ranking")
    values = stored(rows.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")), "ranking-values")
    # Quantile cut points are a bounded list of ``buckets`` numbers.
    v = F.col("_value").cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    found = values.agg(F.percentile_approx(v, probs, 1000)).first()[0] if probs else None
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(found or []))]).cast("array<double>")
    # Bucket 0 holds the best values; nulls come after the last.
    better = F.size(F.filter(cuts, lambda c: c > v if descending else c < v))
    tagged = values.withColumn("_bucket", F.when(v.isNull(), F.lit(buckets + 1)).otherwise(better))
    # At most buckets + 1 rows: the running total runs in one small task.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_bucket").agg(F.sum("_n").alias("_rows")).select(
        "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    order = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()
    before = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tagged.join(F.broadcast(offsets), "_bucket").select(
        "_value", (F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("bigint").alias(rank_col)
    )
    return rows.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def rank_prefix(df: DataFrame, value: str, tie_cols: list[str], limit: int, rank_col: str) -> DataFrame:
    """Rank the first ``limit`` rows by ``value`` descending (ties by ``tie_cols``).

    Every row ranked above one in the prefix is itself in the prefix, so the
    ranks equal those over the whole input while only ``limit`` rows reach
    the final single-task window.
    """
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    top = df.orderBy(*order).limit(limit)
    window = Window.orderBy(F.col(value).desc_nulls_last())
    return top.withColumn(rank_col, F.rank().over(window).cast("bigint")).orderBy(
        F.col(rank_col), *[F.col(c).asc_nulls_first() for c in tie_cols]
    )


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, pos_col: str) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Filtering ``row_number() <= n`` lets Spark add a partial group limit
    before the shuffle, so a hot group sends at most ``n`` rows per input
    partition across the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(pos_col, F.row_number().over(w))
        .filter(F.col(pos_col) <= n)
        .withColumn(pos_col, F.col(pos_col).cast("bigint"))
    )


def tie_hash(key: str) -> Column:
    """The tie-break used with :func:`numbered_top`: a 64-bit hash of ``key``."""
    return F.xxhash64(F.col(key))


def numbered_top(df: DataFrame, value: str, key: str, limit: int, rank_col: str = "r", bucket_rows: int = 200_000) -> DataFrame:
    """The ``limit`` rows with the highest ``value``, numbered 1.. in order.

    Order is ``value`` descending, then :func:`tie_hash` of ``key``, then
    ``key``; ``key`` must be unique. No task sees more than about
    ``bucket_rows`` rows of one value, however many rows share it:

    * a histogram of ``value`` gives each value its count; values whose
      count exceeds ``bucket_rows`` are split into sub-buckets by ranges of
      the tie hash (a monotone cut, so the order is kept);
    * offsets come from a running sum over the non-empty (value,
      sub-bucket) cells, a table far smaller than the input;
    * rows are numbered inside each needed cell and shifted by its offset.
    """
    h = tie_hash(key)
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_hv"))
    hist = hist.select(value, F.greatest(F.lit(1), F.ceil(F.col("_hv") / F.lit(bucket_rows))).cast("bigint").alias("_s"))
    # Map the signed hash onto [0, 1) and cut it into _s equal ranges.
    unit = (h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    sub = F.least(F.floor(unit * F.col("_s")), F.col("_s") - 1).cast("bigint")
    tagged = df.join(hist, value).select("*", h.alias("_h")).withColumn("_sub", sub).drop("_s")
    cells = tagged.groupBy(value, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(value).desc(), F.col("_sub").asc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(value, "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")).filter(
        F.col("_off") < limit
    )
    inner = Window.partitionBy(value, "_sub").orderBy(F.col("_h").asc(), F.col(key).asc())
    return (
        tagged.join(offsets, [value, "_sub"])
        .withColumn(rank_col, (F.col("_off") + F.row_number().over(inner)).cast("bigint"))
        .filter(F.col(rank_col) <= limit)
        .drop("_h", "_sub", "_off")
    )
