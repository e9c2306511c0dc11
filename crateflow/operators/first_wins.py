"""First-write-wins deduplication.

``dropDuplicates(keys)`` keeps an arbitrary row per key; loads need the
earliest row by arrival, which must come from the data and never from file
or partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The earliest row of each key by ``order_by``.

    ``row_number() == 1`` lets Spark insert a per-partition group limit ahead
    of the shuffle, so a hot key sends one row per input partition rather
    than all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

