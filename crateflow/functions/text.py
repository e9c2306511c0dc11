"""Text normalisation that Spark's built-in functions do not offer.

Spark has no Unicode normalisation function, so name matching uses one
small Arrow-batched pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_name_value(name: str | None) -> str | None:
    """NFC, outer white space removed, inner runs collapsed to one space, lower case."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_value, na_action="ignore")


def normalized_name(c: Column) -> Column:
    """Column form of :func:`normalize_name_value`, evaluated in Arrow batches."""
    return _normalize_names(c)


def plain_name_value(name: str | None) -> str | None:
    """Accents and other marks dropped, lower case, outer white space removed, inner runs collapsed to one space."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name_value, na_action="ignore")


def plain_name(c: Column) -> Column:
    """Column form of :func:`plain_name_value`, evaluated in Arrow batches."""
    return _plain_names(c)
