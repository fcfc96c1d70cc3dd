"""Keep one row per key.

``latest_per_key`` is a ``row_number() = 1`` filter over a total order.  Spark
plans it with a partial window-group limit before the shuffle, so repeated rows
of a hot key are cut down on the map side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order_by``; other rows are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_row_in_key", F.row_number().over(w))
              .filter(F.col("_row_in_key") == 1)
              .drop("_row_in_key"))


def total_order(df: DataFrame, first: Sequence[Column]) -> list[Column]:
    """``first`` followed by every column ascending, so the winner is deterministic."""
    return list(first) + [F.col(c).asc_nulls_first() for c in df.columns]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key, the first under ``order_by`` with ties broken by all columns."""
    return latest_per_key(df, keys, total_order(df, order_by))
