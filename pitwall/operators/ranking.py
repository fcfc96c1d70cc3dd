"""Ranking with SQL ``rank()`` semantics: ties share a rank, the next rank skips.

``rank_in_group`` is a plain window per group.  A rank over a whole table would
make Spark move every row into one partition, and so would a group that holds most
rows; ``rank_over_ranges`` counts rows per value and adds up the counts of all better values.  ``top_k_with_ties`` needs no rank at all: a row
has rank <= k exactly when its value is at least the k-th best value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def rank_in_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                  rank_col: str = "rank") -> DataFrame:
    """``rank()`` within each group of ``partition_by``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """``rank()`` by ``value`` over the whole frame, NULL last, without one task holding all rows."""
    return rank_over_ranges(df, [], {value: descending}, rank_col, partitions)


def rank_over_ranges(df: DataFrame, partition_by: Sequence[str], order_by: Mapping[str, bool], rank_col: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """``rank()`` within each group, NULL last, where one group may hold most of the rows.

    ``order_by`` maps columns to whether they are descending.  A row's rank is one more
    than the number of rows of its group with better values.  Rows are counted per distinct
    value first, so ties, however many, are a single row from there on.  The counts are
    dealt by ranges of group and value, so several tasks share a large group, and stored
    once: the totals per range and those inside it then refer to the same boundaries.  The
    frame is read twice and must give the same values both times.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select(*[c for c in df.columns if c != rank_col],
                      F.struct(F.lit(0).alias("all"), *partition_by).alias("_group"), F.struct(*order_by).alias("_value"))
    order = [F.col("_value")[c].desc_nulls_last() if down else F.col("_value")[c].asc_nulls_last() for c, down in order_by.items()]
    counts = (keyed.groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_rows"))
              .repartitionByRange(n, F.col("_group"), *order).withColumn("_part", F.spark_partition_id()).checkpoint())
    # One row per group and range: few, whatever the data size.
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("_group", "_part").agg(F.sum("_rows").alias("_rows"))
               .select("_group", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    better = Window.partitionBy("_group", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.withColumn("_inside", F.coalesce(F.sum("_rows").over(better), F.lit(0))).join(offsets, ["_group", "_part"])
             .select("_group", "_value", (F.col("_before") + F.col("_inside") + 1).cast("int").alias(rank_col)))
    return keyed.join(ranks, ["_group", "_value"]).drop("_group", "_value")


def kth_best_value(df: DataFrame, value: str, k: int, descending: bool = True):
    """The k-th best non-NULL value counting duplicates.

    With fewer than k rows it is the worst value, since every row then ranks
    within k; with no rows it is None.  Spark computes it with a per-partition
    top-k and merges at most k x partitions rows, so it scales with k, not with
    the data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    best = df.filter(F.col(value).isNotNull()).select(value).orderBy(order).limit(k)
    edge = F.min(value) if descending else F.max(value)
    return best.agg(edge.alias("edge")).first()["edge"]


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` is at most k; ties can return more than k."""
    edge = kth_best_value(df, value, k, descending)
    if edge is None:
        return df.filter(F.lit(False))
    cond = F.col(value) >= F.lit(edge) if descending else F.col(value) <= F.lit(edge)
    return df.filter(cond)
