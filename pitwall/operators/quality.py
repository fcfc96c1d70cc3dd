"""Input checks: split off rows that cannot be loaded, and count what is wrong."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sinks.tables import overwrite_partitions


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key present, rows with a NULL key) - the second is quarantined."""
    bad = any_null(keys)
    return df.filter(~bad), df.filter(bad)


def first_failed_check(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition is true, else NULL."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def replace_quarantine(bad: DataFrame, path: str, drop_column: str, drop: str) -> None:
    """Put a drop's bad rows in place of those it had before, also when it has none any more.

    An overwrite replaces only partitions that get rows, so each drop has one row
    without values, which ``read_quarantine`` leaves out.
    """
    label = bad.sparkSession.createDataFrame([(drop,)], "label string")
    marker = label.select(*[(F.col("label") if f.name == drop_column else F.lit(None)).cast(f.dataType).alias(f.name) for f in bad.schema])
    overwrite_partitions(bad.unionByName(marker), path, [drop_column])


def read_quarantine(spark: SparkSession, path: str, drop_column: str) -> DataFrame:
    """The bad rows of all drops."""
    rows = spark.read.parquet(path)
    return rows.filter(reduce(or_, [F.col(c).isNotNull() for c in rows.columns if c != drop_column]))
