"""Read the raw racing feed.

The feed is a folder holding one Parquet table per dataset
(``raw_circuits.parquet`` ... ``raw_qualifying.parquet``) or, where there is none, the
dataset's CSV or JSON files with one folder per drop (``circuits/file_date=2021-03-21/``).
Each row carries the ``file_date`` of the drop it came in.  Readers apply the fixed feed schema, so
a drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import DATASETS, FILE_DATE, with_file_date
from pitwall.sinks.tables import path_exists
from pitwall.sources.files import read_feed_files

FILE_DATE_ONLY = T.StructType([FILE_DATE])
_DROP_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_drop_date(file_date: str) -> str:
    """Return ``file_date`` if it is a real ``yyyy-MM-dd`` date, else raise."""
    if not isinstance(file_date, str) or not _DROP_DATE.fullmatch(file_date):
        raise ValueError(f"drop date must be yyyy-MM-dd, got {file_date!r}")
    _dt.date.fromisoformat(file_date)
    return file_date


def raw_path(feed_dir: str, dataset: str) -> str:
    return f"{feed_dir.rstrip('/')}/{DATASETS[dataset].raw_table}.parquet"


def read_raw(spark: SparkSession, feed_dir: str, dataset: str) -> DataFrame:
    """All drops of one raw dataset under its fixed schema."""
    schema, path = with_file_date(DATASETS[dataset].raw_schema), raw_path(feed_dir, dataset)
    if not path_exists(spark, path, schema) and path_exists(spark, f"{feed_dir.rstrip('/')}/{dataset}", schema):
        return read_feed_files(spark, feed_dir, dataset, schema)
    return spark.read.schema(schema).parquet(path)


def read_drop(spark: SparkSession, feed_dir: str, dataset: str, file_date: str) -> DataFrame:
    """The rows of one drop; the filter reaches the Parquet scan."""
    validate_drop_date(file_date)
    return read_raw(spark, feed_dir, dataset).filter(F.col("file_date") == F.lit(file_date))


def read_up_to(spark: SparkSession, feed_dir: str, dataset: str, file_date: str | None) -> DataFrame:
    """The rows of every drop up to and including ``file_date`` (all drops when None)."""
    df = read_raw(spark, feed_dir, dataset)
    if file_date is None:
        return df
    validate_drop_date(file_date)
    return df.filter(F.col("file_date") <= F.lit(file_date))


def drop_dates(spark: SparkSession, feed_dir: str) -> list[str]:
    """The distinct drop dates of the feed, ascending.

    A drop counts if any of the eight tables has rows of it.  Only the
    ``file_date`` column is read, and the distinct values - a handful of labels -
    are the one thing brought back to the driver.  A table missing from the feed
    names no drops; loading it reports the fault.
    """
    present = [name for name in DATASETS if path_exists(spark, raw_path(feed_dir, name)) or path_exists(spark, f"{feed_dir.rstrip('/')}/{name}", FILE_DATE_ONLY)]
    if not present:
        raise ValueError(f"no feed tables found under {feed_dir}")
    frames = [read_raw(spark, feed_dir, name).select("file_date") for name in present]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    rows = union.filter(F.col("file_date").isNotNull()).distinct().collect()
    return sorted(validate_drop_date(r.file_date) for r in rows)


def latest_drop_of(spark: SparkSession, feed_dir: str, dataset: str, up_to: str | None = None, without: Collection[str] = ()) -> str | None:
    """The latest drop, up to a date, that brought rows of ``dataset``, leaving out those named in ``without``."""
    rows = read_up_to(spark, feed_dir, dataset, up_to).filter(~F.col("file_date").isin(*without))
    return rows.agg(F.max("file_date")).first()[0]


def latest_drops_of(spark: SparkSession, feed_dir: str, datasets: Sequence[str], up_to: str | None = None) -> dict[str, str | None]:
    """``latest_drop_of`` for several datasets in one job."""
    newest = [read_up_to(spark, feed_dir, d, up_to).agg(F.max("file_date").alias("newest")).withColumn("dataset", F.lit(d)) for d in datasets]
    return {r["dataset"]: r["newest"] for r in reduce(DataFrame.unionByName, newest).collect()}


def last_drop(spark: SparkSession, feed_dir: str) -> str:
    dates = drop_dates(spark, feed_dir)
    if not dates:
        raise ValueError(f"no drops found under {feed_dir}")
    return dates[-1]
