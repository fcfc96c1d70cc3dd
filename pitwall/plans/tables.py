"""Typed tables built from the raw feed.

Each ``*_rows`` function is the pure transform of one loading job: raw rows in,
typed snake_case rows out.  The ``*_state`` functions give a table as it stands
after a given drop, computed in one declarative plan:

* a dimension is replaced whole by every drop, so its state is the rows of
  that drop;
* a fact is upserted by key, newest drop first, so its state holds, per key,
  the row of the latest drop holding the key (lowest row id within that drop).

Loading drop by drop (``pitwall.plans.ingest``) gives the same rows; the
declarative form lets Catalyst prune columns and push filters into the scan,
and costs one shuffle on the key instead of a write per drop.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name, race_start_timestamp
from pitwall.operators.dedupe import dedupe_by_key, latest_per_key
from pitwall.operators.quality import split_null_keys
from pitwall.schemas import DATASETS, Dataset
from pitwall.sources.feed import last_drop, latest_drop_of, latest_drops_of, read_drop, read_up_to

DEFAULT_SOURCE = "feed"


def run_stamp(now) -> Column:
    """The run's timestamp: ``now`` when given, else the query's current time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _renamed(spec: Dataset) -> list[Column]:
    return [F.col(raw).alias(new) for raw, new in spec.renames]


# ---------------------------------------------------------------- dimensions

def circuits_rows(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """circuits: renamed columns, url dropped, audit columns appended."""
    return raw.select(*_renamed(DATASETS["circuits"]),
                      F.lit(data_source).alias("data_source"),
                      F.lit(file_date).alias("file_date"),
                      run_stamp(now).alias("ingestion_date"))


def races_rows(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """races: season renamed race_year; date and time become one UTC start timestamp."""
    return raw.select(*_renamed(DATASETS["races"]),
                      race_start_timestamp("date", "time").alias("race_timestamp"),
                      F.lit(data_source).alias("data_source"),
                      F.lit(file_date).alias("file_date"),
                      run_stamp(now).alias("ingestion_date"))


def constructors_rows(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """constructors: renamed columns, url dropped, audit columns appended."""
    return raw.select(*_renamed(DATASETS["constructors"]),
                      run_stamp(now).alias("ingestion_date"),
                      F.lit(data_source).alias("data_source"),
                      F.lit(file_date).alias("file_date"))


def drivers_rows(raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """drivers: the nested name becomes ``forename surname`` exactly as delivered."""
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob", "nationality",
        run_stamp(now).alias("ingestion_date"),
        F.lit(data_source).alias("data_source"),
        F.lit(file_date).alias("file_date"),
    )


DIMENSION_ROWS = {
    "circuits": circuits_rows,
    "races": races_rows,
    "constructors": constructors_rows,
    "drivers": drivers_rows,
}


def load_dimension(raw_drop: DataFrame, dataset: str, file_date: str,
                   data_source: str = DEFAULT_SOURCE, now=None) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantined raw rows) for one drop of a dimension."""
    spec = DATASETS[dataset]
    good, bad = split_null_keys(raw_drop, spec.raw_keys)
    return DIMENSION_ROWS[dataset](good, file_date, data_source, now), bad


def dimension_state(spark: SparkSession, feed_dir: str, dataset: str, file_date: str | None = None,
                    data_source: str = DEFAULT_SOURCE, now=None, without: Collection[str] = ()) -> DataFrame:
    """A dimension as it stands after drop ``file_date`` (the latest drop when None).

    A drop without rows of the dimension leaves it as the drop before did, and so do
    the drops named in ``without``.
    """
    file_date = latest_drop_of(spark, feed_dir, dataset, file_date, without) or file_date or last_drop(spark, feed_dir)
    table, _ = load_dimension(read_drop(spark, feed_dir, dataset, file_date), dataset,
                              file_date, data_source, now)
    return table


def dimension_states(spark: SparkSession, feed_dir: str, datasets: Sequence[str], file_date: str | None = None) -> dict[str, DataFrame]:
    """Several dimensions as they stand after a drop; one job finds the drops that supply them."""
    newest = latest_drops_of(spark, feed_dir, datasets, file_date)
    return {d: load_dimension(read_drop(spark, feed_dir, d, newest[d]), d, newest[d])[0] if newest[d] else dimension_state(spark, feed_dir, d, file_date)
            for d in datasets}


# --------------------------------------------------------------------- facts

def winner_order(spec: Dataset) -> list[Column]:
    """Newest drop first, then the lowest row id where the dataset has one."""
    order = [F.col("file_date").desc()]
    if spec.winner:
        order.append(F.col(spec.winner).asc_nulls_last())
    return order


def latest_raw(raw: DataFrame, dataset: str) -> DataFrame:
    """One raw row per key: the newest drop's, lowest row id within it.

    Where the feed has a row id, rows sharing (drop, row id) are copies, so that
    order already decides and Catalyst can prune every column the caller does
    not use.  Without a row id, the remaining columns break ties so that the
    choice among differing rows of one drop is still deterministic.
    """
    spec = DATASETS[dataset]
    if spec.winner:
        return latest_per_key(raw, spec.raw_keys, winner_order(spec))
    return dedupe_by_key(raw, spec.raw_keys, winner_order(spec))


def results_rows(raw: DataFrame, data_source: str = DEFAULT_SOURCE, now=None, carry: Sequence[str] = ()) -> DataFrame:
    """results: snake_case names, statusId dropped, audit columns, race_id last."""
    cols = [c for c in _renamed(DATASETS["results"])]
    body, race = cols[:-1], cols[-1]
    return raw.select(*body, F.lit(data_source).alias("data_source"), "file_date",
                      run_stamp(now).alias("ingestion_date"), race, *carry)


def fact_rows(raw: DataFrame, dataset: str, data_source: str = DEFAULT_SOURCE, now=None, carry: Sequence[str] = ()) -> DataFrame:
    """A fact's typed rows; ``carry`` names raw columns to keep at the end."""
    if dataset == "results":
        return results_rows(raw, data_source, now, carry)
    return raw.select(*_renamed(DATASETS[dataset]), run_stamp(now).alias("ingestion_date"), *carry)


def fact_state(spark: SparkSession, feed_dir: str, dataset: str, up_to: str | None = None,
               data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """A fact table after every drop up to ``up_to`` (all drops when None)."""
    spec = DATASETS[dataset]
    good, _ = split_null_keys(read_up_to(spark, feed_dir, dataset, up_to), spec.raw_keys)
    return fact_rows(latest_raw(good, dataset), dataset, data_source, now)


def results_state(spark: SparkSession, feed_dir: str, up_to: str | None = None, now=None) -> DataFrame:
    return fact_state(spark, feed_dir, "results", up_to, now=now)


def lap_times_state(spark: SparkSession, feed_dir: str, up_to: str | None = None, now=None) -> DataFrame:
    return fact_state(spark, feed_dir, "lap_times", up_to, now=now)


def pit_stops_state(spark: SparkSession, feed_dir: str, up_to: str | None = None, now=None) -> DataFrame:
    return fact_state(spark, feed_dir, "pit_stops", up_to, now=now)


def qualifying_state(spark: SparkSession, feed_dir: str, up_to: str | None = None, now=None) -> DataFrame:
    return fact_state(spark, feed_dir, "qualifying", up_to, now=now)
