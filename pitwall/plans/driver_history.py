"""Keyed merges with audit stamps, and a queryable row history of the drivers table.

The merge scenario replays three days of driver-record merges into a stored
target (insert new keys with a create date, update matched keys with an update
date), then deletes a driver and restores it from an earlier version.  Every
version of the target is written to its own folder, so any earlier version can
be read back and the plan of each step starts from stored files.

The drivers history records each drop's drivers table as one version of a
type-2 history (see ``pitwall.operators.history``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.changes import delete_where, insert_missing, upsert_columns
from pitwall.operators.history import (History, as_of_timestamp, as_of_version, expire_stored, history_start,
                                       history_summary, is_stored, open_history, record_stored, store_history,
                                       version_overview)
from pitwall.plans.tables import dimension_state
from pitwall.session import new_workspace
from pitwall.sources.feed import drop_dates, read_drop

TARGET_SCHEMA = T.StructType([
    T.StructField("driverId", T.LongType()),
    T.StructField("dob", T.DateType()),
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("createDate", T.DateType()),
    T.StructField("updateDate", T.DateType()),
])
SCENARIO_DROP = "2021-03-28"
# The three merge steps: (step date, driver ids merged, names upper-cased).
SCENARIO_STEPS = (
    (dt.date(2021, 3, 21), tuple(range(1, 11)), False),
    (dt.date(2021, 3, 28), tuple(range(6, 16)), True),
    (dt.date(2021, 4, 18), tuple(range(1, 6)) + tuple(range(16, 21)), True),
)
RESTORED_DRIVER = 1


@dataclass
class VersionedTable:
    """A table stored as one folder per version: ``<root>/v<n>``."""

    spark: SparkSession
    root: str
    schema: T.StructType
    last: int = -1

    def path(self, version: int) -> str:
        return f"{self.root}/v{version}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.last if version is None else version
        if not 0 <= v <= self.last:
            raise ValueError(f"version {v} does not exist (0..{self.last})")
        return self.spark.read.schema(self.schema).parquet(self.path(v))

    def commit(self, df: DataFrame) -> int:
        """Store ``df`` as the next version and return its number."""
        version = self.last + 1
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
          .write.mode("errorifexists").parquet(self.path(version))
        self.last = version
        return version


def scenario_source(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Driver records of the scenario drop, with the nested name split in two."""
    return read_drop(spark, feed_dir, "drivers", SCENARIO_DROP).select(
        "driverId", "dob", F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"))


def merge_step(target: DataFrame, source: DataFrame, step_date: dt.date) -> DataFrame:
    """Insert new drivers stamped created on ``step_date``; update matched ones
    (a source NULL overwrites) stamped updated on ``step_date``."""
    day = F.lit(step_date).cast("date")
    update: dict[str, Column] = {"dob": F.col("s.dob"), "forename": F.col("s.forename"),
                                 "surname": F.col("s.surname"), "updateDate": day}
    insert: dict[str, Column] = {"driverId": F.col("s.driverId"), "dob": F.col("s.dob"),
                                 "forename": F.col("s.forename"), "surname": F.col("s.surname"),
                                 "createDate": day, "updateDate": F.lit(None).cast("date")}
    return upsert_columns(target, source, ["driverId"], update, insert)


def run_merge_scenario(spark: SparkSession, feed_dir: str, root: str | None = None) -> VersionedTable:
    """Apply the three merges, then delete and restore one driver: versions 0-4."""
    table = VersionedTable(spark, root or new_workspace(spark, "merge").table_path("drivers_merge"),
                           TARGET_SCHEMA)
    source = scenario_source(spark, feed_dir)
    current = spark.createDataFrame([], TARGET_SCHEMA)
    for step_date, ids, upper in SCENARIO_STEPS:
        batch = source.filter(F.col("driverId").isin(list(ids)))
        if upper:
            batch = batch.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})
        table.commit(merge_step(current, batch, step_date))
        current = table.read()
    merged = table.last
    table.commit(delete_where(table.read(), F.col("driverId") == RESTORED_DRIVER))
    table.commit(insert_missing(table.read(), table.read(merged), ["driverId"]))
    return table


def drivers_merge_scenario(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The merge target after the three merge days."""
    table = run_merge_scenario(spark, feed_dir)
    return table.read(len(SCENARIO_STEPS) - 1)


def restore_deleted_driver(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The merge target after deleting one driver and restoring it from version 2."""
    return run_merge_scenario(spark, feed_dir).read()


def _stamp(day: dt.date) -> dt.datetime:
    """00:00 UTC of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def record_versions(spark: SparkSession, states: list[tuple[DataFrame, dt.datetime]],
                    keys: list[str], path: str) -> History:
    """Store a history of successive states; each version writes only current rows and those that it closes."""
    (first, ts), *later = states
    store_history(history_start(first, keys, ts), path)
    for version, (state, ts) in enumerate(later, 1):
        record_stored(spark, path, state, version, ts)
    return open_history(spark, path)


def merge_scenario_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row history of the merge target over its five versions."""
    table = run_merge_scenario(spark, feed_dir)
    start = _stamp(dt.date(2021, 3, 21))
    states = [(table.read(v), start + dt.timedelta(days=v)) for v in range(table.last + 1)]
    return record_versions(spark, states, ["driverId"], f"{table.root}-history").rows


DRIVER_COLUMNS = ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality")
EXPIRY_CUTOFF = dt.datetime(2021, 3, 28, tzinfo=dt.timezone.utc)


def keep_drivers_history(spark: SparkSession, feed_dir: str, path: str, without: Collection[str] = ()) -> History:
    """Bring the drivers history stored at ``path`` up to date: one version for each drop it lacks.

    A version is the drivers table after its drop, stamped at 00:00 UTC of the drop date.
    After a stop, the next run goes on with the first drop that is not recorded.  A drop
    older than the last one recorded is refused, since versions follow each other in time.
    Drops named in ``without`` are passed over; one that was recorded before stays in the
    record, as what was known then, until the next drop follows it.
    """
    history = open_history(spark, path) if is_stored(spark, path) else None
    for drop in drop_dates(spark, feed_dir):
        ts = _stamp(dt.date.fromisoformat(drop))
        if drop in without or history and ts in dict(history.versions).values():
            continue
        state = dimension_state(spark, feed_dir, "drivers", drop, without=without).select(*DRIVER_COLUMNS)
        if history is None:
            store_history(history_start(state, ["driver_id"], ts), path)
            history = open_history(spark, path)
        else:
            history = record_stored(spark, path, state, history.last_version + 1, ts)
    if history is None:
        raise ValueError(f"no drops found under {feed_dir}")
    return history


def build_drivers_history(spark: SparkSession, feed_dir: str, path: str | None = None) -> History:
    """The drivers history over all drops, in a new folder unless ``path`` names one."""
    return keep_drivers_history(spark, feed_dir, path or new_workspace(spark, "history").table_path("drivers_history"))


def drivers_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The drivers history after the latest drop."""
    return build_drivers_history(spark, feed_dir).rows


def drivers_as_of_version(spark: SparkSession, feed_dir: str, version: int = 1) -> DataFrame:
    """The drivers table as it stood at a version of its history."""
    return as_of_version(build_drivers_history(spark, feed_dir), version)


def drivers_as_of_timestamp(spark: SparkSession, feed_dir: str,
                            ts: dt.datetime = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The drivers table as it stood at a moment (UTC)."""
    return as_of_timestamp(build_drivers_history(spark, feed_dir), ts)


def drivers_history_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted by each version of the drivers history."""
    return history_summary(build_drivers_history(spark, feed_dir))


def expired_drivers_history(spark: SparkSession, feed_dir: str, path: str,
                            cutoff: dt.datetime = EXPIRY_CUTOFF) -> History:
    """The drivers history, stored at ``path``, without states superseded at or before ``cutoff``;
    the cutoff is kept as the retention horizon."""
    build_drivers_history(spark, feed_dir, path)
    return expire_stored(spark, path, cutoff)


def drivers_history_expire(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The drivers history after expiring states superseded by 2021-03-28 00:00 UTC."""
    return expired_drivers_history(spark, feed_dir, new_workspace(spark, "history").table_path("drivers_history")).rows


def drivers_history_reopened(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The versions of the expired drivers history, as another session finds them in storage."""
    path = new_workspace(spark, "history").table_path("drivers_history")
    expired_drivers_history(spark, feed_dir, path)
    return version_overview(open_history(spark.newSession(), path)).withColumnRenamed("rows", "drivers")
