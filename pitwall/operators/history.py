"""Type-2 row history: every state of a keyed table, queryable by version or time.

A history frame holds the business columns plus ``valid_from_version``,
``valid_to_version``, ``valid_from_ts`` and ``valid_to_ts``.  Ranges are
half-open and a NULL end means current.  A small version log (version and
timestamp of each recorded state, plus the retention horizon) travels with the
rows; it is metadata with one entry per write, never per row.

A stored history is laid out by the version that closed its rows.  Closed rows are
written once, and a read opens only rows closed after the version it asks for:

    rows/valid_to_version=<closing version>/valid_write=<write>    closed rows
    rows/valid_to_version=__HIVE_DEFAULT_PARTITION__/valid_write=<write>    current rows
    versions/    the log; rows of a write that it doesn't name are never read
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sinks.tables import path_exists, write_path

VALIDITY = ("valid_from_version", "valid_to_version", "valid_from_ts", "valid_to_ts")
LAYOUT = ("valid_to_version", "valid_write")
LOG = "version int, ts timestamp, horizon_ts timestamp, keys array<string>, row_schema string, valid_write string"


def utc(ts: dt.datetime) -> dt.datetime:
    """``ts`` as an aware UTC datetime; a naive value is taken to be UTC already.

    Spark converts a naive Python datetime with the Python process's local
    zone, so stamps always cross into Spark as aware values.
    """
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class History:
    """History rows plus the version log and retention horizon."""

    rows: DataFrame
    keys: tuple[str, ...]
    versions: tuple[tuple[int, dt.datetime], ...] = field(default_factory=tuple)
    horizon_ts: dt.datetime | None = None

    @property
    def business_columns(self) -> list[str]:
        return [c for c in self.rows.columns if c not in VALIDITY]

    @property
    def last_version(self) -> int:
        return self.versions[-1][0]


def history_start(state: DataFrame, keys: Sequence[str], ts: dt.datetime, version: int = 0) -> History:
    """Make ``state`` the first version of a new history."""
    ts = utc(ts)
    rows = state.select(
        *state.columns,
        F.lit(version).cast("int").alias("valid_from_version"),
        F.lit(None).cast("int").alias("valid_to_version"),
        F.lit(ts).cast("timestamp").alias("valid_from_ts"),
        F.lit(None).cast("timestamp").alias("valid_to_ts"),
    )
    return History(rows, tuple(keys), ((version, ts),))


def history_record(history: History, state: DataFrame, version: int, ts: dt.datetime) -> History:
    """Record ``state`` as a new version.

    Current rows whose key vanished or whose business columns changed (NULLs
    compare equal) are closed at ``version``; new and changed keys open a row.
    Unchanged keys keep their single open row.  One full outer join on the key
    does all of it; each joined row yields its closed-or-kept old row and, when
    needed, its new row.
    """
    ts = utc(ts)
    if history.versions and version <= history.last_version:
        raise ValueError(f"version {version} is not after {history.last_version}")
    if history.versions and ts < history.versions[-1][1]:
        raise ValueError(f"version {version} is stamped {ts}, before the last one ({history.versions[-1][1]})")
    business = history.business_columns
    keys = list(history.keys)
    rows = history.rows
    closed = rows.filter(F.col("valid_to_version").isNotNull())
    current = rows.filter(F.col("valid_to_version").isNull()).withColumn("_in_old", F.lit(True)).alias("o")
    new = state.select(*business).withColumn("_in_new", F.lit(True)).alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}") == F.col(f"n.{k}")
        cond = c if cond is None else cond & c
    joined = current.join(new, cond, "full_outer")
    in_old = F.col("o._in_old").isNotNull()
    in_new = F.col("n._in_new").isNotNull()
    same = F.lit(True)
    for c in business:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    changed_or_gone = ~in_new | ~same
    v, t = F.lit(version).cast("int"), F.lit(ts).cast("timestamp")
    old_row = F.struct(
        *[F.col(f"o.{c}").alias(c) for c in business],
        F.col("o.valid_from_version").alias("valid_from_version"),
        F.when(changed_or_gone, v).alias("valid_to_version"),
        F.col("o.valid_from_ts").alias("valid_from_ts"),
        F.when(changed_or_gone, t).alias("valid_to_ts"),
    )
    new_row = F.struct(
        *[F.col(f"n.{c}").alias(c) for c in business],
        v.alias("valid_from_version"),
        F.lit(None).cast("int").alias("valid_to_version"),
        t.alias("valid_from_ts"),
        F.lit(None).cast("timestamp").alias("valid_to_ts"),
    )
    emitted = F.array(F.when(in_old, old_row), F.when(in_new & (~in_old | ~same), new_row))
    touched = (joined
               .select(F.explode(F.filter(emitted, lambda x: x.isNotNull())).alias("r"))
               .select("r.*"))
    out = closed.unionByName(touched)
    return replace(history, rows=out, versions=history.versions + ((version, ts),))


def _check_version(history: History, version: int) -> None:
    known = [v for v, _ in history.versions]
    if version not in known:
        raise ValueError(f"version {version} is not in the history ({known[0]}..{known[-1]})")
    ts = dict(history.versions)[version]
    if history.horizon_ts is not None and ts < history.horizon_ts:
        raise ValueError(f"version {version} is older than the retention horizon {history.horizon_ts}")


def as_of_version(history: History, version: int) -> DataFrame:
    """The table as it stood at ``version`` (business columns only)."""
    _check_version(history, version)
    return _state(history, version)


def _state(history: History, version: int) -> DataFrame:
    v = F.lit(version)
    return (history.rows
            .filter((F.col("valid_from_version") <= v)
                    & (F.col("valid_to_version").isNull() | (v < F.col("valid_to_version"))))
            .select(*history.business_columns))


def as_of_timestamp(history: History, ts: dt.datetime) -> DataFrame:
    """The table as it stood at moment ``ts``: the latest version recorded at or before it."""
    ts = utc(ts)
    first_ts = history.versions[0][1]
    if ts < first_ts:
        raise ValueError(f"{ts} is before the first version ({first_ts})")
    if history.horizon_ts is not None and ts < history.horizon_ts:
        raise ValueError(f"{ts} is older than the retention horizon {history.horizon_ts}")
    return _state(history, max(v for v, recorded in history.versions if recorded <= ts))


def history_summary(history: History) -> DataFrame:
    """Per version: its time and the keys inserted, updated and deleted by it.

    A key that opens a row at v and closes one at v was updated; one that only
    opens was inserted; one that only closes was deleted.  Versions with no
    change get zeros from the version log.
    """
    keys = list(history.keys)
    rows = history.rows
    opens = rows.select(*keys, F.col("valid_from_version").alias("version"),
                        F.lit(1).alias("_opened"), F.lit(0).alias("_closed"))
    closes = (rows.filter(F.col("valid_to_version").isNotNull())
                  .select(*keys, F.col("valid_to_version").alias("version"),
                          F.lit(0).alias("_opened"), F.lit(1).alias("_closed")))
    per_key = (opens.unionByName(closes)
               .groupBy("version", *keys)
               .agg(F.max("_opened").alias("o"), F.max("_closed").alias("c")))
    per_version = per_key.groupBy("version").agg(
        F.count(F.when((F.col("o") == 1) & (F.col("c") == 0), 1)).alias("rows_inserted"),
        F.count(F.when((F.col("o") == 1) & (F.col("c") == 1), 1)).alias("rows_updated"),
        F.count(F.when((F.col("o") == 0) & (F.col("c") == 1), 1)).alias("rows_deleted"),
    )
    spark = rows.sparkSession
    log_schema = T.StructType([T.StructField("version", T.IntegerType()),
                               T.StructField("ts", T.TimestampType())])
    log = spark.createDataFrame([(int(v), t) for v, t in history.versions], log_schema)
    return (log.join(per_version, "version", "left")
               .select("version", "ts",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("rows_inserted", "rows_updated", "rows_deleted")]))


def history_expire(history: History, cutoff_ts: dt.datetime) -> History:
    """Drop rows superseded at or before ``cutoff_ts``; current rows always stay.

    The cutoff becomes the retention horizon: later reads of any earlier moment
    or version are refused because their rows are gone.
    """
    cutoff_ts = utc(cutoff_ts)
    t = F.lit(cutoff_ts).cast("timestamp")
    kept = history.rows.filter(F.col("valid_to_ts").isNull() | (F.col("valid_to_ts") > t))
    horizon = cutoff_ts if history.horizon_ts is None else max(history.horizon_ts, cutoff_ts)
    return replace(history, rows=kept, horizon_ts=horizon)


def store_history(history: History, path: str) -> None:
    """Write a history to a folder that holds none yet."""
    if is_stored(history.rows.sparkSession, path):
        raise ValueError(f"{path} already holds a history")
    _write(history, path, history.versions)


def record_stored(spark: SparkSession, path: str, state: DataFrame, version: int, ts: dt.datetime) -> History:
    """Record ``state`` as a new version of a stored history and return the history as it is now.

    Only current rows are read and written again; rows closed by earlier versions stay
    untouched in their files.  A run that stopped before its end left no trace for
    readers, and can be repeated.  A history has one writer at a time.
    """
    history = open_history(spark, path)
    current = replace(history, rows=history.rows.filter(F.col("valid_to_version").isNull()))
    recorded = history_record(current, state, version, ts)
    _write(recorded, path, recorded.versions[-1:])
    return open_history(spark, path)


def expire_stored(spark: SparkSession, path: str, cutoff_ts: dt.datetime) -> History:
    """``history_expire`` for a stored history: only the log changes, and no row is read or written."""
    log, cutoff_ts = _read_log(spark, path), utc(cutoff_ts)
    _write_log(spark, path, [tuple((log[-1] | {"horizon_ts": cutoff_ts}).values())])
    return open_history(spark, path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a history was stored at ``path``."""
    return path_exists(spark, f"{path}/versions")


def open_history(spark: SparkSession, path: str) -> History:
    """A stored history as its last write left it; only its version log comes to the driver."""
    log = _read_log(spark, path)
    versions = {entry["version"]: entry["ts"] for entry in log}
    stored = _stored_rows(spark, path, log)
    return History(stored.filter(_in_use(log)).select(*T.StructType.fromJson(json.loads(log[-1]["row_schema"])).names),
                   tuple(log[-1]["keys"]), tuple(versions.items()), _horizon(log))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a stored history that no new read opens: replaced copies of current rows, expired rows and stopped writes.

    They are left for whoever keeps the storage to delete, once older reads have ended
    and while nothing is being recorded.
    """
    log = _read_log(spark, path)
    labels = _stored_rows(spark, path, log).filter(~_in_use(log)).select(*LAYOUT).distinct().collect()
    named = lambda version: "__HIVE_DEFAULT_PARTITION__" if version is None else version
    return sorted(f"{path}/rows/valid_to_version={named(version)}/valid_write={write}" for version, write in labels)


def _write(history: History, path: str, versions: Sequence[tuple[int, dt.datetime]]) -> None:
    """Store rows, then the log entries that make them part of the history."""
    write = f"w{uuid.uuid4().hex}"
    write_path(history.rows.withColumn("valid_write", F.lit(write)), f"{path}/rows", "append", LAYOUT)
    _write_log(history.rows.sparkSession, path, [(version, ts, history.horizon_ts, list(history.keys), history.rows.schema.json(), write)
                                                 for version, ts in versions])


def _write_log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _read_log(spark: SparkSession, path: str) -> list[dict]:
    """The log's entries by version; one version has several if rows were expired after it."""
    # As numbers, since Python would get timestamps in its own zone's time.
    moments = {c: F.unix_micros(c) for c in ("ts", "horizon_ts")}
    stamp = lambda micros: None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    rows = spark.read.schema(LOG).parquet(f"{path}/versions").withColumns(moments).orderBy("version").collect()
    return [row.asDict() | {c: stamp(row[c]) for c in moments} for row in rows]


def _horizon(log: list[dict]) -> dt.datetime | None:
    return max((entry["horizon_ts"] for entry in log if entry["horizon_ts"]), default=None)


def _stored_rows(spark: SparkSession, path: str, log: list[dict]) -> DataFrame:
    """Everything under the history's folder, read or not."""
    schema = T.StructType.fromJson(json.loads(log[-1]["row_schema"])).add("valid_write", "string")
    return spark.read.schema(schema).parquet(f"{path}/rows")


def _in_use(log: list[dict]) -> Column:
    """Which stored rows belong to the history, told by their folders' names alone."""
    horizon, closed_at = _horizon(log), F.col("valid_to_version")
    expired = [entry["version"] for entry in log if horizon and entry["ts"] <= horizon]
    closed = closed_at.isNotNull() & F.col("valid_write").isin(*{entry["valid_write"] for entry in log})
    if expired:
        closed = closed & (closed_at > max(expired))
    return closed | (closed_at.isNull() & (F.col("valid_write") == log[-1]["valid_write"]))


def version_overview(history: History) -> DataFrame:
    """Per logged version: whether it can still be read, its rows, and how many of those were superseded since.

    Both counts add up what every version opened and closed, so no version is rebuilt.
    """
    opened = history.rows.select(F.col("valid_from_version").alias("version"), F.lit(1).alias("present"), F.col("valid_to_version").isNull().cast("int").alias("lasting"))
    closed = history.rows.filter("valid_to_version is not null").select(F.col("valid_to_version").alias("version"), F.lit(-1).alias("present"), F.lit(0).alias("lasting"))
    changes = opened.unionByName(closed).groupBy("version").agg(F.sum("present").alias("present"), F.sum("lasting").alias("lasting"))
    present, lasting = {}, {}
    for r in changes.collect():
        present[r["version"]], lasting[r["version"]] = r["present"], r["lasting"]
    out = []
    for version, ts in history.versions:
        readable = history.horizon_ts is None or ts >= history.horizon_ts
        rows, current = (sum(n for v, n in counts.items() if v <= version) for counts in (present, lasting))
        out.append((version, ts, readable, rows if readable else None, rows - current if readable else None))
    return history.rows.sparkSession.createDataFrame(out, "version int, ts timestamp, readable boolean, rows bigint, superseded bigint")
