"""Loading dated drops of the feed into stored, typed tables.

Dimensions are replaced whole by each drop.  Facts are upserted by key: a drop's
rows (repeats removed, lowest row id kept) replace the stored rows with the
same key, in the race buckets the drop touches only.  Facts are laid out by
``race_bucket = race_id div bucket_width`` rather than by race, so a large feed
gets a bounded number of folders and an update never moves a row between them.
The newest drop that holds a key supplies its row, whatever the order of loading.
Rows with a NULL key go to a quarantine table beside each table, laid out by
drop.  Loading a drop again changes nothing but ``ingestion_date``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.changes import upsert_all
from pitwall.plans import parallel
from pitwall.operators.quality import any_null, replace_quarantine, split_null_keys
from pitwall.plans.tables import (DEFAULT_SOURCE, fact_rows, latest_raw, load_dimension)
from pitwall.schemas import DATASETS, FACTS, LOAD_ORDER, with_file_date
from pitwall.session import new_workspace
from pitwall.sinks.tables import (finish_interrupted_overwrite, overwrite_partitions, path_exists, remove_folder, stored_labels,
                                  write_path)
from pitwall.sources.feed import drop_dates, last_drop, latest_drop_of, read_drop, validate_drop_date

BUCKET = "race_bucket"
# The drop that supplied a stored fact row; a row is only replaced by the same or a newer drop.
SUPPLIER = "supplied_by"
DEFAULT_BUCKET_WIDTH = 1000

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("rows_in_table", T.LongType()),
])
LOG_SCHEMA = T.StructType([
    T.StructField("file_date", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in_table", T.LongType()),
])
WITHDRAWN_SCHEMA = "file_date string, withdrawn_at timestamp"


@dataclass(frozen=True)
class FeedStore:
    """Where the typed tables, their quarantine and the load log are stored."""

    root: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def table(self, dataset: str) -> str:
        return f"{self.root}/tables/{dataset}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"

    @property
    def load_log(self) -> str:
        return f"{self.root}/loaded_drops"

    @property
    def withdrawn(self) -> str:
        return f"{self.root}/withdrawn_drops"


def open_store(spark: SparkSession, root: str | None = None,
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> FeedStore:
    """A store at ``root``, or a fresh one in a new workspace."""
    return FeedStore(root or new_workspace(spark, "feed").path, bucket_width)


class LoadError(RuntimeError):
    """A table failed to load; ``counts`` holds the tables loaded before it."""

    def __init__(self, table: str, counts: list[tuple], cause: Exception):
        super().__init__(f"loading {table} failed: {cause}")
        self.table, self.counts = table, counts


def race_bucket(race_id: str, width: int):
    """The storage bucket of a race: ``race_id div width``."""
    return F.floor(F.col(race_id) / F.lit(width)).cast("long")


def _drop_counts(raw: DataFrame, keys) -> tuple[int, int]:
    row = raw.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(any_null(keys), 1)).alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def stored_facts(raw: DataFrame, dataset: str, store: FeedStore, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """Raw rows of a fact as its table stores them, with the drop that supplied them and their bucket."""
    return (fact_rows(raw.withColumn(SUPPLIER, F.col("file_date")), dataset, data_source, now, carry=[SUPPLIER])
            .withColumn(BUCKET, race_bucket("race_id", store.bucket_width)))


def read_stored_facts(spark: SparkSession, store: FeedStore, dataset: str) -> DataFrame:
    """A fact table with its bookkeeping columns, without the markers of emptied buckets."""
    nothing = spark.createDataFrame([], with_file_date(DATASETS[dataset].raw_schema))
    return spark.read.schema(stored_facts(nothing, dataset, store).schema).parquet(store.table(dataset)).filter("race_id IS NOT NULL")


def read_table(spark: SparkSession, store: FeedStore, dataset: str) -> DataFrame:
    """A stored table with its columns in their documented order."""
    if dataset in FACTS:
        return read_stored_facts(spark, store, dataset).select(*TABLE_COLUMNS[dataset])
    nothing = spark.createDataFrame([], with_file_date(DATASETS[dataset].raw_schema))
    schema = load_dimension(nothing, dataset, "")[0].schema
    return spark.read.schema(schema).parquet(store.table(dataset)).select(*TABLE_COLUMNS[dataset])


def withdrawn_drops(spark: SparkSession, store: FeedStore) -> set[str]:
    """The drops that were taken back; loading all drops leaves them out."""
    if not path_exists(spark, store.withdrawn, WITHDRAWN_SCHEMA):
        return set()
    return {r.file_date for r in spark.read.schema(WITHDRAWN_SCHEMA).parquet(store.withdrawn).collect()}


def load_dimension_drop(spark: SparkSession, feed_dir: str, store: FeedStore, dataset: str,
                        file_date: str, data_source: str = DEFAULT_SOURCE, now=None,
                        counts: bool = True) -> tuple | None:
    """Replace a dimension table with drop ``file_date``; returns its counts if asked.

    A drop that brings no rows of the dimension leaves the stored table as it is.
    """
    raw = read_drop(spark, feed_dir, dataset, file_date)
    if raw.isEmpty() and path_exists(spark, store.table(dataset)):
        return (dataset, 0, 0, spark.read.parquet(store.table(dataset)).count()) if counts else None
    table, bad = load_dimension(raw, dataset, file_date, data_source, now)
    replace_quarantine(bad, store.quarantine(dataset), "file_date", file_date)
    write_path(table, store.table(dataset), "overwrite", ["race_year"] if dataset == "races" else [])
    if not counts:
        return None
    read, quarantined = _drop_counts(raw, DATASETS[dataset].raw_keys)
    return dataset, read, quarantined, spark.read.parquet(store.table(dataset)).count()


def load_fact_drop(spark: SparkSession, feed_dir: str, store: FeedStore, dataset: str,
                   file_date: str, data_source: str = DEFAULT_SOURCE, now=None,
                   counts: bool = True) -> tuple | None:
    """Upsert drop ``file_date`` of a fact into its stored table; returns its counts if asked."""
    spec = DATASETS[dataset]
    raw = read_drop(spark, feed_dir, dataset, file_date)
    good, bad = split_null_keys(raw, spec.raw_keys)
    replace_quarantine(bad, store.quarantine(dataset), "file_date", file_date)
    batch = stored_facts(latest_raw(good, dataset), dataset, store, data_source, now)
    path = store.table(dataset)
    finish_interrupted_overwrite(spark, path, batch.schema, [BUCKET])
    if path_exists(spark, path, batch.schema):
        # The buckets come from the raw race ids, which the dedup does not change.
        work = f"{store.root}/work/{dataset}-{uuid.uuid4().hex[:8]}"
        touched = stored_labels(good.select(race_bucket("raceId", store.bucket_width).alias(BUCKET)), work)
        old = read_stored_facts(spark, store, dataset).join(touched, BUCKET, "left_semi")
        newer = old.filter(F.col(SUPPLIER) > F.lit(file_date)).select(*spec.keys)
        merged = upsert_all(old, batch.join(newer, list(spec.keys), "left_anti"), list(spec.keys), checked=True)
        overwrite_partitions(merged, path, [BUCKET])
        remove_folder(spark, work)
    else:
        overwrite_partitions(batch, path, [BUCKET])
    if not counts:
        return None
    read, quarantined = _drop_counts(raw, spec.raw_keys)
    return dataset, read, quarantined, read_table(spark, store, dataset).count()


def load_drop(spark: SparkSession, feed_dir: str, store: FeedStore, dataset: str, file_date: str,
              data_source: str = DEFAULT_SOURCE, now=None, counts: bool = True) -> tuple | None:
    if dataset in FACTS:
        return load_fact_drop(spark, feed_dir, store, dataset, file_date, data_source, now, counts)
    return load_dimension_drop(spark, feed_dir, store, dataset, file_date, data_source, now, counts)


def run_ingest_batch(spark: SparkSession, feed_dir: str, store: FeedStore, file_date: str,
                     data_source: str = DEFAULT_SOURCE) -> list[tuple]:
    """Load one drop into all eight tables with one shared ingestion timestamp.

    The eight loads are independent and run side by side.  A failure raises
    ``LoadError`` after the others finished; tables loaded in the run stay loaded.
    """
    validate_drop_date(file_date)
    if file_date in withdrawn_drops(spark, store):
        raise ValueError(f"drop {file_date} was taken back")
    now = dt.datetime.now(dt.timezone.utc)
    tasks = [(d, lambda d=d: load_drop(spark, feed_dir, store, d, file_date, data_source, now))
             for d in LOAD_ORDER]
    try:
        done = parallel.run_all(tasks)
    except parallel.TaskFailed as exc:
        raise LoadError(exc.name, [exc.completed[d] for d in LOAD_ORDER if d in exc.completed],
                        exc.__cause__) from exc
    return [done[d] for d in LOAD_ORDER]


def _completed_drops(spark: SparkSession, store: FeedStore) -> set[str]:
    if not path_exists(spark, store.load_log, LOG_SCHEMA):
        return set()
    log = spark.read.schema(LOG_SCHEMA).parquet(store.load_log)
    return {r.file_date for r in log.select("file_date").distinct().collect()}


def run_all_drops(spark: SparkSession, feed_dir: str, store: FeedStore,
                  data_source: str = DEFAULT_SOURCE, stop_after: int | None = None) -> DataFrame:
    """Load every drop in date order, skipping drops the log records as complete
    and drops that were taken back.

    A drop is recorded only after all eight tables are loaded, so a run stopped
    part-way reloads that drop from the start; upserts make the reload exact.
    ``stop_after`` ends the run after that many newly loaded drops.
    """
    done = _completed_drops(spark, store) | withdrawn_drops(spark, store)
    loaded = 0
    for file_date in drop_dates(spark, feed_dir):
        if file_date in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        counts = run_ingest_batch(spark, feed_dir, store, file_date, data_source)
        entries = [(file_date, name, n_table) for name, _, _, n_table in counts]
        (spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_date").parquet(store.load_log))
        loaded += 1
    return spark.read.schema(LOG_SCHEMA).parquet(store.load_log).select("file_date", "table_name", "rows_in_table")


# ------------------------------------------------------------ registered jobs

TABLE_COLUMNS = {
    "circuits": ("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
                 "altitude", "data_source", "file_date", "ingestion_date"),
    "races": ("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", "data_source",
              "file_date", "ingestion_date"),
    "constructors": ("constructor_id", "constructor_ref", "name", "nationality", "ingestion_date",
                     "data_source", "file_date"),
    "drivers": ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
                "ingestion_date", "data_source", "file_date"),
    "results": ("result_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds",
                "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", "data_source",
                "file_date", "ingestion_date", "race_id"),
    "pit_stops": ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
                  "ingestion_date"),
    "lap_times": ("race_id", "driver_id", "lap", "position", "time", "milliseconds", "ingestion_date"),
    "qualifying": ("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1",
                   "q2", "q3", "ingestion_date"),
}


def _load_table(spark: SparkSession, feed_dir: str, dataset: str) -> DataFrame:
    """Load ``dataset`` into a fresh store as it stands after the latest drop."""
    store = open_store(spark)
    if dataset in FACTS:
        for file_date in drop_dates(spark, feed_dir):
            load_fact_drop(spark, feed_dir, store, dataset, file_date, counts=False)
    else:
        load_dimension_drop(spark, feed_dir, store, dataset, latest_drop_of(spark, feed_dir, dataset) or last_drop(spark, feed_dir),
                            counts=False)
    return read_table(spark, store, dataset)


def ingest_circuits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The circuits table as loaded from the latest drop."""
    return _load_table(spark, feed_dir, "circuits")


def ingest_races(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The race calendar as loaded from the latest drop, stored by season."""
    return _load_table(spark, feed_dir, "races")


def ingest_constructors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The teams table as loaded from the latest drop."""
    return _load_table(spark, feed_dir, "constructors")


def ingest_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The drivers table as loaded from the latest drop, names flattened."""
    return _load_table(spark, feed_dir, "drivers")


def ingest_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The results table after every drop has been upserted in date order."""
    return _load_table(spark, feed_dir, "results")


def ingest_pit_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The pit_stops table after every drop has been upserted in date order."""
    return _load_table(spark, feed_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The lap_times table after every drop has been upserted in date order."""
    return _load_table(spark, feed_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The qualifying table after every drop has been upserted in date order."""
    return _load_table(spark, feed_dir, "qualifying")


def ingest_batch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of loading the latest drop on top of the earlier ones, per table."""
    store = open_store(spark)
    dates = drop_dates(spark, feed_dir)
    for file_date in dates[:-1]:
        run_ingest_batch(spark, feed_dir, store, file_date)
    counts = run_ingest_batch(spark, feed_dir, store, dates[-1])
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def load_all_drops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per table after each drop, loading every drop into empty tables."""
    return run_all_drops(spark, feed_dir, open_store(spark))
