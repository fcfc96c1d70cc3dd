"""Data-quality audits of the raw feed, run before rows reach the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.quality import any_null, first_failed_check
from pitwall.schemas import DATASETS, DIMENSIONS, LOAD_ORDER
from pitwall.session import new_workspace
from pitwall.sources.feed import drop_dates, read_raw

# Key of each raw dataset for the quality report.
REPORT_KEYS = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("raceId", "driverId"),
}

# Reference column -> (referenced dataset, its id column).
REFERENCES = {
    "races": (("circuitId", "circuits", "circuitId"),),
    "results": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId"),
                ("constructorId", "constructors", "constructorId")),
    "pit_stops": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId")),
    "lap_times": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId")),
    "qualifying": (("raceId", "races", "raceId"), ("driverId", "drivers", "driverId"),
                   ("constructorId", "constructors", "constructorId")),
}


def _ids_per_drop(spark: SparkSession, feed_dir: str, dataset: str, id_col: str, tag: str) -> DataFrame:
    """Distinct (file_date, id) pairs of a dataset, with a presence marker column."""
    return (read_raw(spark, feed_dir, dataset)
            .select(F.col("file_date").alias(f"{tag}_drop"), F.col(id_col).alias(f"{tag}_id"))
            .filter(F.col(f"{tag}_id").isNotNull())
            .distinct()
            .withColumn(f"{tag}_seen", F.lit(True)))


def _with_reference_flags(spark: SparkSession, feed_dir: str, df: DataFrame, dataset: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Left-join each referenced id set; returns the frame and (column, seen-flag) pairs."""
    flags = []
    for i, (col, ref, ref_col) in enumerate(REFERENCES.get(dataset, ())):
        tag = f"_ref{i}"
        ids = _ids_per_drop(spark, feed_dir, ref, ref_col, tag)
        df = df.join(ids, (df["file_date"] == ids[f"{tag}_drop"]) & (df[col] == ids[f"{tag}_id"]), "left")
        df = df.drop(f"{tag}_drop", f"{tag}_id")
        flags.append((col, f"{tag}_seen"))
    return df, flags


def _quality_of(spark: SparkSession, feed_dir: str, dataset: str) -> DataFrame:
    raw = read_raw(spark, feed_dir, dataset)
    keys = REPORT_KEYS[dataset]
    # Whole-row groups: NULLs compare equal.  Copies share their first key, so one shuffle by it serves all groups of rows.
    distinct = raw.repartition(keys[0]).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Rows with the same references are looked up once.
    referring = [c for c, _, _ in REFERENCES.get(dataset, ())]
    alike = distinct.groupBy("file_date", *referring).agg(
        F.sum("_copies").alias("_rows"), F.sum(F.when(any_null(keys), F.col("_copies")).otherwise(0)).alias("_null_keys"),
        F.sum(F.col("_copies") - 1).alias("_repeated"))
    flagged, flags = _with_reference_flags(spark, feed_dir, alike, dataset)
    orphan = reduce(lambda a, b: a | b,
                    [F.col(c).isNotNull() & F.col(seen).isNull() for c, seen in flags],
                    F.lit(False))
    counts = flagged.groupBy("file_date").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_null_keys").alias("null_key_rows"),
        F.sum("_repeated").alias("repeated_rows"),
        F.sum(F.when(orphan, F.col("_rows")).otherwise(0)).alias("orphan_rows"),
    )
    # Null keys are left out while counting, and drops compared null-safely: a filter would reach the scan, and the rows would be shuffled again.
    conflicts = (distinct.groupBy("file_date", *keys).agg(F.count(F.lit(1)).alias("_versions"))
                 .groupBy(F.col("file_date").alias("_drop"))
                 .agg(F.count_if((F.col("_versions") >= 2) & ~any_null(("file_date", *keys))).alias("conflicting_keys")))
    return (counts.join(conflicts, F.col("file_date").eqNullSafe(F.col("_drop")), "left")
            .select(F.lit(DATASETS[dataset].raw_table).alias("table_name"), "file_date",
                    F.col("rows").cast("long"), F.col("null_key_rows").cast("long"),
                    F.col("repeated_rows").cast("long"),
                    F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
                    F.col("orphan_rows").cast("long")))


def validate_raw_drop(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quality report per raw table and drop: rows, NULL keys, repeated rows,
    conflicting keys and dangling references."""
    return reduce(DataFrame.unionByName, [_quality_of(spark, feed_dir, d) for d in LOAD_ORDER])


RESULT_CHECKS_ORDER = ("null_key", "unknown_race", "unknown_driver", "unknown_team")


def bad_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw result rows that cannot be reported, each with the first check it fails."""
    raw = read_raw(spark, feed_dir, "results").select(
        "resultId", "raceId", "driverId", "constructorId", "file_date")
    flagged = raw
    for col, ref, tag in (("raceId", "races", "_race"), ("driverId", "drivers", "_driver"),
                          ("constructorId", "constructors", "_team")):
        ids = _ids_per_drop(spark, feed_dir, ref, DATASETS[ref].raw_keys[0], tag)
        flagged = (flagged.join(ids, (flagged["file_date"] == ids[f"{tag}_drop"])
                                & (flagged[col] == ids[f"{tag}_id"]), "left")
                   .drop(f"{tag}_drop", f"{tag}_id"))
    checks: list[tuple[str, Column]] = [
        ("null_key", F.col("raceId").isNull() | F.col("driverId").isNull()),
        ("unknown_race", F.col("_race_seen").isNull()),
        ("unknown_driver", F.col("_driver_seen").isNull()),
        ("unknown_team", F.col("constructorId").isNull() | F.col("_team_seen").isNull()),
    ]
    return (flagged.withColumn("reason", first_failed_check(checks))
            .filter(F.col("reason").isNotNull())
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"),
                    F.col("constructorId").alias("constructor_id"), "file_date", "reason"))


def quarantine_bad_results(spark: SparkSession, feed_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the unreportable raw results to a quarantine table and read it back.

    The table is laid out by drop, so re-running a drop replaces only its rows.
    """
    path = quarantine_path or new_workspace(spark, "quarantine").table_path("results_quarantine")
    rejected = bad_results(spark, feed_dir)
    (rejected.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(path))
    back = spark.read.schema(rejected.schema).parquet(path)
    return back.select("result_id", "race_id", "driver_id", "constructor_id", "file_date", "reason")


def _comparable(df: DataFrame) -> list[Column]:
    """Every column except file_date, structs flattened so NULL fields compare equal."""
    out = []
    for f in df.schema.fields:
        if f.name == "file_date":
            continue
        if isinstance(f.dataType, T.StructType):
            out.extend(F.col(f"{f.name}.{sub.name}").alias(f"{f.name}__{sub.name}")
                       for sub in f.dataType.fields)
        else:
            out.append(F.col(f.name))
    return out


def _changes_of(spark: SparkSession, feed_dir: str, dataset: str, pairs: DataFrame) -> DataFrame:
    raw = read_raw(spark, feed_dir, dataset)
    key = DATASETS[dataset].raw_keys[0]
    flat = raw.select("file_date", *_comparable(raw))
    cols = [c for c in flat.columns if c != "file_date"]
    # Pair table: one row per consecutive pair of drops, so it is tiny and broadcast.
    new = (flat.join(pairs.select(F.col("later").alias("file_date"), "later"), "file_date")
               .drop("file_date").withColumn("_in_new", F.lit(True)).alias("n"))
    old = (flat.join(pairs.select(F.col("earlier").alias("file_date"), "later"), "file_date")
               .drop("file_date").withColumn("_in_old", F.lit(True)).alias("o"))
    joined = old.join(new, (F.col("o.later") == F.col("n.later")) & (F.col(f"o.{key}") == F.col(f"n.{key}")),
                      "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols])
    in_old, in_new = F.col("o._in_old").isNotNull(), F.col("n._in_new").isNotNull()
    per_pair = (joined.select(F.coalesce(F.col("o.later"), F.col("n.later")).alias("file_date"),
                              (in_new & ~in_old).alias("a"), (in_old & ~in_new).alias("r"),
                              (in_old & in_new & ~same).alias("c"))
                .groupBy("file_date")
                .agg(F.count(F.when(F.col("a"), 1)).alias("added"),
                     F.count(F.when(F.col("r"), 1)).alias("removed"),
                     F.count(F.when(F.col("c"), 1)).alias("changed")))
    return (pairs.select(F.col("later").alias("file_date"))
            .join(per_pair, "file_date", "left")
            .select(F.lit(DATASETS[dataset].raw_table).alias("table_name"), "file_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("added", "removed", "changed")]))


def dimension_changes_between_drops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dimension records added, removed and changed from each drop to the next."""
    dates = drop_dates(spark, feed_dir)
    schema = T.StructType([T.StructField("earlier", T.StringType()),
                           T.StructField("later", T.StringType())])
    pairs = spark.createDataFrame(list(zip(dates, dates[1:])), schema)
    return reduce(DataFrame.unionByName, [_changes_of(spark, feed_dir, d, pairs) for d in DIMENSIONS])
