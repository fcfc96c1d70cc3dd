"""Season standings kept as running totals: corrected races, stopped runs and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest
from pitwall.schemas import DATASETS
from pitwall.sinks.tables import finish_interrupted_overwrite, overwrite_partitions, stored_labels
from pitwall.sources.feed import drop_dates

RESULTS = "race_id long, race_year int, driver_name string, driver_nationality string, team string, points float, position int"
FIRST = [(1, 2020, "Ann", "A", "Red", 25.0, 1), (1, 2020, "Bob", "B", "Red", 12.5, 2), (2, 2020, "Bob", "B", "Blue", 25.0, 1),
         (3, 2021, "Ann", None, "Red", None, None), (1500, None, "Cat", "C", "Blue", 1.0, 10)]
# Race 2 gets another winner, race 3 moves to 2020, and nothing is left of race 1500.
CORRECTED = [(2, 2020, "Ann", "A", "Red", 25.0, 1), (2, 2020, "Bob", "B", "Blue", 18.0, 2), (3, 2020, "Ann", None, "Red", None, None)]


def test_a_commit_stopped_between_deleting_and_renaming_loses_nothing(spark, tmp_path):
    table, staging = str(tmp_path / "table"), tmp_path / "table" / ".spark-staging-0"
    schema = "v int, part long"
    overwrite_partitions(spark.createDataFrame([(1, 1), (2, 2)], schema), table, ["part"])
    # What a stopped commit leaves: part 3 is new and not in its place yet, part 2 is replaced.
    spark.createDataFrame([(20, 2), (30, 3)], schema).write.partitionBy("part").parquet(str(staging))
    for _ in range(2):
        finish_interrupted_overwrite(spark, table, schema, ["part"])
        assert {tuple(r) for r in spark.read.schema(schema).parquet(table).collect()} == {(1, 1), (20, 2), (30, 3)}
        assert (staging / "_FINISHED").exists()


def test_joining_stored_labels_prunes_the_scan(spark, tmp_path):
    table = str(tmp_path / "table")
    overwrite_partitions(spark.range(100).withColumn("part", F.col("id") % 10), table, ["part"])
    labels = stored_labels(spark.range(1000).filter("id < 2").select(F.col("id").alias("part")), str(tmp_path / "labels"))
    found = spark.read.schema("id long, part long").parquet(table).join(labels, "part", "left_semi")
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20


def _changed_feed(spark, feed_dir, out, dataset, change):
    for spec in DATASETS.values():
        raw = spark.read.parquet(f"{feed_dir}/{spec.raw_table}.parquet")
        (change(raw) if spec is DATASETS[dataset] else raw).write.parquet(f"{out}/{spec.raw_table}.parquet")
    return str(out)


def test_a_mended_drop_leaves_no_quarantined_rows(spark, small_feed_dir, tmp_path):
    from pitwall.operators.quality import read_quarantine
    date = drop_dates(spark, small_feed_dir)[0]
    broken = F.when(F.col("resultId") % 50 == 0, None).otherwise(F.col("driverId"))
    feed = _changed_feed(spark, small_feed_dir, tmp_path, "results", lambda raw: raw.withColumn("driverId", broken))
    mended = _changed_feed(spark, small_feed_dir, tmp_path / "mended", "results", lambda raw: raw.filter(F.col("driverId").isNotNull()))
    store = ingest.open_store(spark)
    held = []
    for folder in (feed, mended):
        ingest.load_fact_drop(spark, folder, store, "results", date, counts=False)
        held.append(read_quarantine(spark, store.quarantine("results"), "file_date").count())
    assert held[0] > 0 and held[1] == 0
