"""Stored, drop-by-drop loading against SQL, plus the load rules themselves."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest
from pitwall.plans.sql_text import query_sql
from pitwall.plans.tables import fact_state
from pitwall.schemas import DATASETS
from pitwall.sources.feed import drop_dates
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

JOBS = {
    "ingest_circuits": ingest.ingest_circuits,
    "ingest_races": ingest.ingest_races,
    "ingest_constructors": ingest.ingest_constructors,
    "ingest_drivers": ingest.ingest_drivers,
    "ingest_results": ingest.ingest_results,
    "ingest_pit_stops": ingest.ingest_pit_stops,
    "ingest_lap_times": ingest.ingest_lap_times,
    "ingest_qualifying": ingest.ingest_qualifying,
    "ingest_batch": ingest.ingest_batch,
    "load_all_drops": ingest.load_all_drops,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name):
    feed_dir = str(data_root() / "odd")
    assert_same_rows(JOBS[name](spark, feed_dir), query_sql(name), feed_dir)


def _frame(df):
    return rows_of(df.drop("ingestion_date").toPandas(), [c for c in df.columns if c != "ingestion_date"])


def test_drop_by_drop_equals_rebuild_and_replay_is_idempotent(spark, small_feed_dir):
    store = ingest.open_store(spark)
    dates = drop_dates(spark, small_feed_dir)
    for d in dates:
        ingest.load_fact_drop(spark, small_feed_dir, store, "results", d)
    first = _frame(ingest.read_table(spark, store, "results"))
    assert first == _frame(fact_state(spark, small_feed_dir, "results"))
    ingest.load_fact_drop(spark, small_feed_dir, store, "results", dates[-1])
    assert _frame(ingest.read_table(spark, store, "results")) == first


def test_resume_after_stop_loads_remaining_drops_once(spark, small_feed_dir):
    store = ingest.open_store(spark)
    partial = ingest.run_all_drops(spark, small_feed_dir, store, stop_after=1)
    assert partial.select("file_date").distinct().count() == 1
    full = ingest.run_all_drops(spark, small_feed_dir, store)
    fresh = ingest.run_all_drops(spark, small_feed_dir, ingest.open_store(spark))
    assert _frame(full) == _frame(fresh)
    for name in ("results", "lap_times", "pit_stops", "qualifying"):
        assert _frame(ingest.read_table(spark, store, name)) == _frame(fact_state(spark, small_feed_dir, name))


def test_bad_drop_date_is_refused(spark, small_feed_dir):
    with pytest.raises(ValueError):
        ingest.run_ingest_batch(spark, small_feed_dir, ingest.open_store(spark), "2021-13-40")


def test_quarantine_holds_null_keys(spark):
    feed_dir = str(data_root() / "odd")
    store = ingest.open_store(spark)
    for d in drop_dates(spark, feed_dir):
        ingest.load_fact_drop(spark, feed_dir, store, "lap_times", d)
    bad = spark.read.parquet(store.quarantine("lap_times"))
    assert bad.count() > 0
    assert bad.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                      & F.col("lap").isNotNull()).count() == 0


def _files(root):
    import os
    from urllib.parse import urlparse
    out = {}
    for folder, _, names in os.walk(urlparse(root).path):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                out[path] = os.stat(path).st_mtime_ns
    return out


def test_untouched_buckets_keep_their_files(spark, feed_dir):
    import os

    dates = drop_dates(spark, feed_dir)
    store = ingest.FeedStore(ingest.open_store(spark).root, bucket_width=10)
    for d in dates[:-1]:
        ingest.load_fact_drop(spark, feed_dir, store, "results", d, counts=False)
    before = _files(store.table("results"))
    touched = {r[0] // 10 for r in spark.read.parquet(f"{feed_dir}/raw_results.parquet")
               .filter(F.col("file_date") == dates[-1]).select("raceId").distinct().collect()
               if r[0] is not None}
    ingest.load_fact_drop(spark, feed_dir, store, "results", dates[-1], counts=False)
    after = _files(store.table("results"))

    def bucket(path):
        return int(os.path.basename(os.path.dirname(path)).split("=")[1])

    untouched = {p: t for p, t in before.items() if bucket(p) not in touched}
    assert untouched, "the feed should leave some buckets untouched"
    assert {p: t for p, t in after.items() if bucket(p) not in touched} == untouched


def test_failed_table_is_reported_and_others_stay_loaded(spark, small_feed_dir):
    import shutil
    import tempfile
    from pathlib import Path

    feed = Path(tempfile.mkdtemp(prefix="feed-missing-"))
    for src in Path(small_feed_dir).glob("raw_*.parquet"):
        if src.name != "raw_qualifying.parquet":
            shutil.copy(src, feed / src.name)
    store = ingest.open_store(spark)
    last = drop_dates(spark, str(feed))[-1]
    with pytest.raises(ingest.LoadError) as failure:
        ingest.run_ingest_batch(spark, str(feed), store, last)
    assert failure.value.table == "qualifying"
    assert sorted(c[0] for c in failure.value.counts) == sorted(
        ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times"])
    for name in ("circuits", "results", "lap_times"):
        assert ingest.read_table(spark, store, name).count() > 0


def _redated(spark, feed_dir, out, dataset, old, new):
    """A copy of the feed in which one table's rows of drop ``old`` are dated ``new``."""
    for spec in DATASETS.values():
        raw = spark.read.parquet(f"{feed_dir}/{spec.raw_table}.parquet")
        if spec is DATASETS[dataset]:
            raw = raw.withColumn("file_date", F.when(F.col("file_date") == old, new).otherwise(F.col("file_date")))
        raw.write.parquet(f"{out}/{spec.raw_table}.parquet")
    return str(out)


def test_a_drop_found_only_in_a_fact_table_is_loaded(spark, small_feed_dir, tmp_path):
    feed = _redated(spark, small_feed_dir, tmp_path, "results", "2021-03-28", "2021-04-04")
    assert "2021-04-04" in drop_dates(spark, feed)
    loaded = ingest.ingest_results(spark, feed).drop("ingestion_date")
    assert sorted(map(str, loaded.collect())) == sorted(map(str, fact_state(spark, feed, "results").select(*loaded.columns).collect()))
    assert ingest.load_all_drops(spark, feed).count() == 8 * len(drop_dates(spark, feed))


def test_reloading_an_old_drop_last_changes_nothing(spark, small_feed_dir):
    store = ingest.open_store(spark)
    dates = drop_dates(spark, small_feed_dir)
    for date in [*dates, dates[0]]:
        ingest.load_fact_drop(spark, small_feed_dir, store, "results", date, counts=False)
    stored = ingest.read_table(spark, store, "results").drop("ingestion_date")
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact_state(spark, small_feed_dir, "results").select(*stored.columns).collect()))


def test_loading_continues_after_a_first_write_that_stored_nothing(spark, small_feed_dir, tmp_path):
    store = ingest.open_store(spark, str(tmp_path))
    (tmp_path / "tables" / "results" / "_temporary").mkdir(parents=True)
    counts = ingest.load_fact_drop(spark, small_feed_dir, store, "results", "1999-01-01")
    assert counts == ("results", 0, 0, 0) and ingest.read_table(spark, store, "results").count() == 0
    assert ingest.load_fact_drop(spark, small_feed_dir, store, "results", drop_dates(spark, small_feed_dir)[0])[3] > 0
