"""Row history and keyed merges, checked against plain-Python versions of the rules."""

import datetime as dt
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.changes import delete_where, insert_missing, update_where, upsert_all, upsert_columns
from pitwall.operators.history import (as_of_timestamp, as_of_version, expire_stored, history_expire,
                                       history_record, history_start, history_summary, open_history,
                                       record_stored, store_history, unused_folders, version_overview)
from pitwall.plans import driver_history
from tests.compare import duckdb_rows
from tests.conftest import data_root

UTC = dt.timezone.utc
SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def day(n):
    return dt.datetime(2021, 1, n, tzinfo=UTC)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_history_versions_and_reads(spark):
    # Small states made up for the test: a NULL value, a change, a delete and a re-insert.
    s0 = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], SCHEMA)
    s1 = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d")], SCHEMA)
    s2 = spark.createDataFrame([(2, "b"), (3, "C"), (4, "d")], SCHEMA)
    h = history_start(s0, ["k"], day(1))
    h = history_record(h, s1, 1, day(2))
    h = history_record(h, s2, 2, day(3))
    assert h.rows.count() == 6
    assert h.rows.filter(F.col("valid_to_version").isNull()).count() == 3
    assert as_set(as_of_version(h, 0)) == as_set(s0)
    assert as_set(as_of_version(h, 1)) == as_set(s1)
    assert as_set(as_of_timestamp(h, day(2) + dt.timedelta(hours=5))) == as_set(s1)
    summary = {r.version: (r.rows_inserted, r.rows_updated, r.rows_deleted)
               for r in history_summary(h).collect()}
    assert summary == {0: (3, 0, 0), 1: (1, 1, 0), 2: (0, 1, 1)}
    with pytest.raises(ValueError):
        as_of_version(h, 3)
    with pytest.raises(ValueError):
        as_of_timestamp(h, day(1) - dt.timedelta(seconds=1))
    expired = history_expire(h, day(2))
    assert expired.rows.count() == 5
    assert as_set(as_of_version(expired, 2)) == as_set(s2)
    with pytest.raises(ValueError):
        as_of_version(expired, 0)
    with pytest.raises(ValueError):
        as_of_timestamp(expired, day(1))


def test_unchanged_write_leaves_no_trace(spark):
    s0 = spark.createDataFrame([(1, None), (2, "x")], SCHEMA)
    h = history_record(history_start(s0, ["k"], day(1)), s0, 1, day(2))
    assert h.rows.count() == 2
    assert {r.rows_inserted + r.rows_updated + r.rows_deleted
            for r in history_summary(h).filter("version = 1").collect()} == {0}


def test_merge_operators(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], SCHEMA)
    assert as_set(upsert_all(target, source, ["k"])) == {(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")}
    assert as_set(insert_missing(target, source, ["k"])) == {(1, "a"), (2, "b"), (None, "n"), (3, "c"), (None, "m")}
    assert as_set(delete_where(target, F.col("k") > 1)) == {(1, "a"), (None, "n")}
    assert as_set(update_where(target, F.col("k") == 1, {"v": F.upper("v")})) == {(1, "A"), (2, "b"), (None, "n")}


def _drivers_by_drop(feed_dir):
    raw = duckdb_rows("SELECT driverId, driverRef, number, code, name.forename, name.surname, dob, "
                      "nationality, file_date FROM raw_drivers", feed_dir)
    states = {}
    for key, ref, number, code, fore, sur, dob, nationality, file_date in raw:
        name = None if fore is None or sur is None else f"{fore} {sur}"
        states.setdefault(file_date, {})[key] = (ref, number, code, name, dob, nationality)
    return [states[d] for d in sorted(states)]


def _norm_value(v):
    return v


def test_drivers_history_matches_brute_force(spark):
    feed_dir = str(data_root() / "odd")
    states = _drivers_by_drop(feed_dir)
    expected = set()
    open_rows = {}
    for version, state in enumerate(states):
        for key in list(open_rows):
            if key not in state or state[key] != open_rows[key][0]:
                values, start = open_rows.pop(key)
                expected.add((key, *values, start, version))
        for key, values in state.items():
            if key not in open_rows:
                open_rows[key] = (values, version)
    for key, (values, start) in open_rows.items():
        expected.add((key, *values, start, None))
    got = driver_history.drivers_history(spark, feed_dir).collect()
    got_set = {(r.driver_id, r.driver_ref, r.number, r.code, r.name, r.dob, r.nationality,
                r.valid_from_version, r.valid_to_version) for r in got}
    norm = {tuple(_norm_value(v) for v in row) for row in expected}
    assert got_set == norm
    assert len(got) == len(expected)


def test_merge_scenario(spark):
    feed_dir = str(data_root() / "sf0.01")
    table = driver_history.run_merge_scenario(spark, feed_dir)
    src = duckdb_rows("SELECT driverId, dob, name.forename, name.surname FROM raw_drivers "
                      "WHERE file_date = '2021-03-28'", feed_dir)
    source = {key: (dob, f, s) for key, dob, f, s in src}
    expected = {}
    for step_date, ids, upper in driver_history.SCENARIO_STEPS:
        for i in ids:
            if i not in source:
                continue
            dob, f, s = source[i]
            if upper:
                f = None if f is None else f.upper()
                s = None if s is None else s.upper()
            if i in expected:
                expected[i] = (dob, f, s, expected[i][3], step_date)
            else:
                expected[i] = (dob, f, s, step_date, None)
    v2 = {r.driverId: (r.dob, r.forename, r.surname, r.createDate, r.updateDate) for r in table.read(2).collect()}
    assert v2 == {k: tuple(_norm_value(x) for x in v) for k, v in expected.items()}
    assert {k for k, v in v2.items() if v[4] is not None} == set(range(1, 11))
    v3 = {r.driverId for r in table.read(3).collect()}
    assert 1 not in v3 and len(v3) == len(v2) - 1
    assert {r.driverId: tuple(r)[1:] for r in table.read(4).collect()} == v2
    history = driver_history.merge_scenario_history(spark, feed_dir)
    assert history.count() == 31
    assert history.filter(F.col("valid_to_version").isNull()).count() == 20


@pytest.mark.parametrize("name", ["drivers_as_of_version", "drivers_as_of_timestamp", "drivers_history_summary"])
def test_history_reads_match_sql(spark, name):
    from pitwall.plans.sql_text import query_sql
    from tests.compare import assert_same_rows
    feed_dir = str(data_root() / "odd")
    assert_same_rows(getattr(driver_history, name)(spark, feed_dir), query_sql(name), feed_dir)


def test_merges_refuse_two_source_rows_with_one_key(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    twice = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(ValueError, match="several source rows"):
        upsert_all(target, twice, ["k"])
    with pytest.raises(ValueError, match="several source rows"):
        upsert_columns(target, twice, ["k"], {}, {"k": F.col("s.k")})


def test_stored_history_opens_in_another_session(spark, tmp_path):
    s0 = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    s1 = spark.createDataFrame([(1, "A"), (2, "b")], SCHEMA)
    s2 = spark.createDataFrame([(1, "A"), (2, "B"), (4, "d")], SCHEMA)
    h = history_record(history_record(history_start(s0, ["k"], day(1)), s1, 1, day(2)), s2, 2, day(3))
    store_history(history_expire(h, day(2)), str(tmp_path / "history"))
    opened = open_history(spark.newSession(), str(tmp_path / "history"))
    assert as_set(as_of_version(opened, 1)) == as_set(s1)
    assert (opened.keys, opened.versions, opened.horizon_ts) == (("k",), h.versions, day(2))
    for refused in (lambda: as_of_version(opened, 0), lambda: as_of_timestamp(opened, day(1))):
        with pytest.raises(ValueError, match="retention horizon"):
            refused()
    assert [tuple(r)[2:] for r in version_overview(opened).orderBy("version").collect()] == [(False, None, None), (True, 2, 1), (True, 3, 0)]


def test_reopened_drivers_history(spark, small_feed_dir):
    states = _drivers_by_drop(small_feed_dir)
    got = [tuple(r) for r in driver_history.drivers_history_reopened(spark, small_feed_dir).orderBy("version").drop("ts").collect()]
    changed = sum(states[2].get(k) != v for k, v in states[1].items())
    assert got == [(0, False, None, None), (1, True, len(states[1]), changed), (2, True, len(states[2]), 0)]


def files_of(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_stored_history_writes_closed_rows_once_and_reads_skip_them(spark, tmp_path):
    path = str(tmp_path / "history")
    states = [spark.createDataFrame([(k, f"{k}-{k < n}") for k in range(100)], SCHEMA) for n in (0, 1, 3)]
    grown = history_start(states[0], ["k"], day(1))
    store_history(grown, path)
    before = None
    for version in (1, 2):
        grown = history_record(grown, states[version], version, day(version + 1))
        stored = record_stored(spark, path, states[version], version, day(version + 1))
        closed = files_of(stored.rows.filter("valid_to_version = 1"))
        assert before is None or closed == before
        before = closed
    assert sorted(stored.rows.collect(), key=str) == sorted(grown.rows.collect(), key=str)
    assert stored.versions == grown.versions
    for version, state in enumerate(states):
        assert as_set(as_of_version(stored, version)) == as_set(state)
    # Damage, made up for the test, to the files of version 1 shows which reads open them.
    for name in before:
        Path(urlparse(name).path).write_bytes(b"damaged")
    assert as_set(as_of_version(stored, 2)) == as_set(states[2])
    assert as_set(as_of_timestamp(stored, day(2))) == as_set(states[1])
    with pytest.raises(Exception, match="damaged|Parquet|[Cc]hecksum"):
        as_of_version(stored, 0).collect()


def test_stored_history_survives_stopped_writes_and_expires_without_rewriting(spark, tmp_path):
    path = str(tmp_path / "history")
    s0 = spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)
    none = spark.createDataFrame([], SCHEMA)
    store_history(history_start(s0, ["k"], day(1)), path)
    # A write that stopped before its log entry: its rows must never be seen.
    stray = history_start(spark.createDataFrame([(9, "stray")], SCHEMA), ["k"], day(2), 1).rows
    stray.withColumn("valid_write", F.lit("stopped")).write.mode("append").partitionBy("valid_to_version", "valid_write").parquet(f"{path}/rows")
    assert as_set(as_of_version(open_history(spark, path), 0)) == as_set(s0)
    emptied = record_stored(spark, path, none, 1, day(2))
    assert as_set(as_of_version(emptied, 1)) == set() and as_set(as_of_version(emptied, 0)) == as_set(s0)
    again = record_stored(spark, path, s0, 2, day(3))
    assert [tuple(r)[2:] for r in history_summary(again).orderBy("version").collect()] == [(2, 0, 0), (0, 0, 2), (2, 0, 0)]
    with pytest.raises(ValueError, match="before the last one"):
        record_stored(spark, path, s0, 3, day(2))
    with pytest.raises(ValueError, match="already holds"):
        store_history(again, path)
    files = sorted(Path(path, "rows").rglob("*.parquet"))
    expired = expire_stored(spark, path, day(2))
    assert sorted(Path(path, "rows").rglob("*.parquet")) == files
    assert sorted(expired.rows.collect()) == sorted(history_expire(again, day(2)).rows.collect())
    assert as_set(as_of_timestamp(expired, day(2) + dt.timedelta(hours=1))) == set()
    with pytest.raises(ValueError, match="retention horizon"):
        as_of_version(expired, 0)
    # Deleting what no read opens changes nothing.
    unused = unused_folders(spark, path)
    assert len(unused) == 3 and any("stopped" in folder for folder in unused)
    for folder in unused:
        shutil.rmtree(folder)
    assert as_set(as_of_version(open_history(spark, path), 2)) == as_set(s0)


def test_history_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "history")
    store_history(history_start(spark.createDataFrame([], SCHEMA), ["k"], day(1)), path)
    assert as_of_version(open_history(spark, path), 0).collect() == []
    assert as_set(as_of_version(record_stored(spark, path, spark.createDataFrame([(1, "a")], SCHEMA), 1, day(2)), 1)) == {(1, "a")}


def test_drivers_history_goes_on_where_it_stopped(spark, small_feed_dir, tmp_path):
    path = str(tmp_path / "drivers")
    drops = driver_history.drop_dates(spark, small_feed_dir)
    first = driver_history.dimension_state(spark, small_feed_dir, "drivers", drops[0]).select(*driver_history.DRIVER_COLUMNS)
    store_history(history_start(first, ["driver_id"], dt.datetime.fromisoformat(drops[0])), path)
    kept = driver_history.keep_drivers_history(spark, small_feed_dir, path)
    assert sorted(map(str, kept.rows.collect())) == sorted(map(str, driver_history.drivers_history(spark, small_feed_dir).collect()))
    files = sorted(tmp_path.rglob("*.parquet"))
    driver_history.keep_drivers_history(spark, small_feed_dir, path)
    assert sorted(tmp_path.rglob("*.parquet")) == files
    without = driver_history.keep_drivers_history(spark, small_feed_dir, str(tmp_path / "without"), [drops[1]])
    assert [ts.date().isoformat() for _, ts in without.versions] == [drops[0], *drops[2:]]
    assert as_set(as_of_version(without, 1)) == as_set(as_of_version(kept, 2))
