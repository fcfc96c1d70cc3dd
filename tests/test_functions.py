"""Scalar functions on awkward input; ANSI mode stays on, so a bad value must not fail."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import duration_ms, full_name, position_points, race_start_timestamp, truncate_to_int


def test_start_timestamp_accepts_only_clock_times(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    rows = [("14:00:00", dt.date(2021, 3, 28)), ("\\N", dt.date(2021, 3, 28)), ("", dt.date(2021, 3, 28)),
            ("1400", dt.date(2021, 3, 28)), ("14:00", dt.date(2021, 3, 28)), ("25:10:00", dt.date(2021, 3, 28)),
            ("14.10.00", dt.date(2021, 3, 28)), ("14:00:00\n", dt.date(2021, 3, 28)), (" 14:00:00", dt.date(2021, 3, 28)),
            ("23:59:59", dt.date(2020, 12, 31)), ("14:00:00", None), (None, dt.date(2021, 3, 28))]
    df = spark.createDataFrame(rows, "time string, date date")
    got = [r.ts for r in df.select(F.unix_seconds(race_start_timestamp("date", "time")).alias("ts")).collect()]
    utc = dt.timezone.utc
    assert got == [int(dt.datetime(2021, 3, 28, 14, tzinfo=utc).timestamp())] + [None] * 8 + \
        [int(dt.datetime(2020, 12, 31, 23, 59, 59, tzinfo=utc).timestamp()), None, None]


def test_duration_text_to_milliseconds(spark):
    texts = ["22.345", "16:44.340", "0.001", " 22.345", "22.345 ", "22.34", "1:2.345", "", None, "abc", "22,345"]
    df = spark.createDataFrame([(t,) for t in texts], T.StructType([T.StructField("d", T.StringType())]))
    got = [r.ms for r in df.select(duration_ms("d").alias("ms")).collect()]
    assert got == [22345, 1004340, 1, None, None, None, None, None, None, None, None]


def test_names_scores_and_truncation(spark):
    df = spark.createDataFrame([("Ada", "Ash", 1, 12.5), (None, "Ash", 10, -1.5), ("Ada", None, None, None)],
                               "f string, s string, p int, x float")
    got = [tuple(r) for r in df.select(full_name("f", "s"), position_points("p"), truncate_to_int("x")).collect()]
    assert got == [("Ada Ash", 10, 12), (None, 1, -1), (None, None, None)]
