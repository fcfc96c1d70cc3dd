"""Approximate statistics stay within their stated error of the exact values."""

import math

import pandas as pd
import pytest

from pitwall.plans import reports
from pitwall.plans.sql_text import query_sql
from tests.compare import duckdb_frame
from tests.conftest import data_root

FEEDS = ["sf0.01", "odd"]


def _key(value):
    return None if pd.isna(value) else int(value)


@pytest.mark.parametrize("feed", FEEDS)
def test_drivers_per_season_within_five_percent(spark, feed):
    feed_dir = str(data_root() / feed)
    got = {r.race_year: r.drivers for r in reports.approx_drivers_per_season(spark, feed_dir).collect()}
    exact = duckdb_frame(query_sql("exact_drivers_per_season"), feed_dir)
    want = {_key(y): n for y, n in zip(exact.race_year, exact.drivers)}
    assert set(got) == set(want)
    for season, n in want.items():
        assert abs(got[season] - n) <= 0.05 * n, (season, got[season], n)


@pytest.mark.parametrize("feed", FEEDS)
def test_lap_quantiles_within_one_percent(spark, feed):
    feed_dir = str(data_root() / feed)
    got = {r.circuit_id: r for r in reports.approx_median_lap_per_circuit(spark, feed_dir).collect()}
    laps = duckdb_frame(query_sql("timed_laps_per_circuit"), feed_dir)
    assert set(got) == {_key(c) for c in laps.circuit_id.unique()}
    for circuit, group in laps.groupby("circuit_id", dropna=False):
        circuit = _key(circuit)
        values = sorted(group.milliseconds)
        n = len(values)
        row = got[circuit]
        assert row.laps == n
        for q, approx in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            exact = values[max(math.ceil(q * n) - 1, 0)]
            assert abs(approx - exact) <= 0.01 * exact, (circuit, q, approx, exact)
