"""Physical plans: filters reach the scan, no Python runs per row, no Cartesian
products, and global ranks keep the rows spread over many tasks."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, rank_over_ranges
from pitwall.plans import audits, circuits, dominance, marts, reports

JOBS = [marts.race_results, marts.driver_standings, marts.calculated_race_results,
        dominance.driver_ranking, dominance.top_team_seasons, dominance.team_season_ranking,
        reports.lap_time_consistency, reports.fastest_laps_per_race, reports.laps_led_per_driver,
        reports.circuit_lap_records, reports.teammate_battles, reports.driver_career_summary,
        reports.approx_median_lap_per_circuit, audits.validate_raw_drop,
        audits.dimension_changes_between_drops, circuits.circuit_races_full, circuits.circuits_without_races]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, small_feed_dir, job):
    plan = plan_of(job(spark, small_feed_dir))
    assert not [k for k in FORBIDDEN if k in plan]


def test_drop_filter_reaches_dimension_scan(spark, small_feed_dir):
    plan = plan_of(circuits.circuit_races_inner(spark, small_feed_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(file_date," in p and "LessThan(circuitId,70)" in p for p in pushed)


def test_results_scan_reads_only_used_columns(spark, small_feed_dir):
    plan = plan_of(reports.retirement_rate_by_season(spark, small_feed_dir))
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*raw_results", plan)
    cols = {c.split("#")[0] for c in scan.group(1).split(",")}
    assert "fastestLapTime" not in cols and "statusId" not in cols


@pytest.mark.parametrize("partitions", [8, 64])
def test_global_rank_equals_a_window_over_the_whole_table(spark, partitions):
    value = F.when(F.col("id") % 1001 != 0, F.pmod(F.hash("id"), F.lit(20_000)) * 0.25)
    df = spark.range(60_000).select("id", F.when(F.col("id") % 5 == 0, 7.0).otherwise(value).alias("v"), F.lit("x").alias("unused"))
    ranked = global_rank(df, "v", "r", partitions=partitions).select("id", "r")
    df.createOrReplaceTempView("to_rank")
    expected = spark.sql("SELECT id, rank() OVER (ORDER BY v DESC NULLS LAST) AS r FROM to_rank")
    assert ranked.count() == 60_000 and ranked.exceptAll(expected).isEmpty()


def test_several_tasks_rank_a_group_that_holds_most_rows(spark):
    season = F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 10 == 0, 2020).otherwise(2021)
    df = spark.range(40_000).select("id", season.alias("season"), F.when(F.col("id") % 7 != 0, F.pmod(F.hash("id"), F.lit(5000))).alias("points"),
                                    (F.col("id") % 3).alias("wins"))
    ranked = rank_over_ranges(df, ["season"], {"points": True, "wins": False}, partitions=16)
    df.createOrReplaceTempView("to_rank")
    expected = spark.sql("SELECT *, rank() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST, wins) AS rank FROM to_rank")
    assert ranked.count() == 40_000 and ranked.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("dataset", ["results", "lap_times"])
def test_latest_drop_dedup_limits_before_the_shuffle(spark, small_feed_dir, dataset):
    from pitwall.plans.tables import fact_state
    plan = plan_of(fact_state(spark, small_feed_dir, dataset))
    assert plan.count("WindowGroupLimit") == 2


def test_head_to_head_sorts_no_team_group_in_one_task(spark, small_feed_dir):
    plan = plan_of(reports.teammate_battles(spark, small_feed_dir))
    windows = [line for line in plan.splitlines() if "+- Window [" in line or line.startswith("Window [")]
    assert windows and not [w for w in windows if "constructor" in w]


def test_laps_that_hold_no_record_are_left_out_before_the_shuffle(spark, small_feed_dir):
    plan = plan_of(reports.circuit_lap_records(spark, small_feed_dir))
    assert len(re.findall(r"WindowGroupLimit \[circuit_id", plan)) == 2


def test_every_holder_of_a_minimum_stays(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 7, "c"), (None, 3, "d"), (None, None, "e"), (2, None, "f")], "group int, v int, name string")
    assert {r["name"] for r in reports._holders_of_minimum(df, "group", "v").collect()} == {"a", "b", "d"}


def test_all_counts_of_a_quality_report_share_one_shuffle_of_the_rows(spark, small_feed_dir):
    report = audits._quality_of(spark, small_feed_dir, "lap_times")
    assert report.collect()
    assert "ReusedExchange" in plan_of(report)
