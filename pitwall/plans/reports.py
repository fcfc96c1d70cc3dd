"""Race analytics over the loaded feed: laps, pit stops, qualifying, careers, seasons.

Every job reads the fact tables as they stand after all drops (see
``pitwall.plans.tables``) and the dimensions of the latest drop.  Aggregations
run partial-then-final, so a driver or race that owns a large share of the rows
is combined on the map side before any shuffle; "ties keep every holder"
queries cut each group to its best rows there, instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import duration_ms, is_clock_time
from pitwall.operators.changes import delete_where, update_where
from pitwall.operators.ranking import rank_in_group
from pitwall.plans import marts
from pitwall.plans.marts import calculated_rows, dimensions, race_results
from pitwall.plans.tables import (dimension_state, lap_times_state, pit_stops_state,
                                  qualifying_state, results_state)
from pitwall.sources.feed import read_raw, validate_drop_date


def _races(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dimension_state(spark, feed_dir, "races").select("race_id", "race_year", "circuit_id")


def _holders_of_minimum(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the minimum of their ``group`` (a NULL group is a group).

    Spark limits each group to its best rows before the shuffle, so few rows move.
    """
    best = F.rank().over(Window.partitionBy(group).orderBy(value))
    return df.filter(F.col(value).isNotNull()).withColumn("_rank", best).filter("_rank = 1").drop("_rank")


def pit_stop_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops per race and driver: how many, total and longest time in the pit lane."""
    return (pit_stops_state(spark, feed_dir)
            .groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("milliseconds").cast("long").alias("total_pit_ms"),
                 F.max("milliseconds").alias("longest_pit_ms"),
                 F.max("lap").alias("last_stop_lap")))


def fastest_laps_per_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The fastest lap of every race; a tie keeps every holder."""
    laps = (lap_times_state(spark, feed_dir)
            .filter(F.col("milliseconds").isNotNull())
            .select("race_id", "driver_id", "lap", "milliseconds"))
    return _holders_of_minimum(laps, "race_id", "milliseconds")


def lap_time_consistency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per race and driver: laps timed, best, mean and sample spread of lap times."""
    return (lap_times_state(spark, feed_dir)
            .filter(F.col("milliseconds").isNotNull())
            .groupBy("race_id", "driver_id")
            .agg(F.count("milliseconds").alias("timed_laps"),
                 F.min("milliseconds").alias("best_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.stddev_samp("milliseconds").alias("stddev_ms")))


def laps_led_per_driver(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career laps completed and laps led (running first) per driver."""
    return (lap_times_state(spark, feed_dir)
            .groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("laps_completed"),
                 F.count(F.when(F.col("position") == 1, 1)).alias("laps_led"),
                 F.count_distinct("race_id").alias("races")))


def qualifying_vs_finish(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Qualifying position beside starting grid and finish, per race and driver."""
    q = qualifying_state(spark, feed_dir).select(
        "race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = results_state(spark, feed_dir).select(
        "race_id", "driver_id", "grid", F.col("position").alias("finish_position"))
    return (q.join(r, ["race_id", "driver_id"])
            .withColumn("places_gained",
                        (F.col("qualifying_position") - F.col("finish_position")).cast("int")))


def circuit_lap_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The all-time fastest race lap at each circuit; ties keep every holder."""
    laps = (lap_times_state(spark, feed_dir)
            .filter(F.col("milliseconds").isNotNull())
            .join(_races(spark, feed_dir), "race_id")
            .select("circuit_id", "driver_id", "race_id", "race_year", "lap", "milliseconds"))
    return _holders_of_minimum(laps, "circuit_id", "milliseconds")


def driver_career_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career record per driver: seasons, starts, wins, podiums, classified, points."""
    res = results_state(spark, feed_dir).select("race_id", "driver_id", "position", "points")
    seasons = _races(spark, feed_dir).select("race_id", "race_year")
    careers = (res.join(seasons, "race_id", "left")
               .groupBy("driver_id")
               .agg(F.min("race_year").alias("first_season"),
                    F.max("race_year").alias("last_season"),
                    F.count(F.lit(1)).alias("starts"),
                    F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
                    F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
                    F.count("position").alias("classified"),
                    F.sum(F.col("points").cast("double")).alias("total_points")))
    names = dimension_state(spark, feed_dir, "drivers").select("driver_id", F.col("name").alias("driver_name"))
    return (careers.join(names, "driver_id", "left")
            .select("driver_id", "driver_name", "first_season", "last_season", "starts",
                    "wins", "podiums", "classified", "total_points"))


def retirement_rate_by_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season: entries, classified entries and the share not classified."""
    return (results_state(spark, feed_dir).select("race_id", "position")
            .join(_races(spark, feed_dir), "race_id")
            .groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("position").alias("classified"))
            .withColumn("unclassified_share",
                        F.lit(1.0) - F.col("classified") / F.col("entries")))


def head_to_head(entries: DataFrame, count_name: str) -> DataFrame:
    """Per season, team and driver: events shared with at least one placed team-mate,
    and how often the driver placed ahead of every one of them.

    ``entries`` holds race_id, race_year, constructor_id, driver_id and a non-NULL
    position.  Car counts and the best position per (race, team) are partial-then-
    final aggregates joined back, so a crowded group is never sorted in one task.
    """
    cars = entries.groupBy("race_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("_cars"), F.min("position").alias("_best"))
    at_best = (entries.join(cars, ["race_id", "constructor_id"])
               .filter(F.col("position") == F.col("_best"))
               .groupBy("race_id", "constructor_id").agg(F.count(F.lit(1)).alias("_at_best")))
    shared = (entries.join(cars.filter(F.col("_cars") >= 2), ["race_id", "constructor_id"])
              .join(at_best, ["race_id", "constructor_id"]))
    ahead = (F.col("position") == F.col("_best")) & (F.col("_at_best") == 1)
    return (shared.groupBy("race_year", "constructor_id", "driver_id")
            .agg(F.count(F.lit(1)).alias(count_name), F.count(F.when(ahead, 1)).alias("ahead")))


def teammate_battles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season, team and driver: races shared with a classified team-mate, and
    how often the driver finished ahead of every classified team-mate."""
    classified = (results_state(spark, feed_dir)
                  .filter(F.col("position").isNotNull() & F.col("constructor_id").isNotNull())
                  .select("race_id", "driver_id", "constructor_id", "position")
                  .join(_races(spark, feed_dir).select("race_id", "race_year"), "race_id"))
    return head_to_head(classified, "shared_races")


def pit_stop_duration_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse duration text to milliseconds and flag rows disagreeing with the delivered value."""
    stops = pit_stops_state(spark, feed_dir).withColumn("duration_ms", duration_ms("duration"))
    return stops.select("race_id", "driver_id", "stop", "duration", "milliseconds", "duration_ms",
                        (F.col("duration_ms") == F.col("milliseconds").cast("long")).alias("agrees"))


def race_start_time_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar rows whose start time is present but malformed, per drop."""
    races = read_raw(spark, feed_dir, "races")
    t = F.col("time")
    bad = t.isNotNull() & (t != F.lit("\\N")) & ~F.coalesce(is_clock_time(t), F.lit(False))
    return races.filter(bad).select(F.col("raceId").alias("race_id"), "file_date", "time")


def driver_name_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Names shared by different drivers in the latest drop, with the ids sharing them."""
    drivers = dimension_state(spark, feed_dir, "drivers").filter(F.col("name").isNotNull())
    return (drivers.groupBy("name")
            .agg(F.count_distinct("driver_id").alias("driver_count"),
                 F.array_sort(F.collect_set("driver_id")).alias("driver_ids"))
            .filter(F.col("driver_count") >= 2))


def approx_drivers_per_season(spark: SparkSession, feed_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per season (HyperLogLog++, mergeable partial sketches)."""
    return (results_state(spark, feed_dir).select("race_id", "driver_id")
            .join(_races(spark, feed_dir).select("race_id", "race_year"), "race_id")
            .groupBy("race_year")
            .agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers")))


def approx_median_lap_per_circuit(spark: SparkSession, feed_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Exact lap count and approximate median and 90th-percentile lap time per circuit.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    circuit holding most laps is summarised on the map side.
    """
    laps = (lap_times_state(spark, feed_dir)
            .filter(F.col("milliseconds").isNotNull())
            .select("race_id", "milliseconds")
            .join(_races(spark, feed_dir).select("race_id", "circuit_id"), "race_id"))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps",
                    F.col("_q")[0].cast("double").alias("median_ms"),
                    F.col("_q")[1].cast("double").alias("p90_ms")))


def results_rows_per_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load audit: stored result rows per race, highest race id first."""
    return (results_state(spark, feed_dir).groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("race_id").desc()))


def season_summary(spark: SparkSession, feed_dir: str, season: int = 2020) -> DataFrame:
    """One season's result rows, distinct race names and total points."""
    rr = race_results(spark, feed_dir).filter(F.col("race_year") == F.lit(season))
    return rr.agg(F.count("race_name").alias("result_rows"),
                  F.count_distinct("race_name").alias("distinct_race_names"),
                  F.sum(F.col("points").cast("double")).alias("total_points"))


def driver_season_points(spark: SparkSession, feed_dir: str,
                         seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Points and races per driver name in chosen seasons, ranked within each season."""
    rr = race_results(spark, feed_dir).filter(F.col("race_year").isin(list(seasons)))
    totals = rr.groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("races"))
    ranked = rank_in_group(totals, ["race_year"], [F.col("total_points").desc_nulls_last()])
    return ranked.select("race_year", "driver_name", "total_points", "races",
                         F.col("rank").cast("int").alias("rank"))


def calculated_reconcile_counts(spark: SparkSession, feed_dir: str,
                                file_date: str = "2021-04-18") -> DataFrame:
    """Top-ten rows one drop offers beside the rows the whole table holds, in one pass."""
    validate_drop_date(file_date)
    dims = dimensions(spark, feed_dir)
    calc = calculated_rows(results_state(spark, feed_dir), dims["races"], dims["drivers"],
                           dims["constructors"], carry=("file_date",))
    return calc.agg(F.count(F.when(F.col("file_date") == F.lit(file_date), 1)).alias("batch_rows"),
                    F.count(F.lit(1)).alias("table_rows"))


def rescore_top_ten_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every result, with top-ten finishes rescored to 11 minus position."""
    res = results_state(spark, feed_dir).select("race_id", "driver_id", "position", "points")
    return update_where(res, F.col("position") <= 10,
                        {"points": (F.lit(11) - F.col("position")).cast("float")})


def delete_unscored_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Results without those classified below tenth; unclassified results stay."""
    res = results_state(spark, feed_dir).select("race_id", "driver_id", "position", "points")
    return delete_where(res, F.col("position") > 10)


def points_gap_to_champion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season and driver: standing, points and points behind the season's leader.

    The leader's total is a per-season maximum joined back (one row per season),
    so no season is gathered into one task beyond its own standings.
    """
    standings = marts.driver_standings(spark, feed_dir)
    best = standings.groupBy(F.col("race_year").alias("_season")).agg(
        F.max("total_points").alias("_leader_points"))
    return (standings.join(best, F.col("race_year").eqNullSafe(F.col("_season")))
            .select("race_year", "driver_name", "driver_nationality", "total_points", "rank",
                    (F.col("_leader_points") - F.col("total_points")).alias("points_behind")))


def qualifying_teammate_battles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season, team and driver: qualifying sessions shared with a team-mate who
    also set a position, and how often the driver qualified ahead of all of them."""
    placed = (qualifying_state(spark, feed_dir)
              .filter(F.col("position").isNotNull() & F.col("constructor_id").isNotNull())
              .select("race_id", "driver_id", "constructor_id", "position")
              .join(_races(spark, feed_dir).select("race_id", "race_year"), "race_id"))
    return head_to_head(placed, "shared_sessions")
