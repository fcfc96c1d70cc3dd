"""Report tables: denormalised race results, season standings and the top-ten table.

The ``*_rows`` functions are pure transforms over typed tables; the functions
taking ``(spark, feed_dir)`` build the table from the state after every drop
(dimensions as loaded from the latest drop).  ``pitwall.plans.refresh`` keeps
stored copies current drop by drop and is tested to give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import position_points, truncate_to_int
from pitwall.operators.ranking import rank_in_group
from pitwall.plans.tables import dimension_states, results_state, run_stamp

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date",
)


def dimensions(spark: SparkSession, feed_dir: str, file_date: str | None = None) -> dict[str, DataFrame]:
    """The four dimension tables as loaded from one drop (the latest when None)."""
    return dimension_states(spark, feed_dir, ("circuits", "races", "constructors", "drivers"), file_date)


def race_results_joined(results: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, constructors: DataFrame, now=None) -> DataFrame:
    """Each result with its race, circuit, driver and team; orphans drop out (inner joins).

    The fact stays on the left and each dimension is narrowed to the columns
    used, so Spark can broadcast the small ones and prune the scans.
    """
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    res = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points", "position", "file_date")
    joined = (res.join(race, "race_id").join(circuit, "circuit_id")
                 .join(driver, "driver_id").join(team, "constructor_id"))
    return joined.select(*RACE_RESULTS_COLUMNS, run_stamp(now).alias("created_date"))


def split_race_results(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows keyed by a unique non-NULL (race_id, driver_name), quarantined rows).

    Repeated keys are found with a partial-then-final count, then the rows are
    split by a semi / anti join against them.
    """
    named = joined.filter(F.col("driver_name").isNotNull())
    repeated = (named.groupBy("race_id", "driver_name").agg(F.count(F.lit(1)).alias("_key_rows"))
                .filter(F.col("_key_rows") > 1).select("race_id", "driver_name"))
    good = named.join(repeated, ["race_id", "driver_name"], "left_anti")
    bad = (named.join(repeated, ["race_id", "driver_name"], "left_semi")
           .unionByName(joined.filter(F.col("driver_name").isNull())))
    return good.select(*joined.columns), bad.select(*joined.columns)


def race_results(spark: SparkSession, feed_dir: str, now=None) -> DataFrame:
    """Denormalised race results after every drop, NULL or repeated name keys quarantined."""
    dims = dimensions(spark, feed_dir)
    joined = race_results_joined(results_state(spark, feed_dir), dims["races"], dims["circuits"],
                                 dims["drivers"], dims["constructors"], now)
    good, _ = split_race_results(joined)
    return good


def standings_rows(race_results_df: DataFrame, group: list[str]) -> DataFrame:
    """Season standings: points, wins and rank by points then wins, per ``group``."""
    totals = race_results_df.groupBy("race_year", *group).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
    )
    ranked = rank_in_group(totals, ["race_year"],
                           [F.col("total_points").desc_nulls_last(), F.col("wins").desc()])
    return ranked.select("race_year", *group, "total_points", "wins",
                         F.col("rank").cast("int").alias("rank"))


def driver_standings_rows(race_results_df: DataFrame) -> DataFrame:
    return standings_rows(race_results_df, ["driver_name", "driver_nationality"])


def constructor_standings_rows(race_results_df: DataFrame) -> DataFrame:
    return standings_rows(race_results_df, ["team"])


def driver_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Driver standings of every season."""
    return driver_standings_rows(race_results(spark, feed_dir))


def constructor_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team standings of every season."""
    return constructor_standings_rows(race_results(spark, feed_dir))


def champions(standings: DataFrame, group: list[str]) -> DataFrame:
    return (standings.filter(F.col("rank") == 1)
            .select("race_year", *group, "total_points", "wins"))


def season_champions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The drivers' champion(s) of every season; a tie at the top keeps all of them."""
    return champions(driver_standings(spark, feed_dir), ["driver_name", "driver_nationality"])


def constructor_champions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The teams' champion(s) of every season; a tie at the top keeps all of them."""
    return champions(constructor_standings(spark, feed_dir), ["team"])


CALCULATED_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id",
                      "position", "points", "calculated_points", "created_date", "updated_date")


def calculated_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, now=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Top-ten finishes with season, team and driver, scored 11 minus position.

    ``points`` is the delivered score truncated toward zero into an int.
    ``carry`` names result columns to keep at the end (for audits).
    """
    res = (results.filter(F.col("position").between(1, 10))
                  .select("race_id", "driver_id", "constructor_id", "position", "points", *carry))
    race = races.select("race_id", "race_year")
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"))
    team = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = res.join(driver, "driver_id").join(team, "constructor_id").join(race, "race_id")
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        truncate_to_int("points").alias("points"),
        position_points("position").cast("int").alias("calculated_points"),
        run_stamp(now).alias("created_date"),
        F.lit(None).cast("timestamp").alias("updated_date"),
        *carry,
    )


def calculated_race_results(spark: SparkSession, feed_dir: str, now=None) -> DataFrame:
    """Every top-ten finish after all drops, for the dominance reports."""
    dims = dimensions(spark, feed_dir)
    return calculated_rows(results_state(spark, feed_dir), dims["races"], dims["drivers"],
                           dims["constructors"], now)
