"""All-time dominance of drivers and teams, from the top-ten table.

``total_races`` counts top-ten finishes (one per car), and points are the
``calculated_points`` (11 minus position) of those finishes.  Names are grouped
exactly as stored, so namesakes merge and a NULL name forms one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, top_k_with_ties
from pitwall.plans.marts import calculated_race_results
from pitwall.session import checkpoint_root


def _totals(calc: DataFrame, group: list[str], *extra) -> DataFrame:
    return calc.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_races"),
        *extra,
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def _summed(totals: DataFrame, group: str) -> DataFrame:
    """Totals per ``group`` from totals per season; the scores are whole numbers, so the means are exact."""
    races, points = F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points")
    return totals.groupBy(group).agg(races, points).withColumn("avg_points", F.col("total_points") / F.col("total_races"))


def _stored(totals: DataFrame) -> DataFrame:
    """Small totals, worked out once, for the steps that read them several times."""
    checkpoint_root(totals.sparkSession)
    return totals.checkpoint()


def dominant_drivers_rows(calc: DataFrame, min_races: int = 50) -> DataFrame:
    wins = F.count(F.when(F.col("position") == 1, 1)).alias("wins")
    return (_totals(calc, ["driver_name"], wins)
            .filter(F.col("total_races") >= min_races)
            .select("driver_name", "total_races", "wins", "total_points", "avg_points")
            .orderBy(F.col("wins").desc()))


def driver_career_totals_rows(calc: DataFrame, min_races: int = 50) -> DataFrame:
    classified = F.count("position").alias("classified_finishes")
    return (_totals(calc, ["driver_name"], classified)
            .filter(F.col("total_races") >= min_races)
            .select("driver_name", "total_races", "classified_finishes", "total_points", "avg_points"))


def dominant_teams_rows(calc: DataFrame, first_season: int = 2010, last_season: int = 2020,
                        min_races: int = 100) -> DataFrame:
    span = calc.filter(F.col("race_year").between(first_season, last_season))
    return (_totals(span, ["team_name"])
            .filter(F.col("total_races") >= min_races)
            .select("team_name", "total_races", "total_points", "avg_points")
            .orderBy(F.col("avg_points").desc()))


def driver_ranking_rows(calc: DataFrame, min_races: int = 50) -> DataFrame:
    qualified = _stored(_totals(calc, ["driver_name"]).filter(F.col("total_races") >= min_races))
    ranked = global_rank(qualified, "avg_points", "driver_rank")
    return ranked.select("driver_name", "total_races", "driver_rank", "total_points", "avg_points")


def _chosen(totals: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """Rows of ``totals`` whose ``column`` is among ``names`` (NULL matches NULL)."""
    picked = names.select(F.col(column).alias("_picked")).distinct()
    return totals.join(picked, totals[column].eqNullSafe(picked["_picked"]), "left_semi")


def top_driver_seasons_rows(calc: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    totals = _stored(_totals(calc, ["race_year", "driver_name"]))
    best = top_k_with_ties(_summed(totals, "driver_name").filter(F.col("total_races") >= min_races), "avg_points", k)
    seasons = _chosen(totals, best, "driver_name")
    return (seasons.select("race_year", "driver_name", "total_races", "total_points", "avg_points")
            .orderBy("race_year", F.col("avg_points").desc()))


def team_season_ranking_rows(calc: DataFrame) -> DataFrame:
    pairs = _stored(_totals(calc, ["race_year", "team_name"]))
    ranked = global_rank(pairs, "avg_points", "team_rank")
    return ranked.select("race_year", "team_name", "total_races", "team_rank", "total_points",
                         "avg_points")


def top_team_seasons_rows(calc: DataFrame, k: int = 10) -> DataFrame:
    pairs = _stored(_totals(calc, ["race_year", "team_name"]))
    best = top_k_with_ties(pairs, "avg_points", k)
    seasons = _chosen(pairs, best, "team_name")
    return (seasons.select("race_year", "team_name", "total_races", "total_points", "avg_points")
            .orderBy("race_year", F.col("avg_points").desc()))


def dominant_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes, most wins first."""
    return dominant_drivers_rows(calculated_race_results(spark, feed_dir))


def driver_career_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career totals of drivers with at least 50 top-ten finishes."""
    return driver_career_totals_rows(calculated_race_results(spark, feed_dir))


def dominant_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes in 2010-2020, best mean first."""
    return dominant_teams_rows(calculated_race_results(spark, feed_dir))


def driver_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All-time rank of drivers by mean points per top-ten finish."""
    return driver_ranking_rows(calculated_race_results(spark, feed_dir))


def top_driver_seasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season totals of the all-time top-10 drivers, for a chart."""
    return top_driver_seasons_rows(calculated_race_results(spark, feed_dir))


def team_season_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every team season ranked by mean points per top-ten finish."""
    return team_season_ranking_rows(calculated_race_results(spark, feed_dir))


def top_team_seasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every season of each team owning one of the 10 best team seasons, for a chart."""
    return top_team_seasons_rows(calculated_race_results(spark, feed_dir))
