"""Circuits and the races they hosted in one season: the join family.

Left side: circuits of the latest drop with ``circuit_id`` below a bound,
``name`` renamed ``circuit_name``.  Right side: the season's races of the
latest drop.  The match is equality on ``circuit_id`` (NULL never matches).
Both sides are filtered before the join, so the scans read only what matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.tables import dimension_state

CIRCUIT_COLUMNS = ("circuit_id", "circuit_name", "location", "country")
RACE_COLUMNS = ("race_id", "race_name", "round")


def selected_circuits(spark: SparkSession, feed_dir: str, max_circuit_id: int = 70) -> DataFrame:
    return (dimension_state(spark, feed_dir, "circuits")
            .filter(F.col("circuit_id") < max_circuit_id)
            .select("circuit_id", F.col("name").alias("circuit_name"), "location", "country"))


def season_races(spark: SparkSession, feed_dir: str, season: int = 2019) -> DataFrame:
    return (dimension_state(spark, feed_dir, "races")
            .filter(F.col("race_year") == season)
            .select("race_id", F.col("name").alias("race_name"), "round",
                    F.col("circuit_id").alias("race_circuit_id")))


def _pairing(spark: SparkSession, feed_dir: str, how: str) -> DataFrame:
    c, r = selected_circuits(spark, feed_dir), season_races(spark, feed_dir)
    joined = c.join(r, c["circuit_id"] == r["race_circuit_id"], how)
    return joined.select(*CIRCUIT_COLUMNS, *RACE_COLUMNS)


def circuit_races_inner(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matching (circuit, race) pairs only."""
    return _pairing(spark, feed_dir, "inner")


def circuit_races_left(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every selected circuit, with NULL race columns where it hosted none."""
    return _pairing(spark, feed_dir, "left")


def circuit_races_right(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every race of the season, with NULL circuit columns where its circuit is not selected."""
    return _pairing(spark, feed_dir, "right")


def circuit_races_full(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Matched pairs plus the unmatched rows of both sides."""
    return _pairing(spark, feed_dir, "full_outer")


def circuits_with_races(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Selected circuits that hosted at least one race, each once (semi join)."""
    c, r = selected_circuits(spark, feed_dir), season_races(spark, feed_dir)
    return c.join(r, c["circuit_id"] == r["race_circuit_id"], "left_semi").select(*CIRCUIT_COLUMNS)


def circuits_without_races(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Selected circuits that hosted no race (anti join)."""
    c, r = selected_circuits(spark, feed_dir), season_races(spark, feed_dir)
    return c.join(r, c["circuit_id"] == r["race_circuit_id"], "left_anti").select(*CIRCUIT_COLUMNS)
