"""Schemas of the racing feed and of the typed tables built from it.

The raw feed uses camelCase names; stored tables use snake_case.  Each
dataset spec lists its raw schema, the key that identifies a row, and the
columns the loading job keeps, in stored order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_CIRCUITS = T.StructType([
    T.StructField("circuitId", T.LongType()),
    T.StructField("circuitRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

RAW_RACES = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("url", T.StringType()),
])

RAW_CONSTRUCTORS = T.StructType([
    T.StructField("constructorId", T.LongType()),
    T.StructField("constructorRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

DRIVER_NAME = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])

RAW_DRIVERS = T.StructType([
    T.StructField("driverId", T.LongType()),
    T.StructField("driverRef", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", DRIVER_NAME),
    T.StructField("dob", T.DateType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

RAW_RESULTS = T.StructType([
    T.StructField("resultId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("positionOrder", T.IntegerType()),
    T.StructField("points", T.FloatType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
    T.StructField("fastestLap", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("fastestLapTime", T.StringType()),
    T.StructField("fastestLapSpeed", T.FloatType()),
    T.StructField("statusId", T.StringType()),
])

RAW_PIT_STOPS = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.StringType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

RAW_LAP_TIMES = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

RAW_QUALIFYING = T.StructType([
    T.StructField("qualifyId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
])

FILE_DATE = T.StructField("file_date", T.StringType())


def with_file_date(schema: T.StructType) -> T.StructType:
    """The feed schema as stored in the raw tables: one extra file_date column."""
    return T.StructType(list(schema.fields) + [FILE_DATE])


@dataclass(frozen=True)
class Dataset:
    """One dataset of the feed.

    ``raw_keys`` identify a row in the raw feed (camelCase); ``keys`` are the
    same columns in the stored table.  ``renames`` maps raw names to stored
    names; raw columns not in it are dropped by the loader.  ``winner`` is the
    raw column whose lowest value wins among rows of one drop sharing a key.
    """

    name: str
    raw_schema: T.StructType
    kind: str
    raw_keys: tuple[str, ...]
    keys: tuple[str, ...]
    renames: tuple[tuple[str, str], ...]
    winner: str | None = None

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"


CIRCUITS = Dataset(
    "circuits", RAW_CIRCUITS, "dimension", ("circuitId",), ("circuit_id",),
    (("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("name", "name"),
     ("location", "location"), ("country", "country"), ("lat", "latitude"),
     ("lng", "longitude"), ("alt", "altitude")),
)
RACES = Dataset(
    "races", RAW_RACES, "dimension", ("raceId",), ("race_id",),
    (("raceId", "race_id"), ("year", "race_year"), ("round", "round"),
     ("circuitId", "circuit_id"), ("name", "name")),
)
CONSTRUCTORS = Dataset(
    "constructors", RAW_CONSTRUCTORS, "dimension", ("constructorId",), ("constructor_id",),
    (("constructorId", "constructor_id"), ("constructorRef", "constructor_ref"),
     ("name", "name"), ("nationality", "nationality")),
)
DRIVERS = Dataset(
    "drivers", RAW_DRIVERS, "dimension", ("driverId",), ("driver_id",),
    (("driverId", "driver_id"), ("driverRef", "driver_ref"), ("number", "number"),
     ("code", "code"), ("name", "name"), ("dob", "dob"), ("nationality", "nationality")),
)
RESULTS = Dataset(
    "results", RAW_RESULTS, "fact", ("raceId", "driverId"), ("race_id", "driver_id"),
    (("resultId", "result_id"), ("driverId", "driver_id"), ("constructorId", "constructor_id"),
     ("number", "number"), ("grid", "grid"), ("position", "position"),
     ("positionText", "position_text"), ("positionOrder", "position_order"),
     ("points", "points"), ("laps", "laps"), ("time", "time"),
     ("milliseconds", "milliseconds"), ("fastestLap", "fastest_lap"), ("rank", "rank"),
     ("fastestLapTime", "fastest_lap_time"), ("fastestLapSpeed", "fastest_lap_speed"),
     ("raceId", "race_id")),
    winner="resultId",
)
PIT_STOPS = Dataset(
    "pit_stops", RAW_PIT_STOPS, "fact", ("raceId", "driverId", "stop"),
    ("race_id", "driver_id", "stop"),
    (("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"), ("lap", "lap"),
     ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
)
LAP_TIMES = Dataset(
    "lap_times", RAW_LAP_TIMES, "fact", ("raceId", "driverId", "lap"),
    ("race_id", "driver_id", "lap"),
    (("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"),
     ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
)
QUALIFYING = Dataset(
    "qualifying", RAW_QUALIFYING, "fact", ("raceId", "driverId"), ("race_id", "driver_id"),
    (("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
     ("constructorId", "constructor_id"), ("number", "number"), ("position", "position"),
     ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    winner="qualifyId",
)

DATASETS: dict[str, Dataset] = {
    d.name: d for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS,
                        LAP_TIMES, QUALIFYING)
}
LOAD_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying")
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
