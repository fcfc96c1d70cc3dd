"""A hand-computed season run through loading, report tables and rankings.

The feed below is made up for the test: one circuit, two teams of two drivers,
three races over three drops, with a tie broken by wins, half points, an
unclassified entry, a duplicate entry and a missing start time.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest, marts
from pitwall.schemas import DATASETS, with_file_date

DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")
DRIVERS = {1: ("Ada", "Ash", 1), 2: ("Bo", "Birch", 1), 3: ("Cy", "Cedar", 2), 4: ("Di", "Dale", 2)}
RACES = {1: (2020, dt.date(2020, 12, 13), "13:10:00"), 2: (2021, dt.date(2021, 3, 28), "15:00:00"),
         3: (2021, dt.date(2021, 4, 18), "\\N")}
# (resultId, race, driver, position, points, drop)
RESULTS = [
    (101, 1, 1, 1, 25.0, 0), (102, 1, 2, 2, 18.0, 0), (103, 1, 3, 11, 0.0, 0), (104, 1, 4, None, 0.0, 0),
    (199, 1, 1, 12, 0.0, 0),
    (201, 2, 1, 1, 25.0, 1), (202, 2, 2, 3, 15.0, 1), (203, 2, 3, 2, 18.0, 1),
    (301, 3, 1, 8, 2.0, 2), (302, 3, 2, 1, 12.5, 2), (303, 3, 3, 2, 9.0, 2),
]


def _blank(dataset):
    return {f.name: None for f in with_file_date(DATASETS[dataset].raw_schema).fields}


def _frame(spark, dataset, dicts):
    schema = with_file_date(DATASETS[dataset].raw_schema)
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in dicts], schema)


@pytest.fixture(scope="module")
def feed(spark):
    root = tempfile.mkdtemp(prefix="golden-feed-")
    rows = {name: [] for name in DATASETS}
    for drop in DROPS:
        rows["circuits"].append({**_blank("circuits"), "circuitId": 1, "name": "Ring", "location": "Ringtown",
                                 "file_date": drop})
        for team, name in ((1, "Red"), (2, "Blue")):
            rows["constructors"].append({**_blank("constructors"), "constructorId": team, "name": name,
                                         "file_date": drop})
        for did, (fore, sur, _) in DRIVERS.items():
            rows["drivers"].append({**_blank("drivers"), "driverId": did, "name": (fore, sur),
                                    "nationality": "Nowhere", "file_date": drop})
        for rid, (year, day, time) in RACES.items():
            rows["races"].append({**_blank("races"), "raceId": rid, "year": year, "round": rid, "circuitId": 1,
                                  "name": f"Race {rid}", "date": day, "time": time, "file_date": drop})
    for result_id, race, driver, pos, pts, drop in RESULTS:
        rows["results"].append({**_blank("results"), "resultId": result_id, "raceId": race, "driverId": driver,
                                "constructorId": DRIVERS[driver][2], "position": pos, "points": pts,
                                "file_date": DROPS[drop]})
    for name in DATASETS:
        if not rows[name]:
            rows[name].append({**_blank(name), "raceId": 1, "file_date": DROPS[0]})
        _frame(spark, name, rows[name]).coalesce(1).write.parquet(f"{root}/raw_{name}.parquet")
    return root


def _standing(df, group):
    return {tuple(r[c] for c in group): (r.total_points, r.wins, r["rank"]) for r in df.collect()}


def test_race_start_and_results(spark, feed):
    races = ingest.ingest_races(spark, feed)
    assert races.filter(F.col("race_timestamp").isNull()).select("race_id").collect()[0][0] == 3
    results = ingest.ingest_results(spark, feed)
    assert results.count() == 10
    assert results.filter((F.col("race_id") == 1) & (F.col("driver_id") == 1)).first().result_id == 101


@pytest.mark.parametrize("build", [marts.driver_standings])
def test_driver_standings(spark, feed, build):
    got = _standing(build(spark, feed), ["race_year", "driver_name"])
    assert got == {
        (2020, "Ada Ash"): (25, 1, 1), (2020, "Bo Birch"): (18, 0, 2),
        (2020, "Cy Cedar"): (0, 0, 3), (2020, "Di Dale"): (0, 0, 3),
        (2021, "Bo Birch"): (27.5, 1, 1), (2021, "Ada Ash"): (27, 1, 2), (2021, "Cy Cedar"): (27, 0, 3),
    }


@pytest.mark.parametrize("build", [marts.constructor_standings])
def test_constructor_standings(spark, feed, build):
    got = _standing(build(spark, feed), ["race_year", "team"])
    assert got == {(2020, "Red"): (43, 1, 1), (2020, "Blue"): (0, 0, 2),
                   (2021, "Red"): (54.5, 2, 1), (2021, "Blue"): (27, 0, 2)}
