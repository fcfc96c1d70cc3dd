"""Command line: load drops, refresh report tables, print a report.

    python -m pitwall load-all  --feed DIR --store DIR
    python -m pitwall load-drop --feed DIR --store DIR --drop 2021-04-18
    python -m pitwall refresh   --feed DIR --store DIR --database racing
    python -m pitwall withdraw  --feed DIR --store DIR --drop 2021-03-28
    python -m pitwall history   --feed DIR --store DIR [--at 2021-04-01]
    python -m pitwall show JOB  --feed DIR [--rows 20]

Under ``spark-submit`` the cluster's master and sizes are kept; ``--master``
picks one for a local run.  ``--database`` makes the stored tables readable by name.
``history`` records the drops that the stored drivers history lacks, then lists its
versions or, with ``--at``, the drivers as they stood at 00:00 UTC of that day.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pitwall.operators.history import as_of_timestamp, history_summary
from pitwall.plans import audits, catalog, circuits, dominance, driver_form, driver_history, ingest, marts, refresh, reports, withdrawal
from pitwall.session import build_session

# Reports that ``show`` can print: every read-only job taking (spark, feed_dir).
REPORTS = {
    name: getattr(module, name)
    for module, names in (
        (marts, ("race_results", "driver_standings", "constructor_standings", "season_champions",
                 "constructor_champions", "calculated_race_results")),
        (dominance, ("dominant_drivers", "driver_career_totals", "dominant_teams", "driver_ranking",
                     "top_driver_seasons", "team_season_ranking", "top_team_seasons")),
        (reports, ("pit_stop_summary", "fastest_laps_per_race", "lap_time_consistency",
                   "laps_led_per_driver", "qualifying_vs_finish", "circuit_lap_records",
                   "driver_career_summary", "retirement_rate_by_season", "teammate_battles",
                   "qualifying_teammate_battles", "points_gap_to_champion", "pit_stop_duration_check",
                   "race_start_time_audit", "driver_name_conflicts", "results_rows_per_race",
                   "approx_drivers_per_season", "approx_median_lap_per_circuit")),
        (driver_form, ("stint_pace", "driver_duel_rating", "driver_and_car_ratings", "podium_forecast", "title_odds")),
        (audits, ("validate_raw_drop", "dimension_changes_between_drops")),
        (circuits, ("circuit_races_full", "circuits_without_races")),
        (driver_history, ("drivers_history", "drivers_history_summary")),
    )
    for name in names
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-all", "load-drop", "refresh", "withdraw"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--feed", required=True, help="folder of raw_*.parquet tables or of the feed's CSV and JSON files")
        cmd.add_argument("--store", required=True, help="shared folder for the stored tables")
        cmd.add_argument("--database", help="existing catalog database in which to publish the tables as views")
        if name in ("load-drop", "withdraw"):
            cmd.add_argument("--drop", required=True, help="drop date, yyyy-MM-dd")
    history = sub.add_parser("history")
    history.add_argument("--feed", required=True)
    history.add_argument("--store", required=True, help="shared folder for the stored tables")
    history.add_argument("--at", type=dt.datetime.fromisoformat, help="day, yyyy-MM-dd")
    show = sub.add_parser("show")
    show.add_argument("job", choices=sorted(REPORTS))
    show.add_argument("--feed", required=True)
    show.add_argument("--rows", type=int, default=20)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master, None if args.master is None else 8)
    if args.command == "load-all":
        ingest.run_all_drops(spark, args.feed, ingest.open_store(spark, args.store)).show(100, False)
    elif args.command == "load-drop":
        counts = ingest.run_ingest_batch(spark, args.feed, ingest.open_store(spark, args.store), args.drop)
        spark.createDataFrame(counts, ingest.COUNTS_SCHEMA).show(20, False)
    elif args.command == "refresh":
        _, stored = refresh.run_all(spark, args.feed, args.store)
        if args.database:
            catalog.publish_report_tables(spark, stored, args.database)
        refresh.read_mart(spark, stored, "driver_standings").orderBy("race_year", "rank").show(20, False)
    elif args.command == "withdraw":
        store, stored = ingest.open_store(spark, args.store), refresh.MartStore(args.store)
        changes = withdrawal.take_back_drop(spark, args.feed, store, stored, args.drop)
        spark.createDataFrame(changes, withdrawal.CHANGES_SCHEMA).show(20, False)
    elif args.command == "history":
        withdrawn = ingest.withdrawn_drops(spark, ingest.open_store(spark, args.store))
        history = driver_history.keep_drivers_history(spark, args.feed, f"{args.store.rstrip('/')}/drivers_history", withdrawn)
        (as_of_timestamp(history, args.at).orderBy("driver_id") if args.at else history_summary(history).orderBy("version")).show(100, False)
    else:
        REPORTS[args.job](spark, args.feed).show(args.rows, False)
    if args.command.startswith("load") and args.database:
        catalog.publish_feed_tables(spark, ingest.open_store(spark, args.store), args.database)
    return 0


if __name__ == "__main__":
    sys.exit(main())
