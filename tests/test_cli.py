"""The command line prints reports and loads drops."""

from pitwall.__main__ import main, parse


def test_show_prints_a_report(spark, small_feed_dir, capsys):
    assert main(["show", "season_champions", "--feed", small_feed_dir, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "race_year" in out and "driver_name" in out


def test_load_drop_prints_counts(spark, small_feed_dir, capsys, tmp_path):
    assert main(["load-drop", "--feed", small_feed_dir, "--store", str(tmp_path / "store"),
                 "--drop", "2021-03-21", "--database", "default"]) == 0
    assert spark.table("default.results").count() > 0
    out = capsys.readouterr().out
    assert "rows_in_table" in out and "lap_times" in out


def test_history_records_drops_and_reads_a_day(spark, small_feed_dir, capsys, tmp_path):
    asked = ["history", "--feed", small_feed_dir, "--store", str(tmp_path)]
    assert main(asked) == 0
    assert "rows_updated" in capsys.readouterr().out
    assert main([*asked, "--at", "2021-04-01"]) == 0
    assert "driver_ref" in capsys.readouterr().out


def test_arguments_are_required():
    args = parse(["show", "driver_ranking", "--feed", "/x"])
    assert args.job == "driver_ranking" and args.rows == 20
