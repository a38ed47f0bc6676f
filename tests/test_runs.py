"""The weekly run on a clean season and on one with a fault; the order of written reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rollcall.operators.common import ranked
from rollcall.plans import runs
from rollcall.sources import sink
from tests import season, workbooks

FILES = "path string, modified_at timestamp_ntz, length bigint, content binary"


def store(spark, folder, game_on="Yes"):
    """The mini season's tables and one archive with a new week (made up for the test)."""
    # A clean season has no missing week and every winner on the roster.
    roster = season.roster(spark).filter("game_date >= '2018-09-27'")
    new = workbooks.form("Cy", "10/11/2018", game_on, "Bob", [("Ann", "Yes", "No"), ("Bob", "Yes", "Yes")])
    content = workbooks.archive({"2018-10-11.xlsx": new})
    files = [("incoming/league-1/batch-1.zip", dt.datetime(2023, 1, 1), len(content), bytearray(content))]
    for name, df in {
        "roster_lines": roster,
        "leagues": season.leagues(spark),
        "aliases": season.aliases(spark),
        "members": season.members(spark),
        "form_files": spark.createDataFrame(files, FILES),
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_clean_season_is_published_in_order(spark, tmp_path):
    out = str(tmp_path / "out")
    summary = runs.weekly_run(spark, store(spark, tmp_path / "in"), out).collect()
    assert all(r["published"] for r in summary) and not [r for r in summary if r["report"] in ("findings", "errors")]
    folder = runs.published_reports(spark, out)
    attendance = sink.read_report(spark, folder, "attendance_counts").filter("timeframe = 'All Data'")
    got = attendance.orderBy("position").select("player", "attendance_count").collect()
    assert list(map(tuple, got)) == [("Ann", 3), ("Di", 2), ("Bob", 1), ("Cy", 1)]
    wins = sink.read_report(spark, folder, "win_counts").filter("timeframe = 'All Data'")
    assert [tuple(r) for r in wins.orderBy("position").select("player", "cash_count", "position").collect()] == [
        ("Di", 2, 1), ("Bob", 1, 2),
    ]
    last = sink.read_report(spark, folder, "last_played").filter("timeframe = 'All Data'").orderBy("position")
    dates = [r["last_played_date"] for r in last.collect()]
    assert dates == sorted(dates) and dates[0] < dates[-1]
    assert "position" not in sink.read_report(spark, folder, "raw_export").columns
    assert all("position" in sink.read_report(spark, folder, name).columns for name in runs.REPORT_ORDER)


def test_a_fault_keeps_the_reports_unpublished(spark, tmp_path):
    out = str(tmp_path / "out")
    summary = runs.weekly_run(spark, store(spark, tmp_path / "in", game_on="maybe"), out).collect()
    assert not any(r["published"] for r in summary)
    assert {"findings", "attendance_counts"} <= {r["report"] for r in summary}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        runs.published_reports(spark, out)


def test_positions_have_no_gaps_whatever_the_ranges(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 7 > 0, F.lit(1)).alias("league"), (F.col("id") * 7919 % 997).alias("value"), "id"
    )
    got = ranked(rows, ["league"], [F.desc("value"), F.asc("id")]).collect()
    for league in (1, None):
        placed = sorted((r["position"], -r["value"], r["id"]) for r in got if r["league"] == league)
        assert [p[0] for p in placed] == list(range(1, len(placed) + 1))
        assert [p[1:] for p in placed] == sorted(p[1:] for p in placed)


def test_reports_on_games_read_the_distinct_games(spark):
    reports = runs.report_set(season.roster(spark), season.leagues(spark), season.aliases(spark), season.members(spark))
    for name in ("host_counts", "win_counts", "win_counts_outside", "win_counts_inside", "last_win", "game_on_ratio", "zone_ratio", "win_streaks"):
        files = reports[name].inputFiles()
        assert files and all("/rollcall/table/" not in file for file in files), name
