"""Reports over the hand-checked mini season."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.operators import facts as fx
from rollcall.operators import reports as rp
from tests import season


@pytest.fixture(scope="module")
def f(spark):
    return fx.clean_facts(season.roster(spark), season.aliases(spark)).cache()


@pytest.fixture(scope="module")
def t(spark, f):
    return fx.with_timeframes(f, season.leagues(spark)).cache()


def frame(df, tf="All Data"):
    return df.filter(F.col("timeframe") == tf)


def pairs(df, key, value):
    return sorted((r[key], r[value]) for r in df.collect())


def test_attendance_counts_per_timeframe(t):
    got = rp.attendance_counts(t)
    assert pairs(frame(got), "player", "attendance_count") == [("Ann", 5), ("Bob", 3), ("Cy", 3), ("Di", 2)]
    assert pairs(frame(got, "Current Year"), "player", "attendance_count") == [
        ("Ann", 3), ("Bob", 1), ("Cy", 1), ("Di", 2)
    ]
    assert pairs(frame(got, "Previous Year"), "player", "attendance_count") == [
        ("Ann", 2), ("Bob", 2), ("Cy", 2)
    ]


def test_host_and_win_counts(spark, t):
    hosts = sorted(((r["venue"] or ""), r["host_count"]) for r in frame(rp.host_counts(t)).collect())
    assert hosts == [("", 1), ("Ann", 3), ("Cy", 1)]
    assert pairs(frame(rp.win_counts(t)), "player", "cash_count") == [("Bob", 3), ("Di", 2)]
    lg = season.leagues(spark)
    assert pairs(frame(rp.win_counts(t, lg, zone="outside")), "player", "cash_count") == [("Bob", 1)]
    assert pairs(frame(rp.win_counts(t, lg, zone="inside")), "player", "cash_count") == [("Bob", 2), ("Di", 2)]


def test_hours_non_response_eat_and_exposure(spark, t):
    hours = {r["player"]: (r["hours"], r["time_played"]) for r in frame(rp.hours_played(t, season.leagues(spark))).collect()}
    assert hours == {
        "Ann": (20, "20 hours"), "Bob": (12, "12 hours"), "Cy": (12, "12 hours"), "Di": (8, "8 hours")
    }
    assert pairs(frame(rp.non_response_counts(t)), "player", "not_respond_count") == [
        ("Bob", 1), ("Cy", 1), ("Di", 2)
    ]
    assert pairs(frame(rp.eat_counts(t)), "player", "eat_count") == [("Ann", 3), ("Bob", 2), ("Cy", 1), ("Di", 2)]
    venues = spark.createDataFrame([(1, "Ann")], "league_id bigint, venue string")
    assert pairs(frame(rp.venue_exposure(t, venues, 2)), "player", "exposure") == [
        ("Ann", 6), ("Bob", 4), ("Cy", 2), ("Di", 2)
    ]


def test_ratios_include_empty_frames(spark, f):
    t = fx.with_timeframes(f, season.leagues(spark))
    row = frame(rp.game_on_ratio(t, season.leagues(spark))).first()
    assert tuple(row)[2:] == (6, 5, 1, 83.3, 16.7)
    row = frame(rp.zone_ratio(t, season.leagues(spark))).first()
    assert tuple(row)[2:] == (5, 4, 1, 80.0, 20.0)
    late = season.leagues(spark, cutoff=dt.date(2019, 1, 1))
    empty = fx.with_timeframes(f, late)
    assert tuple(frame(rp.game_on_ratio(empty, late), "Current Year").first())[2:] == (0, 0, 0, None, None)
    assert tuple(frame(rp.zone_ratio(empty, late), "Current Year").first())[2:] == (0, 0, 0, None, None)


def test_recency(f, t):
    got = {r["player"]: (r["days_since"], r["weeks_since"]) for r in frame(rp.last_played(t)).collect()}
    assert got == {"Bob": (21, 3.0), "Cy": (7, 1.0), "Ann": (0, 0.0), "Di": (0, 0.0)}
    assert pairs(rp.last_win(f), "player", "days_since") == [("Bob", 21), ("Di", 0)]


def test_win_rate_and_turnout(t):
    assert pairs(frame(rp.win_rate(t)), "player", "percentage_big_cash") == [
        ("Ann", 0.0), ("Bob", 100.0), ("Cy", 0.0), ("Di", 100.0)
    ]
    got = sorted(((r["venue"] or ""), r["avg_player_count"]) for r in frame(rp.avg_players_by_venue(t)).collect())
    assert got == [("", 3.0), ("Ann", 2.3), ("Cy", 3.0)]


def test_co_attendance_counts_the_anchor(spark, t):
    anchors = spark.createDataFrame([(1, "Bob")], "league_id bigint, anchor string")
    assert pairs(frame(rp.co_attendance(t, anchors, 3)), "player", "exposure") == [
        ("Ann", 9), ("Bob", 9), ("Cy", 6)
    ]


def test_first_members_trims_names(spark):
    got = {r["league_id"]: r["anchor"] for r in rp.first_members(season.members(spark), 2).collect()}
    assert got == {1: "Ann"}


def test_ranked_report_positions(t):
    got = [
        (r["player"], r["position"])
        for r in frame(rp.ranked_attendance(t)).orderBy("position").collect()
    ]
    assert got == [("Ann", 1), ("Bob", 2), ("Cy", 3), ("Di", 4)]


def test_reports_do_not_depend_on_row_order_or_partitioning(spark, t):
    shuffled = t.repartition(7).orderBy(F.rand(3))
    a = sorted(tuple(r) for r in rp.win_rate(t).collect())
    b = sorted(tuple(r) for r in rp.win_rate(shuffled).collect())
    assert a == b


def test_inside_plus_outside_wins_equal_all_wins(spark, t):
    lg = season.leagues(spark)
    total = sum(r["cash_count"] for r in rp.win_counts(t).collect())
    split = sum(r["cash_count"] for r in rp.win_counts(t, lg, "inside").collect()) + sum(
        r["cash_count"] for r in rp.win_counts(t, lg, "outside").collect()
    )
    assert total == split


def test_exposure_with_phrase(spark, t):
    venues = spark.createDataFrame([(1, "Ann")], "league_id bigint, venue string")
    got = {r["player"]: r["label"] for r in frame(rp.venue_exposure(t, venues, 2, ("visited", "times"))).collect()}
    assert got["Ann"] == "visited 6 times"


def test_hours_are_attendance_times_hours_per_game(spark, t):
    hours = {(r["timeframe"], r["player"]): r["hours"] for r in rp.hours_played(t, season.leagues(spark)).collect()}
    counts = {(r["timeframe"], r["player"]): r["attendance_count"] for r in rp.attendance_counts(t).collect()}
    assert hours == {k: 4 * v for k, v in counts.items()}
