"""Member leaderboards, labels, and the approximate reports' error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.functions import days_and_hours
from rollcall.operators import attributes as at
from rollcall.operators import facts as fx
from rollcall.operators import insights as ins
from rollcall.sources import tables
from tests import season


def test_leaderboards_rank_with_ties_by_name(spark):
    m = season.members(spark)
    hp = [(r["player"], r["position"]) for r in at.attribute_leaderboard(m, "engine_hp", extra=["home_town"]).orderBy("position").collect()]
    assert hp == [("Ann", 1), ("Di", 2), ("Bob", 3)]
    km = at.attribute_leaderboard(m, "distance_km", descending=False, label=at.decimal_label("distance_km", "km"))
    assert [(r["player"], r["label"]) for r in km.orderBy("position").collect()] == [
        ("Bob", "3.3 km"), ("Cy", "12.0 km"), ("Di", "12.1 km")
    ]
    tr = at.attribute_leaderboard(m, "trophies", label=at.unit_label("trophies", "trophy", "trophies"))
    assert [(r["player"], r["label"]) for r in tr.orderBy("position").collect()] == [
        ("Cy", "2 trophies"), ("Di", "2 trophies"), ("Bob", "1 trophy"), ("Ann", "0 trophies")
    ]


def test_attribute_summary_keeps_null_group(spark):
    got = {r["home_town"]: (r["people_count"], r["total_trophies"], r["total_km"]) for r in at.attribute_summary(season.members(spark)).collect()}
    assert got == {"Elm": (2, 1, 3.25), None: (1, 2, 12.04), "Oak": (1, 2, 12.05)}


def test_days_and_hours_text(spark):
    df = spark.createDataFrame([(4,), (24,), (28,), (48,), (0,)], "h long")
    assert [r[0] for r in df.select(days_and_hours("h")).collect()] == [
        "4 hours", "1 days", "1 days and 4 hours", "2 days", ""
    ]


def test_approx_distinct_players_within_five_percent(spark, sf001):
    f = fx.clean_facts(tables.roster_lines(spark, sf001), tables.aliases(spark, sf001))
    est = ins.approx_distinct_players(f)
    exact = (
        f.filter((F.col("game_on") == "Yes") & (F.col("attend") == "Yes"))
        .groupBy("league_id", F.year("game_date").alias("year"))
        .agg(F.count_distinct("player").alias("n"))
    )
    rows = est.join(exact, ["league_id", "year"], "full").collect()
    assert rows and all(abs(r["players_estimate"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_approx_quantiles_rank_error(spark, sf001):
    f = fx.clean_facts(tables.roster_lines(spark, sf001), tables.aliases(spark, sf001))
    q = {r["league_id"]: r for r in ins.approx_turnout_quantiles(f).collect()}
    per_date = (
        f.filter(F.col("game_on") == "Yes")
        .groupBy("league_id", "game_date")
        .agg(F.count(F.when(F.col("attend") == "Yes", 1)).alias("t"))
        .collect()
    )
    turnouts: dict = {}
    for r in per_date:
        turnouts.setdefault(r["league_id"], []).append(r["t"])
    for league, values in turnouts.items():
        values.sort()
        n = len(values)
        assert q[league]["games"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            v = q[league][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1
