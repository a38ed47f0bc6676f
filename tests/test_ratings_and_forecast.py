"""Ratings must solve their equation; forecasts must use the past only and beat a constant."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from rollcall.operators.forecast import attendance_forecast
from rollcall.operators.ratings import player_ratings

FACTS = "league_id bigint, game_date date, venue string, game_on string, player string, attend string, eat string, big_cash string"
FIRST = dt.date(2020, 1, 2)


def season(rng: random.Random, league: int, weeks: int, players: int) -> list[tuple]:
    """Made-up weeks in which every player comes with a chance of their own."""
    rows, chances = [], [rng.random() for _ in range(players)]
    for week in range(weeks):
        went = [k for k in range(players) if rng.random() < chances[k]]
        winner = f"p{rng.choice(went)}" if went and rng.random() < 0.9 else "a guest"
        on = "Yes" if rng.random() < 0.9 else "No"
        day = FIRST + dt.timedelta(weeks=week)
        rows += [(league, day, "here", on, f"p{k}", "Yes" if k in went else "No", None, winner) for k in range(players)]
    return rows


def test_ratings_solve_their_equation(spark):
    rng = random.Random(7)
    rows = season(rng, 1, 60, 9) + season(rng, 2, 5, 3)
    # A second winner on the first date, and a league whose only winner stayed away.
    rows += [(1, FIRST, "there", "Yes", "p1", "Yes", None, "p1"), (1, FIRST, "there", "Yes", "p2", "Yes", None, "p2"), (3, FIRST, "here", "Yes", "p1", "Yes", None, "p9")]
    present, winners = defaultdict(set), defaultdict(set)
    for league, day, _, on, player, attend, _, winner in rows:
        if on == "Yes":
            winners[league, day].add(winner)
            if attend == "Yes":
                present[league, day].add(player)
    games = [(key[0], winner, present[key]) for key, named in winners.items() for winner in named if winner in present[key]]
    got = {(r.league_id, r.player): r for r in player_ratings(spark.createDataFrame(rows, FACTS)).collect()}
    assert set(got) == {(league, player) for league, _, field in games for player in field}
    for (league, player), row in got.items():
        own = [(winner, field) for of, winner, field in games if of == league and player in field]
        assert (row.games, row.wins) == (len(own), sum(winner == player for winner, _ in own))
        hardness = sum(1 / sum(got[league, other].rating for other in field) for _, field in own)
        assert row.rating == pytest.approx((row.wins + 1) / (1 + hardness), rel=1e-7)
    for league in (1, 2):
        ratings = [r.rating for (of, _), r in got.items() if of == league]
        assert sum(ratings) / len(ratings) == pytest.approx(1)


def test_leagues_too_large_for_one_task_get_the_same_ratings(spark):
    rng = random.Random(9)
    facts = spark.createDataFrame(season(rng, 1, 30, 9) + season(rng, 2, 5, 3), FACTS)
    whole = {(r.league_id, r.player): r.rating for r in player_ratings(facts).collect()}
    # League 1 has more than 50 rows of players and dates, league 2 has fewer.
    joined = {(r.league_id, r.player): r.rating for r in player_ratings(facts, one_task=50).collect()}
    assert {league for league, _ in whole} == {1, 2}
    assert joined == pytest.approx(whole, rel=1e-7)


def leagues(spark):
    return spark.createDataFrame([(k, "Thursday") for k in (1, 2, 3)], "league_id bigint, game_weekday string")


def test_forecast_covers_the_listed_players_and_beats_the_share(spark):
    rng = random.Random(8)
    rows = season(rng, 1, 80, 40) + season(rng, 2, 3, 4)
    facts = spark.createDataFrame(rows, FACTS)
    got = attendance_forecast(facts, leagues(spark), facts).collect()
    on = sorted({r[1] for r in rows if r[0] == 1 and r[3] == "Yes"})
    tested = [r for r in got if r.league_id == 1 and r.attended is not None]
    assert {(r.game_date, r.player) for r in tested} == {(r[1], r[4]) for r in rows if r[0] == 1 and r[1] in on[-8:]}
    earlier = [r[5] == "Yes" for r in rows if r[0] == 1 and r[1] in on[:-8]]
    share = sum(earlier) / len(earlier)
    error = sum((r.probability - r.attended) ** 2 for r in tested)
    assert error < 0.8 * sum((share - r.attended) ** 2 for r in tested)
    coming = [r for r in got if r.attended is None]
    assert {(r.league_id, r.game_date) for r in coming} == {(1, FIRST + dt.timedelta(weeks=80)), (2, FIRST + dt.timedelta(weeks=3))}
    assert len(coming) == 44 and all(0 <= r.probability <= 1 for r in got)


def test_tested_games_do_not_inform_their_own_forecast(spark):
    rng = random.Random(9)
    rows = season(rng, 1, 40, 12)
    last = sorted({r[1] for r in rows if r[3] == "Yes"})[-8:]
    turned = [(*r[:5], "No" if r[5] == "Yes" else "Yes", *r[6:]) if r[1] in last else r for r in rows]
    chances = []
    for table in (rows, turned):
        facts = spark.createDataFrame(table, FACTS)
        got = attendance_forecast(facts, leagues(spark), facts).where("attended is not null").collect()
        chances.append({(r.game_date, r.player): r.probability for r in got})
    assert chances[0] == pytest.approx(chances[1])
