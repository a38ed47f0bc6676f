"""Attendance forecast: how likely each player is to come to the league's next game.

A player's chance is the share of past games attended, in which recent games weigh more, drawn
towards the league's own share as long as little is known.  How fast games lose
weight and how strongly the league counts is fitted on games that are not used otherwise.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.functions import attended, known, next_weekday, played
from rollcall.operators.common import materialize

# Games of a league on which a forecast is tested, and as many before them on which it is fitted.
TESTED = 8
# Games after which a game counts half, and the number of games that the league's share stands for.
HALF_LIVES = (4, 12, 40)
LEAGUE_WEIGHTS = (0.5, 2.0, 6.0)


def _replies(facts: DataFrame) -> DataFrame:
    """``league_id, game_date, player, went, ago``: who was listed for a played game; the league's latest is 1 game ago."""
    listed = facts.where(played()).groupBy("league_id", "game_date", "player").agg(F.max(known(attended()).cast("int")).alias("went"))
    listed = materialize(listed, "replies")
    # One row for each date of a league.
    order = Window.partitionBy("league_id").orderBy(F.desc("game_date"))
    dates = listed.select("league_id", "game_date").distinct().withColumn("ago", F.row_number().over(order))
    return listed.join(dates, ["league_id", "game_date"])


def _history(replies: DataFrame, since: int) -> DataFrame:
    """Weighted games and attended games of each player and of the player's league, before the latest ``since`` games."""
    earlier = replies.where(F.col("ago") > since)
    weights = {k: F.pow(F.lit(0.5), (F.col("ago") - since) / life) for k, life in enumerate(HALF_LIVES)}
    sums = [F.sum(w).alias(f"games_{k}") for k, w in weights.items()] + [F.sum(w * F.col("went")).alias(f"went_{k}") for k, w in weights.items()]
    players = earlier.groupBy("league_id", "player").agg(*sums)
    shares = [(F.sum(f"went_{k}") / F.sum(f"games_{k}")).alias(f"share_{k}") for k in weights]
    return players.join(players.groupBy("league_id").agg(*shares), "league_id")


def _chance(life: int, weight: float) -> Column:
    """The chance to attend; a player without a past gets the league's share, a league without one gets a half."""
    games, went = (F.coalesce(f"{name}_{life}", F.lit(0.0)) for name in ("games", "went"))
    return (went + weight * F.coalesce(f"league_share_{life}", F.lit(0.5))) / (games + weight)


def _with_history(rows: DataFrame, replies: DataFrame, since: int) -> DataFrame:
    history = _history(replies, since)
    names = [f"share_{k}" for k in range(len(HALF_LIVES))]
    leagues = history.groupBy("league_id").agg(*[F.first(n).alias(f"league_{n}") for n in names])
    return rows.join(history.drop(*names), ["league_id", "player"], "left").join(leagues, "league_id", "left")


def _fitted(replies: DataFrame) -> Column:
    """The chance with the half-life and league weight that erred least on the games before the tested ones."""
    fitted_on = replies.where(F.col("ago").between(TESTED + 1, 2 * TESTED))
    choices = list(product(range(len(HALF_LIVES)), LEAGUE_WEIGHTS))
    errors = [F.avg(F.pow(_chance(*choice) - F.col("went"), 2)) for choice in choices]
    measured = _with_history(fitted_on, replies, 2 * TESTED).agg(*errors).first()
    return _chance(*min(zip(measured, choices, strict=True), key=lambda e: (e[0] is None, e[0]))[1])


def attendance_forecast(facts: DataFrame, leagues: DataFrame, forms: DataFrame) -> DataFrame:
    """Forecast each league's next game and test the method on its latest eight.

    ``league_id, game_date, player, probability, attended``.  Rows of past dates are the
    test: ``attended`` tells what happened, and the probability rests on games before all eight.
    Rows with a NULL ``attended`` are the forecast for everyone listed in these games; their date is the
    first game weekday after the latest of ``forms``, weeks without a game included.
    """
    replies = materialize(_replies(facts), "replies")
    chance = _fitted(replies)
    latest = replies.where(F.col("ago") <= TESTED)
    tested = _with_history(latest, replies, TESTED).select(
        "league_id", "game_date", "player", chance.alias("probability"), (F.col("went") == 1).alias("attended")
    )
    last = forms.groupBy("league_id").agg(F.max("game_date").alias("last"))
    coming = last.join(leagues.select("league_id", "game_weekday"), "league_id").select(
        "league_id", next_weekday("last", "game_weekday").alias("game_date")
    )
    expected = _with_history(latest.select("league_id", "player").distinct(), replies, 0).join(coming, "league_id")
    return tested.unionByName(
        expected.select("league_id", "game_date", "player", chance.alias("probability"), F.lit(None).cast("boolean").alias("attended"))
    )
