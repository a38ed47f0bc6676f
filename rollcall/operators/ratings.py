"""Player ratings: how strong a player is, judged by who won against which field.

A player's rating is (wins + 1) / (1 + the sum of 1 / S over the player's games), S being
the sum of all ratings in that game's field.  A win counts alike everywhere, but a game in a
strong field is held less against those who lose it.  The ratings of a league depend on
one another, so they are put into the equation again and again until they stand still.
Leagues do not depend on one another: each is solved within one task, and only those
too large for that are solved by joins over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import attended, played
from rollcall.operators.common import materialize

# Rounds computed before their result is stored.
ROUNDS = 8
# Attended games, counted per player, up to which one task solves a league; these take it some hundred megabytes.
ONE_TASK = 2_000_000


def fields(facts: DataFrame) -> DataFrame:
    """Who took part in which won game: ``league_id, game_date, winner, player``.

    A game counts if its winner attended; two winners on one date make two games with the same field.
    """
    present = materialize(facts.where(attended()).select("league_id", "game_date", "player").distinct(), "attendance")
    named = facts.where(played() & F.col("big_cash").isNotNull()).select("league_id", "game_date", F.col("big_cash").alias("winner")).distinct()
    won = named.join(present.withColumnRenamed("player", "winner"), ["league_id", "game_date", "winner"], "left_semi")
    return present.join(won, ["league_id", "game_date"])


def _next_ratings(ratings: DataFrame, taken: DataFrame) -> DataFrame:
    """Put the ratings into the equation once; reads them in one place, so that rounds can be chained."""
    dates = taken.join(ratings.select("player_key", "rating"), "player_key").groupBy("date_key").agg(F.sum("rating").alias("strength"))
    hardness = F.sum(F.col("winners") / F.col("strength"))
    return taken.join(dates, "date_key").groupBy("player_key").agg(((F.sum("wins") + 1) / (hardness + 1)).alias("rating"))


def _scaled(ratings: DataFrame, players: DataFrame) -> DataFrame:
    """The ratings with an average of 1 in each league, as the solution has it."""
    named = materialize(ratings.join(players, "player_key"), "ratings")
    average = named.groupBy("league_id").agg(F.avg("rating").alias("average"))
    return named.join(average, "league_id").select("player_key", (F.col("rating") / F.col("average")).alias("rating"))


def _solve_league(precision: float):
    """A function that solves the ratings of one league from its rows of players and dates."""

    def solve(league: pa.Table) -> pa.Table:
        _, dates = np.unique(league["date_key"].to_numpy(), return_inverse=True)
        keys, players = np.unique(league["player_key"].to_numpy(), return_inverse=True)
        winners = league["winners"].to_numpy()
        wins = np.bincount(players, league["wins"].to_numpy()) + 1
        ratings, moved = np.ones(len(keys)), True
        while moved:
            before = ratings
            for _ in range(ROUNDS):
                strength = np.bincount(dates, ratings[players])
                ratings = wins / (1 + np.bincount(players, winners / strength[dates]))
            ratings = ratings / ratings.mean()
            moved = np.any(np.abs(ratings - before) > precision * ratings)
        return pa.table({"player_key": keys, "rating": ratings})

    return solve


def _solve_by_joins(taken: DataFrame, players: DataFrame, precision: float) -> DataFrame:
    """The ratings of leagues of any size: every round is a number of joins over all tasks."""
    ratings, moved = players.select("player_key", F.lit(1.0).alias("rating")), True
    while moved:
        before = ratings.select("player_key", F.col("rating").alias("before"))
        for _ in range(ROUNDS):
            ratings = _next_ratings(ratings, taken)
        ratings = _scaled(ratings, players)
        change = F.abs(F.col("rating") - F.col("before")) / F.col("rating")
        moved = not ratings.join(before, "player_key").where(change > precision).isEmpty()
    return ratings


def player_ratings(facts: DataFrame, precision: float = 1e-7, one_task: int = ONE_TASK) -> DataFrame:
    """Solve the ratings of all leagues: ``league_id, player, games, wins, rating``.

    The rounds end once eight of them change no rating by more than ``precision`` of itself.
    Changes shrink by a constant factor from round to round, to about a hundredth in eight, so what is
    left then is far smaller, and the number of rounds grows only with the digits asked for.
    Leagues with more than ``one_task`` rows of players and dates are solved by joins.
    """
    taken = fields(facts)
    date_key, player_key = F.xxhash64("league_id", "game_date").alias("date_key"), F.xxhash64("league_id", "player").alias("player_key")
    won = F.sum((F.col("player") == F.col("winner")).cast("long")).alias("wins")
    by_date = materialize(
        taken.groupBy("league_id", "game_date", "player").agg(F.count(F.lit(1)).alias("winners"), won).select("*", date_key, player_key),
        "fields",
    )
    players = by_date.groupBy("player_key", "league_id", "player").agg(F.sum("winners").alias("games"), F.sum("wins").alias("wins"))
    players = materialize(players, "rated_players")
    taken = by_date.select("league_id", "date_key", "player_key", "winners", "wins")
    large = materialize(taken.groupBy("league_id").count().where(F.col("count") > one_task).select("league_id"), "large_leagues")
    small = taken.join(large, "league_id", "left_anti")
    ratings = small.groupBy("league_id").applyInArrow(_solve_league(precision), "player_key long, rating double")
    if not large.isEmpty():
        of_large = [df.join(large, "league_id", "left_semi") for df in (taken, players.select("player_key", "league_id"))]
        ratings = ratings.unionByName(_solve_by_joins(materialize(of_large[0], "large_fields"), of_large[1], precision))
    return players.join(ratings, "player_key").select("league_id", "player", "games", "wins", "rating")
