"""Member attribute jobs: leaderboards by car, distance and trophies, and town totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import attributes as at
from rollcall.sources import tables


def horsepower_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by engine horsepower, highest first, with their home town."""
    board = at.attribute_leaderboard(
        tables.members(spark, data_dir), "engine_hp", descending=True, extra=["home_town"]
    )
    return board.orderBy("league_id", "position")


def distance_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by distance to the venue, nearest first, labelled in km."""
    board = at.attribute_leaderboard(
        tables.members(spark, data_dir),
        "distance_km",
        descending=False,
        label=at.decimal_label("distance_km", "km"),
    )
    return board.orderBy("league_id", "position")


def trophy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by trophies, most first, labelled with a singular or plural unit."""
    board = at.attribute_leaderboard(
        tables.members(spark, data_dir),
        "trophies",
        descending=True,
        label=at.unit_label("trophies", "trophy", "trophies"),
    )
    return board.orderBy("league_id", "position")


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, trophies and kilometres per home town within each league."""
    summary = at.attribute_summary(tables.members(spark, data_dir), "home_town")
    return summary.orderBy("league_id", F.col("home_town").asc_nulls_first())
