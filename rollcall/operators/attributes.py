"""Member attribute reports: ranked leaderboards and per-group summaries.

A leaderboard ranks the members of each league by one attribute and labels the
value for display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import strip_ws
from rollcall.operators.common import ranked


def attribute_leaderboard(
    members: DataFrame,
    value: str,
    *,
    descending: bool = True,
    label: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rank members with a non-NULL ``value`` within their league.

    Ties go by trimmed player name (code point order), then ``member_id``.
    Output: ``league_id, member_id, player, value, *extra, [label], position``.
    """
    rows = members.filter(F.col(value).isNotNull()).withColumn(
        "player", strip_ws("display_name")
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    cols = ["league_id", "member_id", "player", value, *extra]
    if label is not None:
        rows = rows.withColumn("label", label)
        cols.append("label")
    return ranked(rows.select(*cols), ["league_id"], [order, F.col("player").asc(), F.col("member_id").asc()])


def unit_label(value: str, singular: str, plural: str) -> Column:
    """``1 trophy`` / ``0 trophies``: the number with a singular or plural unit."""
    v = F.col(value)
    return F.when(v == 1, F.format_string(f"%d {singular}", v)).otherwise(
        F.format_string(f"%d {plural}", v)
    )


def decimal_label(value: str, unit: str, places: int = 1) -> Column:
    """The number rounded half up to ``places`` decimals, then the unit: ``12.0 km``."""
    rounded = F.round(F.col(value), places).cast(f"decimal(38,{places})")
    return F.concat(rounded.cast("string"), F.lit(f" {unit}"))


def attribute_summary(members: DataFrame, group: str = "home_town") -> DataFrame:
    """Head count and totals per league and group (NULL is a group of its own).

    ``league_id, <group>, people_count, total_trophies, total_km``; ``total_km``
    sums the known distances and is NULL when none is known.
    """
    return members.groupBy("league_id", group).agg(
        F.count(F.lit(1)).cast("long").alias("people_count"),
        F.sum("trophies").cast("long").alias("total_trophies"),
        F.sum("distance_km").cast("double").alias("total_km"),
    )
