"""The season's report book: all reports of all leagues as numbered lines in reading order."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import TIMEFRAMES
from rollcall.operators.common import ranked


class Chapter(NamedTuple):
    """A report of the book: its value, the column that names a line, and what orders equal values."""

    report: str
    value: str
    name: str | None = "player"
    ascending: bool = False
    before_name: str | None = None
    after_name: str | None = None


# In reading order.
CHAPTERS = (
    Chapter("attendance_counts", "attendance_count"),
    Chapter("host_counts", "host_count", "venue"),
    Chapter("win_counts", "cash_count"),
    Chapter("win_counts_outside", "cash_count"),
    Chapter("win_counts_inside", "cash_count"),
    Chapter("win_rate", "percentage_big_cash", before_name="attend_count"),
    Chapter("last_win", "days_since", ascending=True),
    Chapter("hours_played", "hours"),
    Chapter("non_response_counts", "not_respond_count"),
    Chapter("avg_players_by_venue", "avg_player_count", "venue"),
    Chapter("game_on_ratio", "pct_on", None),
    Chapter("zone_ratio", "pct_inside", None),
    Chapter("horsepower_leaderboard", "engine_hp", after_name="member_id"),
    Chapter("distance_leaderboard", "distance_km", ascending=True, after_name="member_id"),
    Chapter("last_played", "days_since"),
    Chapter("trophy_leaderboard", "trophies", after_name="member_id"),
    Chapter("eat_counts", "eat_count"),
    Chapter("co_attendance", "exposure"),
    Chapter("venue_exposure", "exposure"),
    Chapter("co_attendance_alt", "exposure"),
)


def _lines(number: int, chapter: Chapter, report: DataFrame) -> DataFrame:
    value = F.col(chapter.value).cast("double")
    name = F.col(chapter.name) if chapter.name else F.lit(None)
    return report.select(
        "league_id",
        F.lit(number).alias("report_no"),
        F.lit(chapter.report).alias("report"),
        (F.col("timeframe") if "timeframe" in report.columns else F.lit(None)).cast("string").alias("timeframe"),
        name.cast("string").alias("name"),
        value.alias("value"),
        (value if chapter.ascending else -value).alias("first"),
        (-F.col(chapter.before_name) if chapter.before_name else F.lit(0)).cast("long").alias("second"),
        (F.col(chapter.after_name) if chapter.after_name else F.lit(0)).cast("long").alias("last"),
    )


def report_book(reports: Mapping[str, DataFrame]) -> DataFrame:
    """``league_id, report_no, report, timeframe, line, name, value`` for every row of the chapters' reports.

    Lines are numbered from 1 within a league's report and timeframe.
    """
    pages = None
    for number, chapter in enumerate(CHAPTERS, 1):
        lines = _lines(number, chapter, reports[chapter.report])
        pages = lines if pages is None else pages.unionByName(lines)
    order = [F.asc_nulls_last("first"), F.asc("second"), F.asc_nulls_first("name"), F.asc("last")]
    numbered = ranked(pages, ["league_id", "report_no", "report", "timeframe"], order, "line")
    return numbered.select("league_id", "report_no", "report", "timeframe", "line", "name", "value")


def reading_order() -> list:
    """The order of the whole book: by league, report, timeframe as in the reports, and line."""
    frame = F.array_position(F.array(*map(F.lit, TIMEFRAMES)), F.col("timeframe"))
    return [F.asc("league_id"), F.asc("report_no"), F.asc_nulls_first(frame), F.asc("line")]


def write_book(book: DataFrame, path: str) -> None:
    """Write the book so that its files, by name, and the lines in them follow one another in reading order.

    Each task sorts one range of the order, so no task sees the whole book.
    """
    book.repartitionByRange(*reading_order()).sortWithinPartitions(*reading_order()).write.parquet(path)


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """The written book with its lines in reading order."""
    return spark.read.parquet(path).orderBy(*reading_order())
