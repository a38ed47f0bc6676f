"""Report jobs: read the stored tables and build one named report each.

Every job takes ``(spark, data_dir)`` -- the folder holding the Parquet tables
-- and returns a DataFrame in report order (league, timeframe, measure
descending, name).  League settings come from the ``leagues`` table: the
season start splits current and previous year, ``hours_per_game`` scales
hours, ``allowed_venues`` and ``outside_venues`` drive zones and exposure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import facts as fx
from rollcall.operators import reports as rp
from rollcall.operators import streaks as st
from rollcall.sources import tables


def tf_order() -> list:
    """Report order keys: league, then timeframes in their display order."""
    labels = F.array(*[F.lit(t) for t in fx.TIMEFRAMES])
    return [F.col("league_id"), F.array_position(labels, F.col("timeframe"))]


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facts: repeats once, names trimmed and renamed by the league's rules."""
    return fx.clean_facts(tables.roster_lines(spark, data_dir), tables.aliases(spark, data_dir))


def games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The distinct games by league, date, ``game_on`` and the named ``columns`` of the form's header."""
    roster, aliases = tables.roster_lines(spark, data_dir), tables.aliases(spark, data_dir)
    return fx.clean_facts(roster, aliases, ["league_id", "game_date", "game_on", *columns])


def replies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each player's replies, repeated lines included, for reports that repeats cannot change."""
    roster, aliases = tables.roster_lines(spark, data_dir), tables.aliases(spark, data_dir)
    columns = ["league_id", "game_date", "game_on", "player", "attend", *columns]
    return fx.clean_facts(roster, aliases, columns, repeats=True)


def timeframed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facts tagged with each timeframe they fall in."""
    return fx.with_timeframes(facts(spark, data_dir), tables.leagues(spark, data_dir))


def timeframed_games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``games`` tagged with each timeframe they fall in."""
    return fx.with_timeframes(games(spark, data_dir, *columns), tables.leagues(spark, data_dir))


def timeframed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``replies`` tagged with each timeframe they fall in."""
    return fx.with_timeframes(replies(spark, data_dir), tables.leagues(spark, data_dir))


def _board(df: DataFrame, measure: str, name: str) -> DataFrame:
    return df.orderBy(*tf_order(), F.col(measure).desc(), F.col(name).asc_nulls_first())


def with_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned fact row once per timeframe it falls in."""
    return timeframed(spark, data_dir)


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-data sheets: cleaned fact rows per timeframe, labelled."""
    return rp.raw_export(timeframed(spark, data_dir))


def with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned facts with ``zone`` inside or outside the home area."""
    return fx.with_zone(facts(spark, data_dir), tables.leagues(spark, data_dir))


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct game header among the cleaned facts."""
    return fx.distinct_games(games(spark, data_dir, "venue", "big_cash"))


def attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance leaderboard per league and timeframe."""
    return _board(rp.attendance_counts(timeframed(spark, data_dir)), "attendance_count", "player")


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance leaderboard with its row position per league and timeframe."""
    return rp.ranked_attendance(timeframed(spark, data_dir)).orderBy(*tf_order(), "position")


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosting leaderboard: played dates per venue."""
    return _board(rp.host_counts(timeframed_games(spark, data_dir, "venue")), "host_count", "venue")


def win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner leaderboard: played dates won per player."""
    return _board(rp.win_counts(timeframed_games(spark, data_dir, "big_cash")), "cash_count", "player")


def win_counts_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins at venues outside the home area."""
    t = timeframed_games(spark, data_dir, "venue", "big_cash")
    report = rp.win_counts(t, tables.leagues(spark, data_dir), zone="outside")
    return _board(report, "cash_count", "player")


def win_counts_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins at venues inside the home area, blank venues included."""
    t = timeframed_games(spark, data_dir, "venue", "big_cash")
    report = rp.win_counts(t, tables.leagues(spark, data_dir), zone="inside")
    return _board(report, "cash_count", "player")


def hours_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours played per player, as a number and as days-and-hours text."""
    report = rp.hours_played(timeframed(spark, data_dir), tables.leagues(spark, data_dir))
    return _board(report, "hours", "player")


def non_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played weeks on which a rostered player left the attending reply blank."""
    return _board(rp.non_response_counts(timeframed_replies(spark, data_dir)), "not_respond_count", "player")


def eat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended games at which the player ate."""
    return _board(rp.eat_counts(timeframed(spark, data_dir)), "eat_count", "player")


def venue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended games at each league's first allowed venue, times 2."""
    leagues = tables.leagues(spark, data_dir)
    venues = leagues.select("league_id", F.try_element_at("allowed_venues", F.lit(1)).alias("venue"))
    report = rp.venue_exposure(timeframed(spark, data_dir), venues, rate=2)
    return _board(report, "exposure", "player")


def game_on_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played versus called-off dates per league and timeframe."""
    report = rp.game_on_ratio(timeframed_games(spark, data_dir), tables.leagues(spark, data_dir))
    return report.orderBy(*tf_order())


def zone_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played dates inside versus outside the home area per league and timeframe."""
    report = rp.zone_ratio(timeframed_games(spark, data_dir, "venue"), tables.leagues(spark, data_dir))
    return report.orderBy(*tf_order())


def last_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest attended game per player, oldest first."""
    report = rp.last_played(timeframed_replies(spark, data_dir))
    return report.orderBy(*tf_order(), F.col("last_played_date").asc(), "player")


def last_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest win per winner over all data, newest first."""
    report = rp.last_win(games(spark, data_dir, "big_cash"))
    return report.orderBy("league_id", F.col("last_big_cash").desc(), "player")


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins as a percentage of attended games."""
    report = rp.win_rate(timeframed(spark, data_dir), timeframed_games(spark, data_dir, "big_cash"))
    return report.orderBy(
        *tf_order(), F.col("percentage_big_cash").desc(), F.col("attend_count").desc(), "player"
    )


def avg_players_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average turnout per played game at each venue."""
    report = rp.avg_players_by_venue(timeframed(spark, data_dir))
    return report.orderBy(*tf_order(), F.col("avg_player_count").desc(), F.col("venue").asc_nulls_first())


def _co_attendance(spark: SparkSession, data_dir: str, position: int, rate: int) -> DataFrame:
    anchors = rp.first_members(tables.members(spark, data_dir), position)
    report = rp.co_attendance(timeframed(spark, data_dir), anchors, rate=rate)
    return _board(report, "exposure", "player")


def co_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games attended with each league's first member (smallest id), times 3."""
    return _co_attendance(spark, data_dir, position=1, rate=3)


def co_attendance_alt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games attended with each league's second member, times 5."""
    return _co_attendance(spark, data_dir, position=2, rate=5)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back champions: runs of consecutive games won by one player."""
    report = st.win_streaks(games(spark, data_dir, "big_cash"))
    return report.orderBy("league_id", "start_date", "player")


def win_streaks_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back champions where a week without a game ends the run."""
    report = st.win_streaks(games(spark, data_dir, "big_cash"), max_gap_days=7)
    return report.orderBy("league_id", "start_date", "player")


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive played games attended."""
    report = st.attendance_streaks(replies(spark, data_dir))
    return report.orderBy("league_id", F.col("longest_run").desc(), "player")
