"""Leaderboards, rates and recency reports over timeframe-tagged facts.

Every report takes ``t`` -- facts with a leading ``timeframe`` column (see
``rollcall.operators.facts.with_timeframes``) -- and groups by ``league_id``
and ``timeframe`` plus its own key, so one aggregation serves all timeframes.
A name with no qualifying row is absent, not shown as zero.

Shuffle shape: each leaderboard is one partial (map-side) aggregation and one
shuffle of the partial counts.  Distinct counts of dates first reduce the
facts to distinct ``(key, date)`` pairs, which Spark also pre-aggregates before
the exchange.  Joins between two reports join aggregates, never raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import (
    ate,
    attended,
    days_and_hours,
    no_reply,
    percentage,
    played,
    strip_ws,
)
from rollcall.operators.common import count_report, ranked
from rollcall.operators.facts import all_timeframes, league_settings, with_zone

FRAME = ("league_id", "timeframe")


def attendance_counts(t: DataFrame) -> DataFrame:
    """Attended games per player: ``league_id, timeframe, player, attendance_count``."""
    return count_report(t.filter(attended()), [*FRAME, "player"], "attendance_count")


def host_counts(t: DataFrame) -> DataFrame:
    """Distinct played dates per venue (NULL venue is a group): ``..., venue, host_count``."""
    return count_report(t.filter(played()), [*FRAME, "venue"], "host_count", distinct="game_date")


def win_counts(t: DataFrame, leagues: DataFrame | None = None, zone: str | None = None) -> DataFrame:
    """Distinct played dates won per winner: ``..., player, cash_count``.

    Winning needs no attendance.  With ``zone`` (``inside`` or ``outside``)
    only games at venues in that zone of the league count.
    """
    games = t.filter(played() & F.col("big_cash").isNotNull())
    if zone is not None:
        if leagues is None:
            raise ValueError("zone needs the leagues table for the outside venue lists")
        games = with_zone(games, leagues).filter(F.col("zone") == F.lit(zone))
    games = games.select(*FRAME, F.col("big_cash").alias("player"), "game_date")
    return count_report(games, [*FRAME, "player"], "cash_count", distinct="game_date")


def hours_played(t: DataFrame, leagues: DataFrame) -> DataFrame:
    """Attended games times the league's hours per game, also as text.

    ``league_id, timeframe, player, hours, time_played``; ``time_played`` reads
    ``1 days and 4 hours``, ``1 days`` or ``4 hours``.
    """
    return hours_of(attendance_counts(t), leagues)


def hours_of(counts: DataFrame, leagues: DataFrame) -> DataFrame:
    """``hours_played`` from the attendance counts."""
    counts = counts.join(league_settings(leagues, "hours_per_game"), "league_id")
    hours = (F.col("attendance_count") * F.col("hours_per_game")).cast("long")
    return counts.select(
        *FRAME, "player", hours.alias("hours"), days_and_hours(hours).alias("time_played")
    )


def non_response_counts(t: DataFrame) -> DataFrame:
    """Played dates with a blank attending reply: ``..., player, not_respond_count``."""
    return count_report(
        t.filter(no_reply()), [*FRAME, "player"], "not_respond_count", distinct="game_date"
    )


def eat_counts(t: DataFrame) -> DataFrame:
    """Attended games at which the player ate: ``..., player, eat_count``."""
    return count_report(t.filter(attended() & ate()), [*FRAME, "player"], "eat_count")


def with_phrase(report: DataFrame, measure: str, phrase: tuple[str, str] | None) -> DataFrame:
    """Add ``label``: the measure between two fixed phrases, e.g. ``("was there", "times")``."""
    if phrase is None:
        return report
    before, after = phrase
    return report.withColumn(
        "label", F.concat_ws(" ", F.lit(before), F.col(measure).cast("string"), F.lit(after))
    )


def venue_exposure(
    t: DataFrame, venues: DataFrame, rate: int = 2, phrase: tuple[str, str] | None = None
) -> DataFrame:
    """Attended games at one chosen venue per league, times ``rate``.

    ``venues`` holds ``league_id, venue``: the chosen venue of each league.
    Output: ``league_id, timeframe, player, exposure`` (plus ``label`` with a
    ``phrase``).
    """
    chosen = venues.select("league_id", F.col("venue").alias("__chosen"))
    rows = t.filter(attended()).join(chosen, "league_id").filter(
        F.col("venue") == F.col("__chosen")
    )
    return with_phrase(count_report(rows, [*FRAME, "player"], "exposure", scale=rate), "exposure", phrase)


def _ratio_frame(counts: DataFrame, leagues: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join counts onto every league and timeframe; missing counts are 0."""
    out = all_timeframes(leagues).join(counts, list(FRAME), "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def game_on_ratio(t: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct dates in total, played and called off, with their shares.

    ``league_id, timeframe, total_games, games_had, games_not_had, pct_on, pct_off``.
    Every league and timeframe gets a row; an empty one reads ``0, 0, 0, NULL, NULL``.
    """
    d = F.col("game_date")
    counts = t.groupBy(*FRAME).agg(
        F.count_distinct(d).alias("total_games"),
        F.count_distinct(F.when(F.col("game_on") == "Yes", d)).alias("games_had"),
        F.count_distinct(F.when(F.col("game_on") == "No", d)).alias("games_not_had"),
    )
    out = _ratio_frame(counts, leagues, ["total_games", "games_had", "games_not_had"])
    return out.select(
        *FRAME,
        "total_games",
        "games_had",
        "games_not_had",
        percentage("games_had", "total_games").alias("pct_on"),
        percentage("games_not_had", "total_games").alias("pct_off"),
    )


def zone_ratio(t: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct played dates inside and outside the home area, with their shares.

    ``league_id, timeframe, total_games, games_inside, games_outside,
    pct_inside, pct_outside``.  A date with forms in both zones counts in both.
    """
    d = F.col("game_date")
    zoned = with_zone(t.filter(played()), leagues)
    counts = zoned.groupBy(*FRAME).agg(
        F.count_distinct(d).alias("total_games"),
        F.count_distinct(F.when(F.col("zone") == "inside", d)).alias("games_inside"),
        F.count_distinct(F.when(F.col("zone") == "outside", d)).alias("games_outside"),
    )
    out = _ratio_frame(counts, leagues, ["total_games", "games_inside", "games_outside"])
    return out.select(
        *FRAME,
        "total_games",
        "games_inside",
        "games_outside",
        percentage("games_inside", "total_games").alias("pct_inside"),
        percentage("games_outside", "total_games").alias("pct_outside"),
    )


def latest_games(t: DataFrame) -> DataFrame:
    """The date of each league's and timeframe's latest played game, as ``__latest``."""
    return t.filter(played()).groupBy(*FRAME).agg(F.max("game_date").alias("__latest"))


def last_played(t: DataFrame) -> DataFrame:
    """Each player's latest attended date and its distance to the frame's latest game.

    ``league_id, timeframe, player, last_played_date, days_since, weeks_since``;
    the distance is measured from the latest played game of the league and
    timeframe, not from today.
    """
    latest = latest_games(t)
    last = t.filter(attended()).groupBy(*FRAME, "player").agg(
        F.max("game_date").alias("last_played_date")
    )
    return since_latest(last, latest)


def since_latest(last: DataFrame, latest: DataFrame) -> DataFrame:
    """``last_played`` from each player's last date and each frame's latest game (``__latest``)."""
    days = F.datediff(F.col("__latest"), F.col("last_played_date"))
    return last.join(latest, list(FRAME)).select(
        *FRAME,
        "player",
        "last_played_date",
        days.cast("int").alias("days_since"),
        (days / F.lit(7.0)).alias("weeks_since"),
    )


def last_win(f: DataFrame) -> DataFrame:
    """Each winner's latest win and days from it to the league's latest played game.

    Over all data: ``league_id, player, last_big_cash, days_since``.
    """
    games = f.filter(played())
    latest = games.groupBy("league_id").agg(F.max("game_date").alias("__latest"))
    wins = (
        games.filter(F.col("big_cash").isNotNull())
        .groupBy("league_id", F.col("big_cash").alias("player"))
        .agg(F.max("game_date").alias("last_big_cash"))
    )
    return wins.join(latest, "league_id").select(
        "league_id",
        "player",
        "last_big_cash",
        F.datediff(F.col("__latest"), F.col("last_big_cash")).cast("int").alias("days_since"),
    )


def win_rate(t: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Wins as a percentage of attended games.

    ``league_id, timeframe, player, attend_count, big_cash_count,
    percentage_big_cash``.  Attendance drives the rows: a winner who never
    attended is dropped, a player who never won shows 0, and a win while
    absent still counts, so the rate can pass 100.  Wins are counted on ``games``
    (timeframe-tagged facts without players), or on ``t`` if none are given.
    """
    return rate_of(attendance_counts(t), win_counts(t if games is None else games))


def rate_of(attendance: DataFrame, wins: DataFrame) -> DataFrame:
    """``win_rate`` from the attendance counts and the win counts."""
    report = attendance.join(wins, [*FRAME, "player"], "left")
    report = report.select(
        *FRAME,
        "player",
        F.col("attendance_count").alias("attend_count"),
        F.coalesce(F.col("cash_count"), F.lit(0)).cast("long").alias("big_cash_count"),
    )
    return report.withColumn("percentage_big_cash", percentage("big_cash_count", "attend_count"))


def avg_players_by_venue(t: DataFrame) -> DataFrame:
    """Average head count per played game at each venue.

    ``league_id, timeframe, venue, avg_player_count``.  A date's head count is
    its attended rows across all its forms; a played game without attendees
    drops out rather than counting as zero.
    """
    heads = t.filter(attended()).groupBy(*FRAME, "game_date").agg(F.count(F.lit(1)).alias("heads"))
    return average_heads(t, heads)


def average_heads(t: DataFrame, heads: DataFrame) -> DataFrame:
    """``avg_players_by_venue`` from the head count of each date; ``t`` may be games without players."""
    games = t.filter(played()).select(*FRAME, "game_date", "venue").distinct()
    return (
        games.join(heads, [*FRAME, "game_date"])
        .groupBy(*FRAME, "venue")
        .agg(F.round(F.avg("heads"), 1).alias("avg_player_count"))
    )


def co_attendance(
    t: DataFrame, anchors: DataFrame, rate: int = 3, phrase: tuple[str, str] | None = None
) -> DataFrame:
    """Games attended together with a league's anchor player, times ``rate``.

    ``anchors`` holds ``league_id, anchor``.  A row of an attended game counts
    when the anchor also attended that date; the anchor counts too.  Output:
    ``league_id, timeframe, player, exposure`` (plus ``label`` with a
    ``phrase``).
    """
    went = t.filter(attended())
    anchor = anchors.select("league_id", "anchor")
    anchor_dates = (
        went.join(anchor, "league_id")
        .filter(F.col("player") == F.col("anchor"))
        .select(*FRAME, "game_date")
        .distinct()
    )
    together = went.join(anchor_dates, [*FRAME, "game_date"], "left_semi")
    return with_phrase(count_report(together, [*FRAME, "player"], "exposure", scale=rate), "exposure", phrase)


def first_members(members: DataFrame, position: int = 1) -> DataFrame:
    """The trimmed name of each league's member with the ``position``-th smallest id.

    Returns ``league_id, anchor``.  Built from repeated ``min`` aggregations
    (each one partial before its shuffle) rather than a window over a whole
    league's member list.
    """
    remaining = members.select("league_id", "member_id", "display_name")
    for _ in range(position - 1):
        smallest = remaining.groupBy("league_id").agg(F.min("member_id").alias("member_id"))
        remaining = remaining.join(smallest, ["league_id", "member_id"], "left_anti")
    return remaining.groupBy("league_id").agg(
        strip_ws(F.min_by("display_name", "member_id")).alias("anchor")
    )


def raw_export(t: DataFrame) -> DataFrame:
    """Cleaned fact rows once per timeframe, under their timeframe label."""
    return t.select(
        "timeframe", "league_id", "game_date", "venue", "game_on", "player", "attend", "eat", "big_cash"
    )


def ranked_attendance(t: DataFrame) -> DataFrame:
    """Attendance report with ``position`` in report order per league and timeframe."""
    return in_attendance_order(attendance_counts(t))


def in_attendance_order(counts: DataFrame) -> DataFrame:
    """The attendance counts with their ``position``."""
    return ranked(counts, list(FRAME), [F.col("attendance_count").desc(), F.col("player").asc()])
