"""League health and player engagement reports beyond the classic leaderboards.

All of them read cleaned facts (``f``) or timeframe-tagged facts (``t``).
Windows only ever run over a league's distinct game dates (one row per week)
or a single player's dates, never over a league's raw roster lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.functions import (
    CURRENT_YEAR,
    PREVIOUS_YEAR,
    ate,
    attended,
    known,
    next_weekday,
    no_reply,
    percentage,
    played,
    strip_ws,
)
from rollcall.operators.facts import all_timeframes, league_settings, player_dates
from rollcall.operators.reports import win_counts

FRAME = ("league_id", "timeframe")


def _date_index(dates: DataFrame) -> DataFrame:
    """Number distinct ``league_id, game_date`` rows 1, 2, ... by date within each league."""
    w = Window.partitionBy("league_id").orderBy("game_date")
    return dates.withColumn("idx", F.row_number().over(w))


def _indexed_played_dates(f: DataFrame) -> DataFrame:
    """``league_id, game_date, idx``: the league's played dates numbered 1, 2, ... by date."""
    return _date_index(f.filter(played()).select("league_id", "game_date").distinct())


def player_season_summary(t: DataFrame, leagues: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """One line per league, timeframe and player with any fact row.

    ``attended, wins, win_pct, hours, meals, no_reply, last_attended``: wins
    are distinct played dates the player won (attending or not); ``win_pct``
    is NULL without attendance.  Wins are counted on ``games`` (timeframe-tagged facts
    without players), or on ``t`` if none are given.
    """
    per_player = t.groupBy(*FRAME, "player").agg(
        F.count(F.when(attended(), F.lit(1))).cast("long").alias("attended"),
        F.count(F.when(attended() & ate(), F.lit(1))).cast("long").alias("meals"),
        F.count_distinct(F.when(no_reply(), F.col("game_date"))).cast("long").alias("no_reply"),
        F.max(F.when(attended(), F.col("game_date"))).alias("last_attended"),
    )
    return season_summary_of(per_player, win_counts(t if games is None else games), leagues)


def season_summary_of(per_player: DataFrame, wins: DataFrame, leagues: DataFrame) -> DataFrame:
    """``player_season_summary`` from each player's attended games, meals, missing replies and last date, and the win counts."""
    per_player = per_player.join(wins, [*FRAME, "player"], "left")
    per_player = per_player.withColumn("wins", F.coalesce(F.col("cash_count"), F.lit(0)).cast("long"))
    hours = league_settings(leagues, "hours_per_game")
    out = per_player.join(hours, "league_id", "left")
    return out.select(
        *FRAME,
        "player",
        "attended",
        "wins",
        F.when(F.col("attended") > 0, percentage("wins", "attended")).alias("win_pct"),
        (F.col("attended") * F.col("hours_per_game")).cast("long").alias("hours"),
        "meals",
        "no_reply",
        "last_attended",
    )


def league_year_health(f: DataFrame) -> DataFrame:
    """Per league and calendar year: games, played games, turnout and player counts.

    ``league_id, year, games, played, avg_turnout, active_players,
    new_players``; ``avg_turnout`` averages attended rows over played dates
    with at least one attendee; a player is new in the year of their first
    attended game in the league.
    """
    yr = F.year("game_date").alias("year")
    base = f.groupBy("league_id", yr).agg(
        F.count_distinct("game_date").cast("long").alias("games"),
        F.count_distinct(F.when(played(), F.col("game_date"))).cast("long").alias("played"),
        F.count_distinct(F.when(attended(), F.col("player"))).cast("long").alias("active_players"),
    )
    went = f.filter(attended())
    turnout = (
        went.groupBy("league_id", "game_date")
        .agg(F.count(F.lit(1)).alias("heads"))
        .groupBy("league_id", F.year("game_date").alias("year"))
        .agg(F.avg("heads").alias("avg_turnout"))
    )
    newcomers = (
        went.groupBy("league_id", "player")
        .agg(F.min("game_date").alias("first"))
        .groupBy("league_id", F.year("first").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("new_players"))
    )
    return (
        base.join(turnout, ["league_id", "year"], "left")
        .join(newcomers, ["league_id", "year"], "left")
        .select(
            "league_id",
            F.col("year").cast("int").alias("year"),
            "games",
            "played",
            "avg_turnout",
            "active_players",
            F.coalesce(F.col("new_players"), F.lit(0)).cast("long").alias("new_players"),
        )
    )


def rolling_attendance_rate(f: DataFrame, window: int = 8) -> DataFrame:
    """Share of the league's last ``window`` played games a player attended.

    One row per league, played date ``d`` and player with a fact row on ``d``:
    ``attended_in_window`` counts the player's attended dates among the up to
    ``window`` latest played dates up to ``d``; ``rate`` divides by how many
    dates that window holds.

    Played dates are numbered per league (a window over one row per date).  A
    player's attended dates are all among their own rows, so the count is a
    range window over the player's rows ordered by that number: the window
    partitions by league and player, never by league alone.
    """
    base = player_dates(f)
    idx = _date_index(base.filter(F.col("played") == 1).select("league_id", "game_date").distinct())
    rows = base.join(idx, ["league_id", "game_date"])
    recent = (
        Window.partitionBy("league_id", "player")
        .orderBy("idx")
        .rangeBetween(-(window - 1), 0)
    )
    counted = rows.withColumn("attended_in_window", F.sum("went").over(recent).cast("long"))
    size = F.least(F.col("idx"), F.lit(window)).cast("double")
    return counted.select(
        "league_id",
        "game_date",
        "player",
        "attended_in_window",
        (F.col("attended_in_window") / size).alias("rate"),
    )


def player_retention(t: DataFrame, leagues: DataFrame) -> DataFrame:
    """Returning, new and lost players between the previous and the current year.

    ``league_id, previous_players, current_players, returning, new_players,
    lost_players`` for every league in ``leagues`` (zeros without facts).
    """
    flags = (
        t.filter(attended() & F.col("timeframe").isin(CURRENT_YEAR, PREVIOUS_YEAR))
        .groupBy("league_id", "player")
        .agg(
            F.max((F.col("timeframe") == PREVIOUS_YEAR).cast("int")).alias("p"),
            F.max((F.col("timeframe") == CURRENT_YEAR).cast("int")).alias("c"),
        )
    )
    counts = flags.groupBy("league_id").agg(
        F.sum("p").alias("previous_players"),
        F.sum("c").alias("current_players"),
        F.sum(F.col("p") * F.col("c")).alias("returning"),
        F.sum(F.col("c") * (1 - F.col("p"))).alias("new_players"),
        F.sum(F.col("p") * (1 - F.col("c"))).alias("lost_players"),
    )
    cols = ["previous_players", "current_players", "returning", "new_players", "lost_players"]
    out = leagues.select("league_id").join(counts, "league_id", "left")
    return out.select(
        "league_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def weekly_turnout_series(f: DataFrame, leagues: DataFrame) -> DataFrame:
    """A gap-free weekly series per league with status and turnout.

    Every game-weekday date from the league's first to its last fact date,
    plus any other date with facts: ``status`` is ``played``, ``off``,
    ``missing`` (no row) or ``unknown`` (rows, but neither played nor off);
    ``turnout`` counts attended rows and ``roster`` distinct players.
    """
    per_date = f.groupBy("league_id", "game_date").agg(
        F.max(known(played()).cast("int")).alias("__played"),
        F.max(F.coalesce(F.col("game_on") == "No", F.lit(False)).cast("int")).alias("__off"),
        F.count(F.when(attended(), F.lit(1))).cast("long").alias("turnout"),
        F.count_distinct("player").cast("long").alias("roster"),
    )
    bounds = per_date.groupBy("league_id").agg(
        F.min("game_date").alias("lo"), F.max("game_date").alias("hi")
    )
    bounds = bounds.join(league_settings(leagues, "game_weekday"), "league_id")
    first = next_weekday("lo", "game_weekday", inclusive=True)
    calendar = bounds.select(
        "league_id",
        F.explode(
            F.when(first <= F.col("hi"), F.sequence(first, F.col("hi"), F.expr("INTERVAL 7 DAYS")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("game_date"),
    )
    series = calendar.join(per_date, ["league_id", "game_date"], "full")
    status = (
        F.when(F.col("__played") == 1, F.lit("played"))
        .when(F.col("__off") == 1, F.lit("off"))
        .when(F.col("__played").isNull(), F.lit("missing"))
        .otherwise(F.lit("unknown"))
    )
    return series.select(
        "league_id",
        "game_date",
        status.alias("status"),
        F.coalesce(F.col("turnout"), F.lit(0)).cast("long").alias("turnout"),
        F.coalesce(F.col("roster"), F.lit(0)).cast("long").alias("roster"),
    )


def host_rotation(f: DataFrame) -> DataFrame:
    """When each venue last hosted and how many played games the league had since.

    ``league_id, venue, hosted, last_hosted, games_since`` for non-NULL venues
    with a played game.
    """
    idx = _indexed_played_dates(f)
    totals = idx.groupBy("league_id").agg(F.max("idx").alias("__total"))
    hosts = (
        f.filter(played() & F.col("venue").isNotNull())
        .groupBy("league_id", "venue")
        .agg(
            F.count_distinct("game_date").cast("long").alias("hosted"),
            F.max("game_date").alias("last_hosted"),
        )
    )
    at_last = idx.select("league_id", F.col("game_date").alias("last_hosted"), "idx")
    return (
        hosts.join(at_last, ["league_id", "last_hosted"])
        .join(totals, "league_id")
        .select(
            "league_id",
            "venue",
            "hosted",
            "last_hosted",
            (F.col("__total") - F.col("idx")).cast("long").alias("games_since"),
        )
    )


def win_share_by_venue(f: DataFrame) -> DataFrame:
    """Wins per player at each venue and their share of the venue's played games.

    ``league_id, venue, player, wins, venue_games, share`` (NULL venue is a group).
    """
    games = f.filter(played())
    venue_games = games.groupBy("league_id", "venue").agg(
        F.count_distinct("game_date").cast("long").alias("venue_games")
    )
    wins = (
        games.filter(F.col("big_cash").isNotNull())
        .groupBy("league_id", "venue", F.col("big_cash").alias("player"))
        .agg(F.count_distinct("game_date").cast("long").alias("wins"))
    )
    vg = venue_games.select(
        F.col("league_id").alias("__league"), F.col("venue").alias("__venue"), "venue_games"
    )
    # NULL venue is a group of its own, so the venue key is compared NULL-safe.
    joined = wins.join(
        vg, (F.col("league_id") == F.col("__league")) & F.col("venue").eqNullSafe(F.col("__venue"))
    )
    return joined.select(
        "league_id",
        "venue",
        "player",
        "wins",
        "venue_games",
        (F.col("wins") / F.col("venue_games")).alias("share"),
    )


def winner_not_attending(f: DataFrame) -> DataFrame:
    """Played games whose winner has no attended line that day.

    ``league_id, game_date, player, rostered``: ``rostered`` tells whether the
    winner had any line that day (absent or no reply) at all.
    """
    winners = (
        f.filter(played() & F.col("big_cash").isNotNull())
        .select("league_id", "game_date", F.col("big_cash").alias("player"))
        .distinct()
    )
    lines = f.groupBy("league_id", "game_date", "player").agg(
        F.max(known(attended()).cast("int")).alias("__went")
    )
    return (
        winners.join(lines, ["league_id", "game_date", "player"], "left")
        .filter(F.coalesce(F.col("__went"), F.lit(0)) == 0)
        .select(
            "league_id", "game_date", "player", F.col("__went").isNotNull().alias("rostered")
        )
    )


def approx_distinct_players(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct attending players per league and year (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; sketches merge
    map-side, so the shuffle carries one small sketch per league and year.
    """
    return (
        f.filter(attended())
        .groupBy("league_id", F.year("game_date").cast("int").alias("year"))
        .agg(F.approx_count_distinct("player", rsd).cast("double").alias("players_estimate"))
    )


def approx_turnout_quantiles(f: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile turnout of played games per league.

    A played date's turnout is its attended rows (0 when none).  Quantiles
    come from ``percentile_approx`` with rank error at most ``1 / accuracy``
    of the league's number of games; ``games`` is exact.
    """
    per_date = f.filter(played()).groupBy("league_id", "game_date").agg(
        F.count(F.when(attended(), F.lit(1))).alias("turnout")
    )
    q = F.percentile_approx("turnout", [0.5, 0.9], accuracy)
    return per_date.groupBy("league_id").agg(
        F.count(F.lit(1)).cast("long").alias("games"), q.alias("q")
    ).select(
        "league_id",
        "games",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def unmatched_roster_names(f: DataFrame, members: DataFrame) -> DataFrame:
    """Fact players that match no member name of their league.

    ``league_id, player, lines, first_seen, last_seen``; member names are
    trimmed display names compared exactly.
    """
    names = members.select("league_id", strip_ws("display_name").alias("player")).distinct()
    per_player = f.groupBy("league_id", "player").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min("game_date").alias("first_seen"),
        F.max("game_date").alias("last_seen"),
    )
    return per_player.join(names, ["league_id", "player"], "left_anti")


def member_engagement(
    t: DataFrame, members: DataFrame, leagues: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Member attributes next to each member's attendance and wins.

    One row per member, league and timeframe: ``league_id, timeframe,
    member_id, player, home_town, attended, wins, last_attended``.  Members
    are matched to roster names by their trimmed display name; a member with
    no matching fact row gets zeros and a NULL date.  Wins are distinct played
    dates the member won, counted on ``games`` (timeframe-tagged facts without players),
    or on ``t`` if none are given.
    """
    seen = t.filter(attended()).groupBy(*FRAME, "player").agg(
        F.count(F.lit(1)).alias("attended"), F.max("game_date").alias("last_attended")
    )
    wins = win_counts(t if games is None else games)
    people = members.select(
        "league_id", "member_id", strip_ws("display_name").alias("player"), "home_town"
    )
    grid = people.join(all_timeframes(leagues), "league_id")
    figures = grid.join(seen, [*FRAME, "player"], "left").join(wins, [*FRAME, "player"], "left")
    return figures.select(
        *FRAME,
        "member_id",
        "player",
        "home_town",
        F.coalesce(F.col("attended"), F.lit(0)).cast("long").alias("attended"),
        F.coalesce(F.col("cash_count"), F.lit(0)).cast("long").alias("wins"),
        "last_attended",
    )


def venue_turnout_trend(f: DataFrame) -> DataFrame:
    """Average turnout per venue and calendar quarter of played games.

    ``league_id, venue, quarter_start, games, avg_turnout``: a played game's
    turnout is its attended rows across all forms of its date; the date counts
    for every venue it was played at, and dates without attendees count as 0.
    """
    heads = f.filter(played()).groupBy("league_id", "game_date").agg(
        F.count(F.when(attended(), F.lit(1))).alias("heads")
    )
    games = f.filter(played()).select("league_id", "game_date", "venue").distinct()
    return (
        games.join(heads, ["league_id", "game_date"])
        .groupBy("league_id", "venue", F.trunc("game_date", "quarter").alias("quarter_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("games"),
            F.avg("heads").alias("avg_turnout"),
        )
    )
