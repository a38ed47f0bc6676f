"""The fact table every report reads, and the tags put on it.

Facts are the loaded roster lines reduced to the form's cells: exact repeats
kept once, player and winner trimmed, then renamed by the league's rules.  Lines
without a player are dropped.  Blank cells are NULL throughout, so "no reply"
and "no winner" are real states rather than empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import (
    ALL_DATA,
    CURRENT_YEAR,
    PREVIOUS_YEAR,
    TIMEFRAMES,
    attended,
    known,
    played,
    strip_ws,
)
from rollcall.operators.aliases import RENAMED_COLUMNS, rename_by_rules
from rollcall.sources.tables import FACT_COLUMNS


def clean_facts(
    roster: DataFrame,
    aliases: DataFrame | None = None,
    columns: Sequence[str] = FACT_COLUMNS,
    repeats: bool = False,
) -> DataFrame:
    """Roster lines -> facts ``league_id, game_date, venue, game_on, player, attend, eat, big_cash``.

    A report that counts lines needs all columns, as they tell repeats from different
    lines; the de-duplication is then a full shuffle of the roster.  Other reports name
    the ``columns`` they use:

    * Reports on games leave out the players.  The lines of a game collapse to one
      in each map task, so that only games are shuffled and renamed.
    * Reports on distinct dates, first or last dates of players give the same result
      with ``repeats``, which spares the shuffle.

    Filters that a report applies afterwards on raw flags (``game_on``, ``attend``,
    ``eat``) are pushed into the Parquet scan by the optimizer.
    """
    facts = roster.filter(F.col("player").isNotNull()).select(*columns)
    if not repeats:
        facts = facts.distinct()
    for name in [c for c in ("player", "big_cash") if c in columns]:
        facts = facts.withColumn(name, strip_ws(name))
    if aliases is None:
        return facts
    return rename_by_rules(facts, aliases, [c for c in RENAMED_COLUMNS if c in columns])


def league_settings(leagues: DataFrame, *columns: str) -> DataFrame:
    """``league_id`` plus the named settings."""
    return leagues.select("league_id", *columns)


def timeframe_labels(game_date: str = "game_date", season_start: str = "season_start"):
    """Array of the three timeframe labels, NULL where the date is outside a frame.

    Exploded and then filtered on ``IS NOT NULL``: both steps stay in
    generated code, unlike a higher-order ``array_compact``.
    """
    d, s = F.col(game_date), F.col(season_start)
    return F.array(
        F.when(d >= s, F.lit(CURRENT_YEAR)),
        F.when((d >= F.add_months(s, -12)) & (d < s), F.lit(PREVIOUS_YEAR)),
        F.lit(ALL_DATA),
    )


def with_timeframes(facts: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per fact and timeframe it falls in, with a leading ``timeframe``.

    ``Current Year`` starts at the league's ``season_start``, ``Previous Year``
    covers the twelve months before it, ``All Data`` holds everything.  The
    labels come from one broadcast join and an ``explode``; each report then
    groups by ``timeframe`` in the same aggregation, so all three frames cost a
    single scan and shuffle.
    """
    settings = league_settings(leagues, "season_start")
    return (
        facts.join(settings, "league_id", "left")
        .withColumn("timeframe", F.explode(timeframe_labels()))
        .filter(F.col("timeframe").isNotNull())
        .drop("season_start")
        .select("timeframe", *facts.columns)
    )


def with_zone(facts: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``zone``: ``outside`` when the venue is on the league's outside list.

    A NULL venue, or a league without an outside list, gives ``inside``.
    """
    settings = league_settings(leagues, "outside_venues")
    zone = F.when(
        F.coalesce(F.array_contains(F.col("outside_venues"), F.col("venue")), F.lit(False)),
        F.lit("outside"),
    ).otherwise(F.lit("inside"))
    return (
        facts.join(settings, "league_id", "left")
        .withColumn("zone", zone)
        .drop("outside_venues")
    )


def distinct_games(facts: DataFrame, *extra: str) -> DataFrame:
    """One row per distinct game header: ``league_id, game_date, venue, game_on, big_cash``.

    Two forms for one date with different headers stay two rows; neither is
    chosen over the other.  ``extra`` keeps more columns (such as
    ``timeframe``) in the key.
    """
    return facts.select(*extra, "league_id", "game_date", "venue", "game_on", "big_cash").distinct()


def played_dates(facts: DataFrame, *keys: str) -> DataFrame:
    """Distinct played ``game_date`` per ``league_id`` (and ``keys``)."""
    return facts.filter(played()).select(*keys, "league_id", "game_date").distinct()


def all_timeframes(leagues: DataFrame) -> DataFrame:
    """Every league paired with each of the three timeframe labels."""
    frames = F.array(*[F.lit(t) for t in TIMEFRAMES])
    return leagues.select("league_id", F.explode(frames).alias("timeframe"))


def player_dates(f: DataFrame) -> DataFrame:
    """One row per league, date and player: ``played`` and ``went`` as 0/1 flags.

    Reports that need played dates, attended dates and present players derive
    all of them from this one aggregate, so Spark reuses a single scan and
    exchange of the facts: filters on the flags cannot move below the
    aggregate, so every branch has the same plan beneath it.
    """
    return f.groupBy("league_id", "game_date", "player").agg(
        F.max(known(played()).cast("int")).alias("played"),
        F.max(known(attended()).cast("int")).alias("went"),
    )
