"""The whole weekly run and the report export.

``report_set`` builds every named report from the stored tables;
``export_reports`` writes them, one dataset per report; ``weekly_run`` first
merges newly arrived archives into the facts and validates the merged table.  It
always writes its reports, but publishes them only when no finding blocks them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import attributes as at
from rollcall.operators import facts as fx
from rollcall.operators import insights as ins
from rollcall.operators import loading
from rollcall.operators import player_figures as pf
from rollcall.operators import reports as rp
from rollcall.operators import streaks as st
from rollcall.operators import validation as v
from rollcall.operators.common import materialize, scratch_path
from rollcall.operators.report_book import read_book, report_book, write_book
from rollcall.sources import archives, sink, tables

# The order of each written report.  Others bring a position of their own, and the raw export has none.
REPORT_ORDER = {
    "host_counts": ("-host_count", "venue"),
    "win_counts": ("-cash_count", "player"),
    "win_counts_outside": ("-cash_count", "player"),
    "win_counts_inside": ("-cash_count", "player"),
    "win_rate": ("-percentage_big_cash", "-attend_count", "player"),
    "last_win": ("-last_big_cash", "player"),
    "hours_played": ("-hours", "player"),
    "non_response_counts": ("-not_respond_count", "player"),
    "avg_players_by_venue": ("-avg_player_count", "venue"),
    "game_on_ratio": ("-pct_on", "league_id"),
    "zone_ratio": ("-pct_outside", "league_id"),
    "last_played": ("last_played_date", "player"),
    "eat_counts": ("-eat_count", "player"),
    "venue_exposure": ("-exposure", "player"),
    "co_attendance": ("-exposure", "player"),
    "co_attendance_alt": ("-exposure", "player"),
    "win_streaks": ("-wins", "start_date", "player"),
    "attribute_summary": ("-people_count", "home_town"),
    "player_season_summary": ("-attended", "player"),
}


def report_set(
    roster: DataFrame, leagues: DataFrame, aliases: DataFrame, members: DataFrame
) -> dict[str, DataFrame]:
    """Every report of a run, computed from one roster table and the settings.

    The cleaned facts are computed once and checkpointed; every report reads
    that copy instead of repeating the de-duplication and renaming.  Reports on
    games read the distinct games instead, and reports on players the figures of each
    player and timeframe; both are far fewer than the roster lines.
    """
    f = materialize(fx.clean_facts(roster, aliases))
    t = fx.with_timeframes(f, leagues)
    games = materialize(fx.distinct_games(f), "games")
    g = fx.with_timeframes(games, leagues)
    venues = leagues.select("league_id", F.try_element_at("allowed_venues", F.lit(1)).alias("venue"))
    dates = materialize(pf.attended_dates(f, rp.first_members(members, 1), rp.first_members(members, 2)), "dates")
    players = materialize(pf.player_figures(f, leagues, dates, venues), "players")
    attendance = pf.counted(players, "attended", "attendance_count")
    wins = rp.win_counts(g)
    last = players.filter("attended > 0").select(*rp.FRAME, "player", F.col("last_attended").alias("last_played_date"))
    return {
        "raw_export": rp.raw_export(t),
        "attendance_counts": rp.in_attendance_order(attendance),
        "host_counts": rp.host_counts(g),
        "win_counts": wins,
        "win_counts_outside": rp.win_counts(g, leagues, zone="outside"),
        "win_counts_inside": rp.win_counts(g, leagues, zone="inside"),
        "win_rate": rp.rate_of(attendance, wins),
        "last_win": rp.last_win(games),
        "hours_played": rp.hours_of(attendance, leagues),
        "non_response_counts": pf.counted(players, "no_reply", "not_respond_count", where="unanswered"),
        "avg_players_by_venue": rp.average_heads(g, pf.heads_by_date(dates, leagues)),
        "game_on_ratio": rp.game_on_ratio(g, leagues),
        "zone_ratio": rp.zone_ratio(g, leagues),
        "last_played": rp.since_latest(last, rp.latest_games(g)),
        "eat_counts": pf.counted(players, "meals", "eat_count"),
        "venue_exposure": pf.counted(players, "at_venue", "exposure", times=2),
        "co_attendance": pf.counted(players, "with_first", "exposure", times=3),
        "co_attendance_alt": pf.counted(players, "with_second", "exposure", times=5),
        "win_streaks": st.win_streaks(games),
        "horsepower_leaderboard": at.attribute_leaderboard(
            members, "engine_hp", descending=True, extra=["home_town"]
        ),
        "distance_leaderboard": at.attribute_leaderboard(
            members, "distance_km", descending=False, label=at.decimal_label("distance_km", "km")
        ),
        "trophy_leaderboard": at.attribute_leaderboard(
            members, "trophies", descending=True, label=at.unit_label("trophies", "trophy", "trophies")
        ),
        "attribute_summary": at.attribute_summary(members, "home_town"),
        "player_season_summary": ins.season_summary_of(players, wins, leagues),
    }


def export_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every report of the stored tables to ``out_dir``; return what was written.

    The tables are taken as they are: findings are the business of ``weekly_run``, which
    checks new forms before it publishes.  An export shows what is stored, faults included.
    """
    reports = report_set(
        tables.roster_lines(spark, data_dir),
        tables.leagues(spark, data_dir),
        tables.aliases(spark, data_dir),
        tables.members(spark, data_dir),
    )
    sink.write_reports(reports, out_dir, orders=REPORT_ORDER)
    return sink.written_summary(spark, out_dir, reports)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reports to a fresh folder under the checkpoint folder."""
    return export_reports(spark, data_dir, scratch_path(spark, "report_export"))


def season_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season's book of all reports, written below the checkpoint folder and read back in order."""
    reports = report_set(
        tables.roster_lines(spark, data_dir),
        tables.leagues(spark, data_dir),
        tables.aliases(spark, data_dir),
        tables.members(spark, data_dir),
    )
    path = scratch_path(spark, "report_book")
    write_book(report_book(reports), path)
    return read_book(spark, path)


def weekly_run(spark: SparkSession, data_dir: str, out_dir: str, block: bool = True) -> DataFrame:
    """Archives in, reports out: merge, validate, report, and publish unless blocked.

    Each run writes to a folder of its own below ``out_dir``: ``facts`` (the merged table,
    which later stages read back), ``errors`` (archives and workbooks that give no
    facts), ``findings`` and ``reports``.  The run is then entered in
    ``out_dir/published``, unless ``block`` is set and there is any error or finding;
    ``published_reports`` follows the latest entry.  Returns ``report, timeframe,
    rows, published``; errors and findings are counted with the reports.
    """
    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    files = tables.form_files(spark, data_dir)
    forms = archives.read_forms(files)
    new_lines = archives.flatten_forms(forms).join(files.select("path", "modified_at"), "path")
    roster = stored(loading.merge_new_forms(tables.roster_lines(spark, data_dir), new_lines), "facts")
    errors = stored(archives.read_errors(files, forms), "errors")
    leagues = tables.leagues(spark, data_dir)
    aliases = tables.aliases(spark, data_dir)
    findings = stored(v.validate(roster, leagues, aliases), "findings")
    reports = report_set(roster, leagues, aliases, tables.members(spark, data_dir))
    sink.write_reports(reports, f"{run}/reports", orders=REPORT_ORDER)

    published = not block or (errors.isEmpty() and findings.isEmpty())
    if published:
        entry = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
        entry.write.mode("append").parquet(f"{out_dir.rstrip('/')}/published")
    rows = F.count(F.lit(1)).cast("long").alias("rows")
    summary = (
        findings.groupBy(F.lit("findings").alias("report"), F.col("rule").alias("timeframe")).agg(rows)
        .unionByName(errors.groupBy(F.lit("errors").alias("report"), F.lit(None).cast("string").alias("timeframe")).agg(rows))
        .unionByName(sink.written_summary(spark, f"{run}/reports", reports))
    )
    return summary.withColumn("published", F.lit(published))


def published_reports(spark: SparkSession, out_dir: str) -> str:
    """The folder with the reports of the latest published run below ``out_dir``."""
    runs = spark.read.parquet(f"{out_dir.rstrip('/')}/published")
    return f"{runs.agg(F.max_by('run', 'published_at')).first()[0]}/reports"


def weekly_stats_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run into a fresh folder under the checkpoint folder."""
    return weekly_run(spark, data_dir, scratch_path(spark, "weekly_stats_run"))
