"""Plan shape checks: filters reach the Parquet reader and only needed columns are read."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rollcall.operators import facts as fx
from rollcall.operators import reports as rp
from rollcall.plans import reports
from rollcall.sources import tables


def physical_plan(df) -> str:
    """The text ``explain()`` prints for the physical plan, with filters and columns in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flag_filters_are_pushed_to_the_scan(spark, sf0001):
    f = fx.clean_facts(tables.roster_lines(spark, sf0001), tables.aliases(spark, sf0001))
    t = fx.with_timeframes(f, tables.leagues(spark, sf0001))
    plan = physical_plan(rp.attendance_counts(t))
    assert "EqualTo(game_on,Yes)" in plan and "EqualTo(attend,Yes)" in plan


def test_scan_reads_only_fact_columns(spark, sf0001):
    f = fx.clean_facts(tables.roster_lines(spark, sf0001), tables.aliases(spark, sf0001))
    plan = physical_plan(rp.host_counts(fx.with_timeframes(f, tables.leagues(spark, sf0001))))
    roster_scan = [line for line in plan.splitlines() if "roster_lines" in line]
    assert roster_scan and all("loaded_at" not in line and "source" not in line for line in roster_scan)


def test_league_settings_are_broadcast(spark, sf0001):
    f = fx.clean_facts(tables.roster_lines(spark, sf0001), tables.aliases(spark, sf0001))
    plan = physical_plan(rp.attendance_counts(fx.with_timeframes(f, tables.leagues(spark, sf0001))))
    assert "BroadcastHashJoin" in plan


def columns_read(plan: str) -> list[set[str]]:
    """Columns of each scan of the roster."""
    scans = [line for line in plan.splitlines() if "FileScan" in line and "roster_lines" in line]
    return [set(re.findall(r"(\w+):", line.split("ReadSchema: struct<")[1])) for line in scans]


GAME = {"league_id", "game_date", "game_on", "player"}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.host_counts, GAME | {"venue"}),
        (reports.win_counts, GAME | {"big_cash"}),
        (reports.win_counts_outside, GAME | {"venue", "big_cash"}),
        (reports.win_counts_inside, GAME | {"venue", "big_cash"}),
        (reports.game_on_ratio, GAME),
        (reports.zone_ratio, GAME | {"venue"}),
        (reports.last_win, GAME | {"big_cash"}),
        (reports.distinct_games, GAME | {"venue", "big_cash"}),
        (reports.win_streaks, GAME | {"big_cash"}),
        (reports.non_response_counts, GAME | {"attend"}),
        (reports.last_played, GAME | {"attend"}),
        (reports.attendance_streaks, GAME | {"attend"}),
    ],
)
def test_reports_read_only_the_columns_they_use(spark, sf0001, job, columns):
    scans = columns_read(physical_plan(job(spark, sf0001)))
    assert scans and all(read <= columns for read in scans)
