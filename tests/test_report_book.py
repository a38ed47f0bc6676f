"""The season's report book on the mini season, whose leaders are worked out by hand."""

from __future__ import annotations

from rollcall.operators.report_book import CHAPTERS, read_book, report_book, write_book
from rollcall.plans.runs import report_set
from tests import season


def test_lines_come_back_in_reading_order(spark, tmp_path):
    reports = report_set(season.roster(spark), season.leagues(spark), season.aliases(spark), season.members(spark))
    write_book(report_book(reports), f"{tmp_path}/book")
    lines = read_book(spark, f"{tmp_path}/book").collect()
    assert list(dict.fromkeys(r.report for r in lines)) == [c.report for c in CHAPTERS if any(r.report == c.report for r in lines)]
    before = None
    for row in lines:
        block = (row.league_id, row.report, row.timeframe)
        assert row.line == (before[1] + 1 if before and before[0] == block else 1)
        before = (block, row.line)
    horses = [(r.line, r.name, r.value) for r in lines if r.report == "horsepower_leaderboard"]
    assert horses == [(1, "Ann", 300.0), (2, "Di", 300.0), (3, "Bob", 150.0)]
    near = [(r.name, r.value) for r in lines if r.report == "distance_leaderboard"]
    assert near == [("Bob", 3.25), ("Cy", 12.04), ("Di", 12.05)]
    for chapter in CHAPTERS:
        assert sum(r.report == chapter.report for r in lines) == reports[chapter.report].count()
