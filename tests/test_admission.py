"""Every reason to turn a new workbook away, and a second run over the same archives.  All forms are made up."""

from __future__ import annotations

import datetime as dt

from rollcall.operators.admission import admit_forms
from tests import workbooks as wb

LEAGUES = "league_id bigint, game_weekday string, allowed_venues array<string>"
FILES = "path string, modified_at timestamp_ntz, length bigint, content binary"
DAY, ODD_DAY = "09/13/2018", "09/14/2018"
ANN = ("Ann", "Yes", "No")

FORMS = {
    "sound": (("Hall", DAY, "Yes", " Ann ", [ANN, ("Bob", None, None)]), []),
    "off week, blank venue": ((None, DAY, "No", None, []), []),
    "replies": (("Hall", DAY, "Yes", "Ann", [("Ann", "yes", "No"), ("Bob", "Yes", "maybe")]), ["attend", "eat"]),
    "undated": (("Hall", None, "Yes", "Ann", [ANN]), ["date"]),
    "header": (("Barn", ODD_DAY, "maybe", None, [ANN]), ["game_on", "venue", "weekday"]),
    "no winner": (("Hall", DAY, "Yes", " \t", [ANN]), ["winner"]),
    "players": (("Hall", DAY, "Yes", "Ann", [ANN, ("Ann ", "No", "No"), (" ", "Yes", "No")]), ["player", "unique"]),
}


def test_each_fault_is_named_and_nothing_is_stored_twice(spark, tmp_path):
    members = {f"{name}.xlsx": wb.form(*form) for name, (form, _) in FORMS.items()} | {"broken.xlsx": b"PK", "~$lock.xlsx": b"", "notes.txt": b"x"}
    contents = {
        "incoming/league-1/a.zip": wb.archive(members),
        "incoming/league-9/b.zip": wb.archive({"guest.xlsx": wb.form("Barn", ODD_DAY, "Yes", None, [ANN])}),
        "incoming/league-1/c.zip": b"not a zip",
    }
    files = spark.createDataFrame([(p, dt.datetime(2023, 1, 5), len(c), bytearray(c)) for p, c in contents.items()], FILES)
    leagues = spark.createDataFrame([(1, "Thursday", ["Hall"])], LEAGUES)
    expected = {f"{name}.xlsx": reasons for name, (_, reasons) in FORMS.items()} | {"broken.xlsx": ["unreadable"], "guest.xlsx": ["league", "winner"]}
    for _ in range(2):
        got = admit_forms(spark, files, leagues, str(tmp_path)).collect()
        assert {r.member: r.reasons for r in got} == expected and len(got) == len(expected)
        assert all(r.accepted == (not r.reasons) for r in got)
        facts = spark.read.parquet(f"{tmp_path}/facts").collect()
        assert sorted((r.league_id, r.player, r.big_cash) for r in facts) == [(1, "Ann", "Ann"), (1, "Bob", "Ann")]
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 7
        assert [r.path for r in spark.read.parquet(f"{tmp_path}/closed_archives").collect()] == ["incoming/league-1/c.zip"]
