"""A six-week mini season built in the tests (names and places are made up).

Each player cell is attend then eat: ``Y`` = Yes, ``N`` = No, ``-`` = blank.
"""

from __future__ import annotations

import datetime as dt

LEAGUE = 1
CUTOFF = dt.date(2018, 9, 13)
PLAYERS = ("Ann", "Bob", "Cy", "Di")
WEEKS = [
    ("2018-08-23", "Ann", "Yes", "Bob", ["YY", "YN", "YY", "--"]),
    ("2018-08-30", "Cy", "Yes", "Bob", ["YN", "YY", "Y-", "NY"]),
    ("2018-09-06", None, "No", None, ["N-", "Y-", "--", "N-"]),
    ("2018-09-13", "Ann", "Yes", "Bob", ["YY", "YY", "NN", "--"]),
    ("2018-09-27", None, "Yes", "Di", ["YY", "--", "YN", "YY"]),
    ("2018-10-04", "Ann", "Yes", "Di", ["YN", "NN", "--", "YY"]),
]
_FLAG = {"Y": "Yes", "N": "No", "-": None}

ROSTER_SCHEMA = (
    "league_id bigint, game_date date, venue string, game_on string, big_cash string, "
    "player string, attend string, eat string, source string, row_no int, loaded_at timestamp_ntz"
)
LEAGUE_SCHEMA = (
    "league_id bigint, league_name string, game_weekday string, season_start date, "
    "hours_per_game int, allowed_venues array<string>, outside_venues array<string>, "
    "created_at timestamp_ntz"
)
ALIAS_SCHEMA = "league_id bigint, rule_no int, from_name string, to_name string, created_at timestamp_ntz"
MEMBER_SCHEMA = (
    "member_id bigint, league_id bigint, display_name string, home_town string, "
    "distance_km double, engine_hp int, trophies int, joined_on date"
)


def roster_rows():
    rows = []
    for date, venue, game_on, winner, cells in WEEKS:
        d = dt.date.fromisoformat(date)
        for i, (player, cell) in enumerate(zip(PLAYERS, cells)):
            rows.append(
                (
                    LEAGUE,
                    d,
                    venue,
                    game_on,
                    winner,
                    player,
                    _FLAG[cell[0]],
                    _FLAG[cell[1]],
                    f"league-1.zip/{date}.xlsx",
                    4 + i,
                    dt.datetime.combine(d, dt.time(21, 0)),
                )
            )
    return rows


def roster(spark):
    return spark.createDataFrame(roster_rows(), ROSTER_SCHEMA)


def leagues(spark, cutoff=CUTOFF, outside=("Cy",)):
    row = (
        LEAGUE,
        "Mini League",
        "Thursday",
        cutoff,
        4,
        list(PLAYERS),
        list(outside) if outside is not None else None,
        dt.datetime(2018, 1, 1),
    )
    return spark.createDataFrame([row], LEAGUE_SCHEMA)


def aliases(spark, rules=()):
    rows = [(LEAGUE, i + 1, a, b, dt.datetime(2018, 1, 1)) for i, (a, b) in enumerate(rules)]
    return spark.createDataFrame(rows, ALIAS_SCHEMA)


def members(spark):
    rows = [
        (10, LEAGUE, "Bob", "Elm", 3.25, 150, 1, dt.date(2017, 1, 1)),
        (11, LEAGUE, " Ann ", "Elm", None, 300, 0, dt.date(2017, 1, 1)),
        (12, LEAGUE, "Cy", None, 12.04, None, 2, dt.date(2017, 1, 1)),
        (13, LEAGUE, "Di", "Oak", 12.05, 300, 2, dt.date(2017, 1, 1)),
    ]
    return spark.createDataFrame(rows, MEMBER_SCHEMA)
