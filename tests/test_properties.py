"""Property checks against brute-force versions on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.operators import facts as fx
from rollcall.operators import reports as rp
from rollcall.operators.aliases import alias_mapping
from rollcall.sources import tables

NAMES = st.sampled_from(["A", "B", "C", "D", "E"])


def fold(rules, name):
    """Apply rules one after another, the way a clerk would by hand."""
    for src, dst in rules:
        if name == src:
            name = dst
    return name


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(NAMES, NAMES), min_size=1, max_size=8))
def test_mapping_equals_rule_by_rule_application(spark, rules):
    schema = "league_id bigint, rule_no int, from_name string, to_name string, created_at timestamp_ntz"
    rows = [(1, i + 1, a, b, dt.datetime(2020, 1, 1)) for i, (a, b) in enumerate(rules)]
    got = {r["from_name"]: r["to_name"] for r in alias_mapping(spark.createDataFrame(rows, schema)).collect()}
    want = {src: fold(rules, src) for src, _ in rules}
    assert got == want


def test_all_leagues_at_once_equal_each_league_alone(spark, sf0001):
    roster = tables.roster_lines(spark, sf0001)
    aliases = tables.aliases(spark, sf0001)
    leagues = tables.leagues(spark, sf0001)
    everything = rp.win_rate(fx.with_timeframes(fx.clean_facts(roster, aliases), leagues))
    # Three leagues, the largest among them, are enough to compare with.
    ids = [r["league_id"] for r in roster.groupBy("league_id").count().orderBy(F.desc("count")).take(3)]
    everything = everything.filter(F.col("league_id").isin(ids))
    parts = None
    for league in ids:
        one = roster.filter(F.col("league_id") == league)
        part = rp.win_rate(fx.with_timeframes(fx.clean_facts(one, aliases), leagues))
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, parts.collect()))
