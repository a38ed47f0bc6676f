"""Rename rules: ordered application, graph closure and near-duplicate names."""

from __future__ import annotations

from rollcall.operators.aliases import alias_closure, alias_mapping, apply_aliases, name_variants
from tests import season

LINE = "league_id bigint, game_date date, venue string, game_on string, player string, attend string, eat string, big_cash string"


def mapping(spark, rules):
    return {r["from_name"]: r["to_name"] for r in alias_mapping(season.aliases(spark, rules)).collect()}


def test_later_rules_see_earlier_output(spark):
    assert mapping(spark, [("A", "B"), ("B", "C")]) == {"A": "C", "B": "C"}


def test_earlier_rules_do_not_see_later_output(spark):
    assert mapping(spark, [("B", "C"), ("A", "B")]) == {"B": "C", "A": "B"}


def test_a_name_can_come_back_and_move_on(spark):
    # A->B, B->A, A->C applied in order turn A into C and B into C.
    assert mapping(spark, [("A", "B"), ("B", "A"), ("A", "C")]) == {"A": "C", "B": "C"}


def test_rules_stored_twice_apply_once(spark):
    rules = season.aliases(spark, [("A", "B"), ("B", "C")])
    doubled = rules.unionByName(rules)
    got = {r["from_name"]: r["to_name"] for r in alias_mapping(doubled).collect()}
    assert got == {"A": "C", "B": "C"}


def test_apply_trims_and_renames_every_column(spark):
    rows = [(1, None, "A", "Yes", " A\t", "Yes", None, "B\n"), (1, None, "x", "No", None, None, None, None)]
    df = spark.createDataFrame(rows, LINE)
    got = [tuple(r) for r in apply_aliases(df, season.aliases(spark, [("A", "B"), ("B", "C")])).orderBy("venue").collect()]
    assert got == [(1, None, "C", "Yes", "C", "Yes", None, "C"), (1, None, "x", "No", None, None, None, None)]


def test_closure_follows_the_highest_rule_and_detects_loops(spark):
    rules = [("A", "B"), ("A", "X"), ("X", "Y"), ("P", "Q"), ("Q", "P")]
    got = {
        r["from_name"]: (r["canonical"], r["steps"], r["cyclic"])
        for r in alias_closure(season.aliases(spark, rules)).collect()
    }
    assert got == {
        "A": ("Y", 2, False),
        "X": ("Y", 1, False),
        "P": ("P", 2, True),
        "Q": ("Q", 2, True),
    }


def test_name_variants_skip_names_with_a_rule(spark):
    rows = [(1, None, None, "Yes", p, "Yes", None, None) for p in ["Ann Lee", "ann  lee", " Ann Lee", "Bob", "Ann Lee"]]
    df = spark.createDataFrame(rows, LINE)
    got = {
        r["player"]: (r["form"], r["lines"])
        for r in name_variants(df, season.aliases(spark, [("ann  lee", "Ann Lee")])).collect()
    }
    assert got == {"Ann Lee": ("ann lee", 2), " Ann Lee": ("ann lee", 1)}


ALIAS_SCHEMA = "league_id bigint, rule_no int, from_name string, to_name string"


def test_changed_rules_are_seen_within_a_session(spark, tmp_path):
    path, answers = str(tmp_path / "aliases.parquet"), []
    people = spark.createDataFrame([(1, "Jon", "Jon", "Hall")], "league_id bigint, player string, big_cash string, venue string")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for name in ("Jonathan", "Johnny"):
        spark.createDataFrame([(1, 1, "Jon", name)], ALIAS_SCHEMA).write.mode("overwrite").parquet(path)
        answers.append(apply_aliases(people, spark.read.parquet(path)).first().player)
    assert answers == ["Jonathan", "Johnny"]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_closure_follows_long_chains_into_loops(spark):
    chain = [(1, k, f"n{k}", f"n{k + 1}") for k in range(300)]
    # A loop of three names that a tail of two leads into, and a name that maps to itself.
    loop = [(2, 1, "t1", "t2"), (2, 2, "t2", "a"), (2, 3, "a", "b"), (2, 4, "b", "c"), (2, 5, "c", "a"), (2, 6, "s", "s")]
    found = {(r.league_id, r.from_name): (r.canonical, r.steps, r.cyclic) for r in alias_closure(spark.createDataFrame(chain + loop, ALIAS_SCHEMA)).collect()}
    assert len(found) == 306
    assert all(found[1, f"n{k}"] == ("n300", 300 - k, False) for k in range(300))
    assert {name: found[2, name] for name in ("t1", "t2", "a", "b", "c", "s")} == {
        "t1": ("a", 5, True), "t2": ("a", 4, True), "a": ("a", 3, True), "b": ("b", 3, True), "c": ("c", 3, True), "s": ("s", 1, True)
    }
