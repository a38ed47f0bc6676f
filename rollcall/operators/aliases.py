"""Name clean-up: rename rules, their resolution and near-duplicate names.

A league keeps an ordered list of rename rules ``from_name -> to_name``.  They
are applied one after another to venue, player and winner, so a later rule sees
the output of an earlier one: ``A->B`` then ``B->C`` turns ``A`` into ``C``,
while ``B->C`` then ``A->B`` leaves ``A`` as ``B``.

Rather than scanning the rule list for every fact row, the rules are first
resolved into a mapping ``(league_id, from_name) -> final name`` (one row per
distinct name that any rule can touch).  That resolution is a chain walk: from
a name, take the lowest-numbered rule that matches it, then the lowest rule
after that one which matches its output, and so on.  Every step moves to a
higher rule number, so chains cannot loop; pointer jumping resolves a chain of
``L`` rules in a logarithmic number of small joins.  The facts then need a single
equi-join per renamed column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.functions import strip_ws
from rollcall.operators.common import materialize

RENAMED_COLUMNS = ("venue", "player", "big_cash")


def distinct_rules(aliases: DataFrame) -> DataFrame:
    """Rules with stored copies removed: one row per (league_id, rule_no)."""
    return aliases.select("league_id", "rule_no", "from_name", "to_name").dropDuplicates(
        ["league_id", "rule_no"]
    )


def _next_rules(rules: DataFrame) -> DataFrame:
    """For each rule, the lowest later rule of its league that matches its output.

    Returns ``league_id, rule_no, ptr``: ``ptr`` is that next rule, or the rule
    itself when none follows (the end of a chain points to itself).
    """
    starts = rules.select("league_id", F.col("from_name").alias("name"), F.col("rule_no").alias("start"), F.lit(None).cast("int").alias("end"))
    ends = rules.select("league_id", F.col("to_name").alias("name"), F.lit(None).cast("int").alias("start"), F.col("rule_no").alias("end"))
    # Rules from and to one name stand in one ordered list, so that no pairs of them are formed.
    later = (
        Window.partitionBy("league_id", "name")
        .orderBy(F.coalesce("start", "end"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    nexts = starts.union(ends).withColumn("nxt", F.min("start").over(later)).filter("end is not null")
    return nexts.select("league_id", F.col("end").alias("rule_no"), F.coalesce("nxt", "end").alias("ptr"))


def _jump(current: DataFrame) -> DataFrame:
    """Replace every pointer by the pointer it points to (one pointer-jumping step)."""
    hop = current.select("league_id", F.col("rule_no").alias("ptr"), F.col("ptr").alias("__far"))
    return current.join(hop, ["league_id", "ptr"]).select(
        "league_id", "rule_no", F.col("__far").alias("ptr")
    )


def _chain_ends(pointers: DataFrame) -> DataFrame:
    """Pointer jumping until every pointer reaches the end of its chain.

    Each round takes two jumping steps, so after ``k`` rounds a pointer has
    skipped ``4**k`` rules and a chain of ``L`` rules resolves in about
    ``log4(L)`` rounds.  A round's result is kept (memory and disk) so the
    next round reads it directly; the loop stops when a round moves no
    pointer.
    """
    current = pointers.persist(StorageLevel.MEMORY_AND_DISK)
    while True:
        start = current.select("league_id", "rule_no", F.col("ptr").alias("__from"))
        jumped = (
            _jump(_jump(current))
            .join(start, ["league_id", "rule_no"])
            .withColumn("__moved", F.col("ptr") != F.col("__from"))
            .drop("__from")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        moved = jumped.filter("__moved").limit(1).count()
        current.unpersist()
        current = jumped
        if moved == 0:
            return current


def alias_mapping(aliases: DataFrame) -> DataFrame:
    """Resolve ordered rename rules into ``league_id, from_name, to_name``.

    ``to_name`` is the value a name ends up with after all rules of its league
    ran in ascending ``rule_no``.  Names that no rule matches are absent (they
    stay as they are).  Each name starts at the lowest rule matching it; each
    rule points to the next rule that matches its output; pointer jumping
    finds every chain's last rule, whose ``to_name`` is the result.
    """
    rules = distinct_rules(aliases).filter(F.col("from_name").isNotNull())
    starts = rules.groupBy("league_id", "from_name").agg(F.min("rule_no").alias("rule_no"))
    ends = _chain_ends(_next_rules(rules))
    last = rules.select("league_id", F.col("rule_no").alias("ptr"), "to_name")
    mapping = materialize(
        starts.join(ends, ["league_id", "rule_no"])
        .join(last, ["league_id", "ptr"])
        .select("league_id", "from_name", "to_name"),
        "alias_mapping",
    )
    ends.unpersist()
    return mapping


def rename_columns(
    df: DataFrame,
    mapping: DataFrame,
    columns: Sequence[str] = RENAMED_COLUMNS,
) -> DataFrame:
    """Replace each listed column's value by its mapped name within its league.

    One left equi-join per column on ``(league_id, value)``.  All joins use the
    same stored mapping, which Spark broadcasts once if its size allows.
    """
    m = mapping.select("league_id", "from_name", "to_name")
    out = df
    for i, c in enumerate(columns):
        side = m.alias(f"__m{i}")
        out = (
            out.alias("__d")
            .join(
                side,
                (F.col("__d.league_id") == F.col(f"__m{i}.league_id"))
                & (F.col(f"__d.{c}") == F.col(f"__m{i}.from_name")),
                "left",
            )
            .select(
                *[
                    F.coalesce(F.col(f"__m{i}.to_name"), F.col(f"__d.{c}")).alias(c)
                    if col == c
                    else F.col(f"__d.{col}")
                    for col in out.columns
                ]
            )
        )
    return out


def rename_by_rules(
    df: DataFrame, aliases: DataFrame, columns: Sequence[str] = RENAMED_COLUMNS
) -> DataFrame:
    """Rename ``columns`` of ``df`` by the ordered rules of each row's league."""
    return rename_columns(df, alias_mapping(aliases), columns)


def apply_aliases(roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim player and winner, then rename venue, player and winner by the rules.

    Every input line is kept (repeats included); other columns pass through.
    Venue is not trimmed: it must match the allow-list as typed.
    """
    trimmed = roster.withColumn("player", strip_ws("player")).withColumn(
        "big_cash", strip_ws("big_cash")
    )
    return rename_by_rules(trimmed, aliases)


def _follow(edges: DataFrame) -> DataFrame:
    """Follow ``name -> next`` within each league until a name without an edge.

    Returns ``league_id, name, next, steps, done``.  Each round doubles the steps taken.  Names
    that are not done lead to a loop: once a round finishes none, no longer chain is left.
    """
    names = edges.select("league_id", F.col("name").alias("next"), F.lit(True).alias("goes_on")).distinct()
    walks = edges.withColumn("steps", F.lit(1).cast("bigint")).join(names, ["league_id", "next"], "left")
    walks = materialize(walks.select("league_id", "name", "next", "steps", F.col("goes_on").isNull().alias("done")), "name_walks")
    left = walks.filter("not done").count()
    while left:
        hop = walks.select(
            "league_id", F.col("name").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"), F.col("done").alias("far_done")
        )
        moved = walks.filter("not done").join(hop, ["league_id", "next"])
        moved = moved.select("league_id", "name", F.col("far").alias("next"), (F.col("steps") + F.col("more")).alias("steps"), F.col("far_done").alias("done"))
        walks = materialize(walks.filter("done").unionByName(moved), "name_walks")
        before, left = left, walks.filter("not done").count()
        if left == before:
            break
    return walks


def _loops(edges: DataFrame) -> DataFrame:
    """``league_id, name, length`` of the names on loops, from edges that all lead to one."""
    ahead = edges
    held, before = edges.count(), None
    while held != before:
        hop = ahead.select("league_id", F.col("name").alias("next"), F.col("next").alias("far"))
        ahead = materialize(ahead.join(hop, ["league_id", "next"]).select("league_id", "name", F.col("far").alias("next")), "name_loops")
        before, held = held, ahead.select("league_id", "next").distinct().count()
    on_loop = ahead.select("league_id", F.col("next").alias("name")).distinct()
    ring = materialize(edges.join(on_loop, ["league_id", "name"], "left_semi").withColumn("least", F.col("name")), "name_loops")
    # After k rounds a name knows the least of the 2**k names from it on.
    for _ in range(max(held, 1).bit_length()):
        hop = ring.select("league_id", F.col("name").alias("next"), F.col("next").alias("far"), F.col("least").alias("other"))
        ring = ring.join(hop, ["league_id", "next"]).select("league_id", "name", F.col("far").alias("next"), F.least("least", "other").alias("least"))
        ring = materialize(ring, "name_loops")
    lengths = ring.groupBy("league_id", "least").agg(F.count("*").alias("length"))
    return ring.join(lengths, ["league_id", "least"]).select("league_id", "name", "length")


def alias_closure(aliases: DataFrame) -> DataFrame:
    """Resolve the rules as a name graph: ``league_id, from_name, canonical, steps, cyclic``.

    Each name follows the rule with the highest ``rule_no`` among those that
    match it, until it reaches a name without a rule (``cyclic`` false) or a
    name it has already visited (``cyclic`` true, ``canonical`` is the first
    name met twice).  Steps double from round to round, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    rules = distinct_rules(aliases).filter(F.col("from_name").isNotNull())
    edges = materialize(
        rules.groupBy("league_id", F.col("from_name").alias("name")).agg(F.max_by("to_name", "rule_no").alias("next")),
        "name_edges",
    )
    walks = _follow(edges)
    ended = walks.filter("done").select("league_id", "name", "next", "steps", F.lit(False).alias("cyclic"))
    if not walks.filter("not done").isEmpty():
        looping = materialize(edges.join(walks.filter("not done"), ["league_id", "name"], "left_semi"), "name_edges")
        loops = materialize(_loops(looping), "name_loops")
        around = loops.select("league_id", "name", F.col("name").alias("next"), F.col("length").alias("steps"), F.lit(True).alias("cyclic"))
        tails = _follow(looping.join(loops, ["league_id", "name"], "left_anti"))
        length = loops.select("league_id", F.col("name").alias("next"), "length")
        tails = tails.join(length, ["league_id", "next"]).select(
            "league_id", "name", "next", (F.col("steps") + F.col("length")).alias("steps"), F.lit(True).alias("cyclic")
        )
        ended = ended.unionByName(around).unionByName(tails)
    return ended.select(
        "league_id", F.col("name").alias("from_name"), F.col("next").alias("canonical"), F.col("steps").cast("int").alias("steps"), "cyclic"
    )


def name_variants(roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Player texts of a league that collide once case and white space are ignored.

    The form of a text is the text stripped, inner white space runs collapsed
    to one space, and case-folded.  A text is reported when another distinct
    text of the league shares its form and no rename rule of the league starts
    from it: ``league_id, form, player, lines``.
    """
    texts = (
        roster.filter(F.col("player").isNotNull())
        .groupBy("league_id", "player")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn(
            "form",
            F.translate(F.lower(F.upper(F.regexp_replace(strip_ws(F.col("player")), r"[ \t\n\r]+", " "))), "ς", "σ"),
        )
    )
    crowded = (
        texts.groupBy("league_id", "form")
        .agg(F.count(F.lit(1)).alias("texts"))
        .filter(F.col("texts") > 1)
        .select("league_id", "form")
    )
    covered = distinct_rules(aliases).select(
        "league_id", F.col("from_name").alias("player")
    ).distinct()
    return (
        texts.join(crowded, ["league_id", "form"], "left_semi")
        .join(covered, ["league_id", "player"], "left_anti")
        .select("league_id", "form", "player", F.col("lines").cast("long").alias("lines"))
    )
