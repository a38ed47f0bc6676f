"""Admission of newly arrived workbooks: sound ones become facts, the others wait with their faults.

Each workbook is judged on its own, so one broken form holds up no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import is_blank, known, strip_ws, weekday_name
from rollcall.operators.common import materialize
from rollcall.sources import archives

REPLIES = ("Yes", "No")


def judge_forms(forms: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``league_id``, ``reasons`` and ``accepted`` to parsed forms.

    Reasons, in alphabetical order: ``attend`` and ``eat`` (a reply other than Yes, No or blank), ``date``
    (none that can be read), ``game_on`` (neither Yes nor No), ``league`` (unknown; venue and
    weekday are not judged then), ``player`` (a line without a name), ``unique`` (a name listed
    twice), ``unreadable`` (nothing else is judged then), ``venue`` (not allowed), ``weekday`` (not
    the league's) and ``winner`` (none for a played game).
    """
    settings = leagues.select("league_id", "game_weekday", "allowed_venues", F.lit(True).alias("is_league"))
    placed = forms.withColumn("league_id", archives.league_from_path("path")).join(settings, "league_id", "left")
    named = F.filter(F.transform("roster", lambda line: strip_ws(line.player)), lambda name: name != "")
    odd_reply = lambda reply: F.exists("roster", lambda line: ~line[reply].isin(*REPLIES))
    faults = {
        "attend": odd_reply("attend"),
        "date": F.col("game_date").isNull(),
        "eat": odd_reply("eat"),
        "game_on": F.col("game_on").isNull() | ~F.col("game_on").isin(*REPLIES),
        "league": F.col("is_league").isNull(),
        "player": F.size(named) < F.size("roster"),
        "unique": F.size(F.array_distinct(named)) < F.size(named),
        "venue": F.col("is_league") & ~F.array_contains("allowed_venues", F.col("venue")),
        "weekday": F.col("is_league") & (weekday_name("game_date") != F.col("game_weekday")),
        "winner": (F.col("game_on") == "Yes") & is_blank("big_cash"),
    }
    found = F.array_compact(F.array(*[F.when(known(fault), F.lit(name)) for name, fault in faults.items()]))
    reasons = F.when(F.col("is_readable"), found).otherwise(F.array(F.lit("unreadable")))
    judged = placed.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    return judged.select("league_id", "accepted", "reasons", *forms.columns)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows to a stored table whose ``keys`` it does not hold yet.

    Appending again after a success or a failure therefore stores nothing twice.
    """
    spark = rows.sparkSession
    # An empty append makes the table if there is none.
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).select(*keys).distinct()
    fresh = rows.join(stored, keys, "left_anti")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(path)


def admit_forms(spark: SparkSession, files: DataFrame, leagues: DataFrame, store: str) -> DataFrame:
    """Judge all workbooks of ``files`` and store them below ``store``; return ``path, member, league_id, accepted, reasons``.

    ``facts`` gets the roster lines of accepted workbooks, ``quarantine`` the rejected ones with
    their reasons, and ``closed_archives`` the archives that cannot be opened.  A
    workbook is known by its archive and name: what is stored already is left alone.
    """
    # A name can stand in an archive twice; the copies are told apart by nothing, so the first one counts.
    forms = archives.read_forms(files).dropDuplicates(["path", "member"])
    judged = materialize(judge_forms(forms, leagues), "judged_forms")
    append_new(archives.flatten_forms(judged.where("accepted")), f"{store}/facts", ["path", "member"])
    append_new(judged.where("not accepted").drop("accepted"), f"{store}/quarantine", ["path", "member"])
    closed = archives.list_members(files).where("error is not null").select("path", "error")
    append_new(closed, f"{store}/closed_archives", ["path"])
    return judged.select("path", "member", "league_id", "accepted", "reasons")
