"""Quality rules as a short-circuit cascade over text measures.

A document is dropped by the first rule that rejects it, so the order matters for
speed and not for the result.  A small sample shows how much text each rule passes over and
how many documents it rejects; the rules that reject most for their cost come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import WORD_BREAKS, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3
# Documents that the order of the rules is estimated on; every document meets every rule it needs.
SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class Rule:
    """A condition that rejects a document, and the number of characters or words it passes over."""

    name: str
    rejects: Column
    work: Column


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for each row; null texts count as empty."""
    text, bigint = F.col("text"), "bigint"
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, WORD_BREAKS, "") != "").alias("lines"),
    )
    last = F.size("words") - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    hashed = parts.withColumn("windows", F.when(last > 0, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window have their windows sorted; equal ones then stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    placed = hashed.withColumn("placed", F.when(repeats, placed))
    beside = lambda x, k: F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))
    twice = F.filter("placed", lambda x, k: beside(x, k - 1) | beside(x, k + 1))
    covered = F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + k for k in range(WINDOW)])))
    return placed.select(
        "doc_id",
        "text",
        F.size("words").cast(bigint).alias("n_words"),
        F.length(F.translate("text", WORD_BREAKS, "")).cast(bigint).alias("word_chars"),
        _count(text, SYMBOLS).cast(bigint).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast(bigint).alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast(bigint).alias("n_repeat_words"),
    )


def default_rules() -> list[Rule]:
    """Rules on the measures and, for the dearer ones, on the text itself."""
    n_words, chars = F.col("n_words"), F.col("word_chars")
    upper = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    sentence_ends = F.length(F.regexp_replace("text", r"[^.!?:;。！？]+", ""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > 3 * n_words, F.lit(1)),
        Rule("word_length", (chars < 2 * n_words) | (chars > 20 * n_words), F.lit(1)),
        Rule("repeated_lines", 3 * F.col("n_dup_lines") > F.size(F.split("text", "\n")), F.length("text")),
        Rule("capitals", 2 * upper > chars, 10 * F.length("text")),
        Rule("no_sentences", 200 * sentence_ends < n_words, 10 * F.length("text")),
    ]


def in_order(measured: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejected documents per unit of work, estimated on a few rows; ties keep their order."""
    sample = measured.limit(SAMPLE_ROWS)
    figures = [F.struct(F.avg(r.rejects.cast("int")).alias("rejected"), F.avg(r.work).alias("work")).alias(r.name) for r in rules]
    found = sample.agg(*figures).first()
    return sorted(rules, key=lambda r: -(found[r.name]["rejected"] or 0) / max(found[r.name]["work"] or 0, 1e-9))


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text); other columns are not read.

    base_failed marks texts of fewer than 50 words or with more than half of their
    words in repeated windows.  rejected_by names the first rule of the cascade that
    rejects a text that passed; a text without any is kept.  Null and empty texts fail.
    """
    measured = with_measures(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(failed, F.lit("base"))
    for rule in in_order(measured, rules or default_rules()):
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return measured.withColumn("rejected_by", verdict).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
