"""Personal data in texts: fixed formats, and identifiers found through the words before them.

Matches of the fixed formats are the seeds.  The two words before a seed form a
pattern.  A pattern counts for much if identifiers follow most of its occurrences in the
whole corpus, and an instance if good patterns lead to it.  The scores feed each
other for a few rounds; then good patterns mark identifiers that no format covers.
Ordinary phrases are mostly followed by ordinary words and so mark nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import Scratch, folded_words

KINDS = ("email", "ip", "card", "phone")

# The formats.  Where a format starts with a run of characters, only the start of the run is tried, or
# the place where the last match ended; later places in the run cannot match either.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit: what may be an identifier.
IDENTIFIER = r"(?:\G|(?<![^\x20\t-\r]))[^\x20\t-\r0-9]*+[0-9][^\x20\t-\r]*+"
# The two words at the end of the text before a match.
CONTEXT = r"(?<![^\x20\t-\r])([^\x20\t-\r]+[\x20\t-\r]+[^\x20\t-\r]+)[\x20\t-\r]+$"
CONTEXT_REACH = 200

# What a pattern needs: different seeds, and the share of its occurrences that identifiers follow.
LEAST_SEEDS = 3
LEAST_SCORE = 0.6
ROUNDS = 3
# One in so many documents is searched first for patterns that occur too often.
FIRST_PART = 16
# Entries summed up at a time, so that long lists take no quadratic time.
CHUNK = 256


def _running(values: Column, step) -> Column:
    """``step`` folded over an array of numbers, with the result at every place."""

    def within(part: Column, start: Column) -> Column:
        first = F.array(start.cast("bigint"))
        grown = F.aggregate(part, first, lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x).cast("bigint"))))
        return F.slice(grown, 2, F.greatest(F.size(part), F.lit(0)))

    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / CHUNK).cast("int")),
        lambda k: within(F.slice(values, k * CHUNK + 1, CHUNK), F.lit(0)),
    )
    reached = F.aggregate(
        chunks, F.array(F.lit(0).cast("bigint")),
        lambda done, part: F.concat(done, F.array(step(F.element_at(done, -1), F.coalesce(F.get(part, F.size(part) - 1), F.lit(0))).cast("bigint"))),
    )
    return F.flatten(F.zip_with(chunks, F.slice(reached, 1, F.size(chunks)), lambda part, base: F.transform(part, lambda x: step(base, x))))


def _digits(value: Column) -> Column:
    return F.translate(value, " -().+", "")


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda k: F.substring(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
    doubled = lambda x: x * 2 - F.when(x > 4, 9).otherwise(0)
    return F.aggregate(places, F.lit(0), lambda total, k: total + F.when(k % 2 == 0, doubled(digit(k))).otherwise(digit(k))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _matches(docs: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add the matches of a pattern as an array of (start, end, value, context), in code points.

    Texts without ``hint`` hold no match and are not searched.
    """
    may = F.col("text").rlike(hint)
    found = docs.withColumn("found", F.when(may, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))).withColumn(
        "gaps", F.when(F.size("found") > 0, F.split("text", pattern, -1))
    )
    lengths = F.transform("found", lambda x, k: F.length(x) + F.length(F.get("gaps", k)))
    placed = found.withColumn("ends", F.when(F.size("found") > 0, _running(lengths, lambda a, b: a + b)))
    spans = F.transform("found", lambda x, k: F.struct(
        (F.get("ends", k) - F.length(x)).alias("start"),
        F.get("ends", k).alias("end"),
        x.alias("value"),
        F.array_join(folded_words(F.lower(F.regexp_extract(F.right(F.get("gaps", k), F.lit(CONTEXT_REACH)), CONTEXT, 1))), " ").alias("context"),
    ))
    kind = "array<struct<start:bigint,end:bigint,value:string,context:string>>"
    spans = F.when(F.size("found") > 0, spans).otherwise(F.array().cast(kind))
    return placed.withColumn(name, spans).drop("found", "gaps", "ends")


def _of_kind(kind: str, rank: int) -> Column:
    """The valid matches in a kind's column, with what the spans are sorted by in front."""
    return F.transform(
        F.filter(kind, lambda x: _valid(kind, x["value"])),
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
            F.lit(kind).alias("kind"), x["value"].alias("value"), x["context"].alias("context"),
        ),
    )


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``patterns`` (pattern, most) that occur in ``docs``, with how often they do as ``total``."""
    lowered = docs.select(folded_words(F.lower("text")).alias("words")).where(F.size("words") > 1)
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda k: _pair(F.get("words", k), F.get("words", k + 1)))
    pairs = lowered.select(F.explode(pairs).alias("pattern"))
    return pairs.join(patterns, "pattern").groupBy("pattern", "most").agg(F.count("*").alias("total"))


def _patterns(seeds: DataFrame, candidates: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(context, kind) of the patterns that lead to identifiers.

    ``seeds`` has context, value and kind, ``candidates`` context and value.  Patterns that
    could not reach the least score if all their instances were identifiers take no part.
    """
    seeds = seeds.where("context != ''").withColumn("pattern", _pair(*[F.get(folded_words(F.col("context")), k) for k in (0, 1)]))
    known = seeds.groupBy("pattern").agg(F.countDistinct("value").alias("seeds"), F.min_by("context", "context").alias("context"), F.mode("kind", True).alias("kind"))
    known = scratch.write(known.where(F.col("seeds") >= LEAST_SEEDS))
    edges = seeds.select("pattern", "value", F.lit(1.0).alias("trust")).union(
        candidates.where("context != ''").select(
            _pair(*[F.get(folded_words(F.col("context")), k) for k in (0, 1)]).alias("pattern"), "value", F.lit(0.0).alias("trust")
        )
    )
    edges = scratch.write(edges.join(known.select("pattern"), "pattern").groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("trust").alias("trust")))
    # How often each pattern occurs in the corpus, whatever follows it.  Everyday phrases occur too often
    # in a part of the corpus already, and need no count over all of it.
    possible = edges.groupBy("pattern").agg(F.sum("n").alias("most"))
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0)
    often = _occurrences(part, possible).where(F.col("most") < LEAST_SCORE * (F.col("total") + 1))
    possible = scratch.write(possible.join(often, "pattern", "left_anti"))
    totals = _occurrences(docs, possible).where(F.col("most") >= LEAST_SCORE * (F.col("total") + 1))
    totals = scratch.write(totals.select("pattern", "total"))

    trusted = edges
    for _ in range(ROUNDS):
        scores = trusted.groupBy("pattern").agg(F.sum(F.col("n") * F.col("trust")).alias("hits")).join(totals, "pattern")
        scores = scores.select("pattern", F.least(F.lit(1.0), F.col("hits") / (F.col("total") + 1)).alias("score"))
        reached = edges.join(scores, "pattern").groupBy("value").agg(
            (1 - F.exp(F.sum(F.ln(1 - F.least("score", F.lit(0.999)))))).alias("reach"), F.max("trust").alias("seed")
        )
        trust = F.when(F.col("seed") == 1, 1.0).when(F.col("reach") >= LEAST_SCORE, F.col("reach")).otherwise(0.0)
        trusted = edges.drop("trust").join(reached.select("value", trust.alias("trust")), "value")
    return scratch.write(known.join(scores.where(F.col("score") >= LEAST_SCORE), "pattern").select("context", "kind"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs`` (doc_id, text); other columns are not read.

    Both arrays hold (start, rank, end, kind), sorted; positions count code points
    and the end is exclusive.  ``base`` has the fixed formats and ``spans`` also what the learnt
    patterns found outside of them, under the kind of the pattern's seeds.  A null text has
    none.  Rows that repeat a document get the same spans.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts
    hints = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
    for rank, kind in enumerate(KINDS):
        found = _matches(found, kind, FORMATS[kind], hints[kind])
        found = found.withColumn(kind, _of_kind(kind, rank))
    found = _matches(found, "words", IDENTIFIER, "[0-9]")
    found = found.withColumn("base", F.sort_array(F.concat(*KINDS)))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    found = scratch.write(found.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "base", F.filter("words", apart).alias("words")))

    seeds = found.select(F.explode("base").alias("x")).select("x.context", "x.value", "x.kind")
    candidates = found.select("row_key", F.explode("words").alias("x")).select("row_key", "x.*")
    good = _patterns(seeds, candidates, texts, scratch)
    more = candidates.join(good, "context").select(
        "row_key",
        F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank"), "end", "kind").alias("span"),
    )
    more = more.withColumn("span", F.struct("span.start", (F.col("span.rank") - 1).alias("rank"), "span.end", "span.kind"))
    more = more.groupBy("row_key").agg(F.collect_set("span").alias("more"))
    plain = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    both = found.select("doc_id", "row_key", plain.alias("base")).join(more, "row_key", "left")
    return both.select("doc_id", "row_key", "base", F.when(F.size("more") > 0, F.sort_array(F.concat("base", "more"))).otherwise(F.col("base")).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, the SHA-256 of the fixed-format spans and the list of all spans, for each document."""
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint")
    return personal_spans(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are covered once."""
    ends = _running(F.transform(spans, lambda x: x["end"]), F.greatest)
    before = lambda k: F.when(k > 0, F.get(ends, k - 1)).otherwise(F.lit(0))
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    parts = F.transform(spans, lambda x, k: F.when(
        x["end"] > before(k), F.concat(cut(before(k), x["start"]), F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise(""))
    tail = F.substring(text, (F.element_at(ends, -1) + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), tail)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in text; all other columns stay as they are."""
    found = personal_spans(docs).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    joined = docs.withColumn("of_row", key).join(found.toDF("of_row", "of_spans"), "of_row", "left")
    text = F.when(F.col("of_spans").isNotNull(), masked(F.col("text"), F.col("of_spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*docs.columns)
