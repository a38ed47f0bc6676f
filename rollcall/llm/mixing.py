"""Temperature mixing: repeat the documents of small sources until the sources have the wanted weights.

A source's weight is its share of all tokens raised to an exponent and normalised.
Exponent 1 keeps the shares, 0 makes all sources equal.  The search narrows the
exponent down to a target entropy or to a limit on repetition.  Each source then gives
whole permutations of its documents, and the start of one more, as its budget allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.shared import Scratch, words

# Exponents tried in one pass over the sources, and passes.
TRIED = 17
PASSES = 4
# Parts into which a permutation can be cut.
CUTS = 1 << 16


def _place(doc_id: Column, copy: Column, seed: int) -> Column:
    """Where a document stands in a permutation of its source, from 0 to 1."""
    return F.pmod(F.xxhash64(doc_id, copy, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def _exponent(shares: DataFrame, max_repeats: float | None, min_entropy: float | None) -> float:
    """The largest exponent whose weights have the entropy, or the smallest within the limit on repetition."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / (TRIED - 1) for k in range(TRIED)]
        x = shares.withColumn("exponent", F.explode(F.array(*map(F.lit, tried))))
        powered = F.exp(F.col("exponent") * F.ln("share"))
        sums = x.groupBy("exponent").agg(
            F.sum(powered).alias("total"),
            F.sum(powered * F.ln("share")).alias("slope"),
            (F.max(powered / F.col("share")) / F.min(powered / F.col("share"))).alias("repeats"),
        )
        entropy = F.ln("total") - F.col("exponent") * F.col("slope") / F.col("total")
        rows = {r["exponent"]: r for r in sums.withColumn("entropy", entropy).collect()}
        if not rows:
            return 1.0
        if min_entropy is not None:
            meets = [a for a in tried if rows[a]["entropy"] >= min_entropy - 1e-12]
            best = max(meets, default=0.0)
            low, high = best, min((a for a in tried if a > best), default=best)
        else:
            meets = [a for a in tried if rows[a]["repeats"] <= max_repeats * (1 + 1e-12)]
            best = min(meets, default=1.0)
            low, high = max((a for a in tried if a < best), default=best), best
    return low if min_entropy is not None else high


def source_budgets(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: float | None = None, seed: int = 3
) -> DataFrame:
    """(source, tokens, weight, repeats, cut): how often each source is repeated.

    ``docs`` has doc_id, source and tokens.  The entropy is in nats.  ``budget`` is the number of
    tokens of the mixture; by default it is the smallest that uses every document at
    least once.  ``cut`` is where the last, partial permutation ends.
    """
    scratch = Scratch(docs.sparkSession)
    totals = scratch.write(docs.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(everything or 1)))
    exponent = _exponent(shares, max_repeats, min_entropy)
    powered = F.exp(exponent * F.ln("share"))
    summed = shares.agg(F.sum(powered).alias("total"), F.max(F.col("share") / powered).alias("dearest")).first()
    total, dearest = summed["total"] or 1.0, summed["dearest"] or 1.0
    size = budget if budget is not None else everything * dearest * total
    weighted = totals.join(shares.select(F.col("source").alias("s"), (powered / total).alias("weight")), F.col("source").eqNullSafe(F.col("s")), "left")
    repeats = F.coalesce(F.col("weight") * F.lit(float(size)) / F.col("tokens"), F.lit(1.0))
    repeats = F.when(F.abs(repeats - F.round(repeats)) < 1e-9, F.round(repeats)).otherwise(repeats)
    weighted = scratch.write(weighted.drop("s").withColumn("repeats", repeats).withColumn("whole", F.floor("repeats")))

    # How far into the last permutation the rest of the budget reaches.
    last = docs.withColumnRenamed("source", "s").join(weighted.select("source", "whole"), F.col("s").eqNullSafe(F.col("source")))
    part = F.floor(_place(F.col("doc_id"), F.col("whole"), seed) * CUTS)
    counted = last.groupBy("source", part.alias("part")).agg(F.sum("tokens").alias("held"))
    running = counted.withColumn("reached", F.sum("held").over(Window.partitionBy("source").orderBy("part")))
    ends = running.join(weighted.select(F.col("source").alias("s"), "tokens", "repeats", "whole"), F.col("s").eqNullSafe(F.col("source")))
    fits = ends.where(F.col("reached") <= (F.col("repeats") - F.col("whole")) * F.col("tokens"))
    cuts = fits.groupBy("s").agg(((F.max("part") + 1) / CUTS).alias("cut"))
    return scratch.write(
        weighted.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), "repeats",
            F.when(F.col("repeats") > F.col("whole"), F.coalesce("cut", F.lit(0.0))).otherwise(0.0).alias("cut"),
        )
    )


def mixed(docs: DataFrame, budgets: DataFrame, seed: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as its source's budget says, with copy and position.

    Sorting by position, from 0 to 1, mixes the sources evenly.  Each copy of a source is
    a permutation of its own.
    """
    plan = budgets.select(F.col("source").alias("of_source"), F.col("repeats").alias("of_repeats"), F.col("cut").alias("of_cut"))
    whole = F.floor("of_repeats").cast("int")
    extra = (_place(F.col("doc_id"), F.floor("of_repeats"), seed) < F.col("of_cut")).cast("int")
    copies = whole + F.coalesce(extra, F.lit(0))
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    repeated = joined.where(copies > 0).select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("of_copy"))
    place = _place(F.col("doc_id"), F.col("of_copy").cast("bigint"), seed)
    return repeated.select(
        *[docs[c] for c in docs.columns],
        F.col("of_copy").alias("copy"),
        ((F.col("of_copy") + place) / F.col("of_repeats")).alias("position"),
    )


def source_mixture(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """(doc_id, source, tokens, copy, position) of the mixture of ``docs`` (doc_id, source, text).

    Tokens are words.  A null source is a source of its own; documents without words cost
    nothing and follow their source.  Rows that repeat a doc_id stay together.
    """
    counted = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("tokens"))
    counted = Scratch(docs.sparkSession).write(counted)
    return mixed(counted, source_budgets(counted, max_repeats, min_entropy, budget))


def with_source_weights(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text, ...) repeated as the mixture asks; no document is lost."""
    counted = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("tokens"))
    return mixed(docs, source_budgets(counted, max_repeats, min_entropy)).select(*docs.columns)
