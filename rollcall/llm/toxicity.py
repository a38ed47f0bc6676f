"""Toxicity scores by multiple-instance learning.

Labels mark whole documents, yet a few sentences make a document toxic.  Each
sentence gets a probability from its words; a document is toxic if any sentence is,
so the document's probability combines them by noisy-or: 1 - product of (1 - p).
Training on document labels thus finds the offending sentences as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import Memo, Scratch, fold_of, labelled_sample

# Hash buckets of word weights, and the lengths of the word beginnings that have weights too.
BUCKETS = 1 << 18
STEMS = (3, 4, 5, 6)
# Labelled documents learnt from at most.
SAMPLE_ROWS = 12_000
# Words seen in fewer documents of the sample carry no weight.
LEAST_DOCUMENTS = 5
# So do words whose odds of standing in a toxic document are not this many times those of any document.
LEAST_LIFT = 2.25
ROUNDS = 200
# Pull of every weight towards zero.
SHRINK = 1.0

_TOKEN = re.compile(r"[^\W_]+|[.!?\n]")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_ENDS = frozenset(".!?\n")


def _buckets(word: str) -> list[int]:
    """Buckets of a word and of its beginnings, so that inflected and compound forms share weight."""
    parts = {word, *[f"{word[:n]}-" for n in STEMS if len(word) > n]}
    return sorted({zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts})


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word bucket and the bias that every sentence starts from."""

    weights: np.ndarray
    bias: float


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and in how many toxic ones, each bucket stands."""
    cache, counts = Memo(_buckets), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            held = {t for t in _TOKEN.findall((text.as_py() or "").lower()) if t not in _ENDS}
            buckets = list({bucket for t in held for bucket in cache[t]})
            counts[0, buckets] += 1
            counts[1, buckets] += label
    held = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])], ["bucket", "seen", "toxic"])


def _telling_batches(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its label, its number of sentences, and the telling buckets of each sentence that has any."""
    cache = Memo(lambda word: [bucket for bucket in _buckets(word) if telling[bucket]], dict.fromkeys(_ENDS))
    for batch in batches:
        rows = []
        for text in batch.column(0):
            sentences, n, held, worded = [], 0, set(), False
            for token in [*_TOKEN.findall((text.as_py() or "").lower()), "."]:
                buckets = cache[token]
                if buckets is not None:
                    held.update(buckets)
                    worded = True
                elif worded:
                    n += 1
                    if held:
                        sentences.append(sorted(held))
                    held, worded = set(), False
            rows.append((n, sentences))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([n for n, _ in rows], pa.int32()), pa.array([s for _, s in rows], pa.list_(pa.list_(pa.int32())))],
            ["label", "n", "sentences"],
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents; without both labels, nothing is toxic.

    Only words that tell toxic documents from others get a weight.
    """
    nothing = ToxicityModel(np.zeros(BUCKETS, np.float32), -12.0)
    sample = Scratch(docs.sparkSession).write(labelled_sample(docs, labels, label, rows))
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return nothing
    counts = sample.mapInArrow(_count_batches, "bucket bigint, seen bigint, toxic bigint").groupBy("bucket")
    counts = counts.agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    kept = counts.where((F.col("seen") >= LEAST_DOCUMENTS) & (F.col("toxic") * (1 - share) >= LEAST_LIFT * share * (F.col("seen") - F.col("toxic"))))
    vocabulary = np.sort(np.array([row["bucket"] for row in kept.select("bucket").collect()], np.int64))
    if not len(vocabulary):
        return nothing
    telling = np.zeros(BUCKETS, bool)
    telling[vocabulary] = True
    table = sample.mapInArrow(
        lambda batches: _telling_batches(batches, telling), "label int, n int, sentences array<array<int>>"
    ).toArrow().combine_chunks()
    known = np.asarray(table["label"], np.float64)
    lists = table["sentences"].combine_chunks()
    of_doc = np.repeat(np.arange(len(known)), np.diff(np.asarray(lists.offsets)))
    lengths = np.diff(np.asarray(lists.flatten().offsets))
    starts, words = np.cumsum(lengths) - lengths, np.searchsorted(vocabulary, np.asarray(lists.flatten().flatten()))
    plain = np.asarray(table["n"]) - np.bincount(of_doc, minlength=len(known))

    weights, bias = np.zeros(len(vocabulary)), -6.0
    first, second = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, ROUNDS + 1):
        p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[words], starts) + bias, -30, 30)))
        base = 1 / (1 + np.exp(-bias))
        clean = np.exp(np.bincount(of_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(known)) + plain * np.log1p(-base))
        pull = np.where(known == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = p * pull[of_doc]
        gradient = np.r_[
            np.bincount(words, np.repeat(slope, lengths), minlength=len(vocabulary)) + SHRINK * weights,
            slope.sum() + base * (pull * plain).sum(),
        ]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    spread = np.zeros(BUCKETS, np.float32)
    spread[vocabulary] = weights
    return ToxicityModel(spread, float(bias))


def _sentence_scores(weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of each sentence, from word weights in which nan ends a sentence."""
    ends = np.isnan(weights)
    sentence = np.cumsum(ends) - ends
    words = np.where(ends, 0, weights)
    held = np.bincount(sentence, ~ends)
    return 1 / (1 + np.exp(-np.clip(np.bincount(sentence, words) + bias, -30, 30)))[held > 0]


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    cache = Memo(lambda word: float(model.weights[_buckets(word)].sum()), dict.fromkeys(_ENDS, np.nan))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        scores, spans = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            weights = np.array([cache[t] for t in _TOKEN.findall(text.lower())], np.float64)
            p = _sentence_scores(weights, model.bias) if len(weights) else np.zeros(0)
            scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
            found = []
            if p.max(initial=0) >= threshold:
                for m in _SENTENCE.finditer(text):
                    inside = np.array([cache[t] for t in _TOKEN.findall(m[0].lower()) if t not in _ENDS], np.float64)
                    if len(inside) and (one := float(_sentence_scores(inside, model.bias)[0])) >= threshold:
                        found.append({"start": m.start(), "end": m.end(), "score": one})
            spans.append(found)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "sentences"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, sentences) for each row of ``docs`` (doc_id, text).

    ``sentences`` holds start, end and score of the sentences that reach
    ``threshold``, in code points.  A null or wordless text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score_batches(batches, shared.value, threshold),
        "doc_id bigint, score double, sentences array<struct<start:bigint,end:bigint,score:double>>",
    )


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.7) -> DataFrame:
    """Score all documents with a model that has seen no label of one fold; ``held_out`` marks that fold."""
    model = fit_toxicity(docs, labels.where(fold_of(F.col("doc_id"), folds) != fold))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), folds) == fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "sentences",
    )
