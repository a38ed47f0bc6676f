"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's meaning vector adds up the
random vectors of the words around it in the sample, so words used alike point the same way.
The mean and the spread of a document's word vectors feed a two-layer network, and a
temperature fitted on set-aside documents makes its probabilities honest.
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

from rollcall.llm.shared import Memo, fold_of, labelled_sample

# Labelled documents learnt from at most, and their words that get a vector of their own.
SAMPLE_ROWS = 6_000
VOCABULARY = 20_000
LEAST_COUNT = 5
DIMENSIONS = 32
NONZERO = 4
# Neighbours on each side that make a word's vector.
REACH = 2
HIDDEN = 24
EPOCHS = 40
# Rare tokens whose row a task keeps.
RARE_TOKENS = 100_000
# Words pooled, or added to their neighbours' vectors, at a time.
POOLED = 200_000

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def _shape(token: str) -> str:
    """What stands for a rare token: its letter case, or its kind."""
    if token[0].isalpha():
        return "<AA>" if len(token) > 1 and token.isupper() else "<Aa>" if token[0].isupper() else "<aa>"
    return "<00>" if token[0].isalnum() else f"<{token[0]}>"


def _random_vector(token: str) -> np.ndarray:
    rng = np.random.default_rng(zlib.crc32(token.encode("utf-8", "surrogatepass")))
    vector = np.zeros(DIMENSIONS)
    vector[rng.choice(DIMENSIONS, NONZERO, replace=False)] = rng.choice([-1.0, 1.0], NONZERO)
    return vector


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by row, the row of each known token, the network's layers and the temperature."""

    rows: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        hidden = np.maximum(((pooled - self.centre) / self.scale) @ a + b, 0)
        return 1 / (1 + np.exp(-np.clip((hidden @ c + d) / self.temperature, -30, 30)))


def _rows(known: dict[str, int]) -> Memo:
    """Row of each token's vector: its own, its shape's, or the zero vector's."""
    return Memo(lambda token: known.get(_shape(token), 0), known, RARE_TOKENS)


def _pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors; zeros without words."""
    total, squares = np.zeros(vectors.shape[1]), np.zeros(vectors.shape[1])
    for k in range(0, len(ids), POOLED):
        part = vectors[ids[k : k + POOLED]]
        total += part.sum(0)
        squares += np.einsum("ij,ij->j", part, part)
    mean = total / max(len(ids), 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(len(ids), 1) - mean**2, 0))])


def _train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Two layers fitted by Adam on the cross entropy."""
    parts = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for k in range(0, len(x), 64):
            step += 1
            bx, by = x[order[k : k + 64]], y[order[k : k + 64]]
            before = bx @ parts[0] + parts[1]
            hidden = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ parts[2] + parts[3], -30, 30))) - by) / len(bx)
            back = np.outer(error, parts[2]) * (before > 0)
            slopes = [bx.T @ back + 1e-4 * parts[0], back.sum(0), hidden.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                parts[i] -= 0.004 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return parts[0], parts[1], parts[2], float(parts[3][0])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS, seed: int = 5) -> QualityModel:
    """Learn from at most ``rows`` labelled documents; without any, every document scores a half."""
    sample = labelled_sample(docs, labels, label, rows).toArrow()
    y = np.asarray(sample["label"].combine_chunks(), np.float64) if len(sample) else np.zeros(0)
    seen: dict[str, int] = {}
    docs_ids = [np.array([seen.setdefault(t, len(seen)) for t in _TOKEN.findall(text.as_py() or "")], np.int32) for text in sample["text"]]
    del sample
    counts = np.bincount(np.concatenate(docs_ids), minlength=len(seen)) if seen else np.zeros(0)
    known = sorted((t for t, k in seen.items() if counts[k] >= LEAST_COUNT), key=lambda t: (-counts[seen[t]], t))[:VOCABULARY]
    names = sorted({_shape(t) for t in seen} - set(known)) + known
    table = {t: k + 1 for k, t in enumerate(names)}
    row_of = np.array([table.get(t) or table[_shape(t)] for t in seen], np.int32)
    del seen
    ids = [row_of[i] for i in docs_ids]

    random = np.stack([np.zeros(DIMENSIONS), *map(_random_vector, names)])
    gap = np.zeros(REACH, np.int32)
    line = np.concatenate([gap, *[part for doc in ids for part in (doc, gap)]])
    vectors = np.zeros_like(random)
    for begin in range(0, len(line), POOLED):
        for k in range(1, REACH + 1):
            after = line[begin + k : begin + k + POOLED]
            before = line[begin : begin + len(after)]
            for at, beside in ((after, before), (before, after)):
                for d in range(DIMENSIONS):
                    vectors[:, d] += np.bincount(at, random[beside, d], minlength=len(random))
    vectors[0] = 0
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors = vectors.astype(np.float32)

    x = np.stack([_pool(i, vectors) for i in ids]) if ids else np.zeros((0, 2 * DIMENSIONS))
    rng = np.random.default_rng(seed)
    if len(x) < 10:
        even = (np.zeros((2 * DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
        return QualityModel(table, vectors, np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS), even, 1.0)
    aside = rng.permutation(len(x)) < len(x) // 5
    centre, scale = x[~aside].mean(0), x[~aside].std(0) + 1e-6
    layers = _train((x[~aside] - centre) / scale, y[~aside], rng)
    plain = QualityModel(table, vectors, centre, scale, layers, 1.0).scores(x[aside])
    odds = np.log(plain / (1 - plain))

    def loss(temperature: float) -> float:
        p = np.clip(1 / (1 + np.exp(-odds / temperature)), 1e-9, 1 - 1e-9)
        return float(-(y[aside] * np.log(p) + (1 - y[aside]) * np.log(1 - p)).mean())

    return QualityModel(table, vectors, centre, scale, layers, min(np.geomspace(0.25, 8, 60).tolist(), key=loss))


def _score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    lookup = _rows(model.rows)
    for batch in batches:
        pooled = [
            _pool(np.array([lookup[t] for t in _TOKEN.findall(value.as_py() or "")], np.int32), model.vectors)
            for value in batch.column(1)
        ]
        scores = model.scores(np.stack(pooled)) if pooled else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text); a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score_batches(batches, shared.value), "doc_id bigint, score double"
    )


def held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Score all documents with a model that has seen no label of one fold; ``held_out`` marks that fold."""
    model = fit_quality(docs, labels.where(fold_of(F.col("doc_id"), folds) != fold))
    return score_quality(docs, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), folds) == fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _keep_batches(batches: Iterator[pa.RecordBatch], model: QualityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair = pa.RecordBatch.from_arrays([batch.column("text"), batch.column("text")], ["doc_id", "text"])
        for scored in _score_batches(iter([pair]), model):
            yield batch.filter(pa.array(np.asarray(scored["score"]) >= threshold))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    return docs.mapInArrow(lambda batches: _keep_batches(batches, shared.value, threshold), docs.schema)
