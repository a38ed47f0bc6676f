"""Periodic runs: stretches of text in which the same words come round again and again.

A run with period q is a chain of matches on the diagonal of lag q: every word equals
the one q words before it.  The matches of a diagonal are followed word by word, and a
diagonal that ends after enough of them gives a run.  Two rules keep the diagonals few:

* A run needs at least q matches in a row.  They cover a whole block of words that begins
  at a multiple of its length, so a diagonal is only opened where such a block occurs q words earlier.
* Inside a run, lags that are multiples of its period tell nothing new and stay closed.

The documents of a batch are searched together: their words carry a number of the
document, so that no diagonal leads from one document into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of a run at least.
LEAST_LENGTH = 12
# Lags below this are followed through all words; larger ones are opened by blocks.
SHORT_LAGS = 16
# Words searched together, if no document is longer.
BATCH_WORDS = 500_000


def _stretches(codes: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one word of every chain of matches on a diagonal, the first period included."""
    matches = np.zeros(len(codes) - lag + 2, np.int8)
    matches[1:-1] = codes[lag:] == codes[:-lag]
    turns = np.flatnonzero(np.diff(matches))
    return turns[::2], turns[1::2] + lag


def _matches_ahead(codes: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the ones ``lag`` before them."""
    count, step = 0, 64
    while at + count < len(codes):
        differ = codes[at + count : at + count + step] != codes[at + count - lag : at + count + step - lag][: len(codes) - at - count]
        if differ.any():
            return count + int(differ.argmax())
        count += len(differ)
        step *= 2
    return count


def _matches_behind(codes: np.ndarray, at: int, lag: int) -> int:
    """How many words before ``at`` equal the ones ``lag`` before them."""
    count, step = 0, 64
    while at - count > lag:
        step = min(step, at - count - lag)
        differ = codes[at - count - step : at - count] != codes[at - count - step - lag : at - count - lag]
        if differ.any():
            return count + int(differ[::-1].argmax())
        count += step
        step *= 2
    return count


def _joined(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of blocks of twice the ``size``, from the codes of blocks of that size at each word."""
    mixed = codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + codes[size:]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _repeated_blocks(blocks: np.ndarray, size: int, lag: int) -> np.ndarray:
    """(place, lag) of each block, at a multiple of its size, that also stands ``lag`` to 2 * ``lag`` - 1 words earlier."""
    anchors = np.arange(0, len(blocks), size)
    found = [np.zeros((2, 0), np.int64)]
    if len(anchors) < lag:
        for at in anchors[anchors >= lag].tolist():
            first = max(at - 2 * lag + 1, 0)
            earlier = first + np.flatnonzero(blocks[first : at - lag + 1] == blocks[at])
            found.append(np.stack([np.full(len(earlier), at), at - earlier]))
    else:
        for ahead in range(lag, 2 * lag):
            late = anchors[-(-ahead // size) :]
            late = late[blocks[late] == blocks[late - ahead]]
            found.append(np.stack([late, np.full(len(late), ahead)]))
    return np.concatenate(found, 1).T


def find_runs(codes: np.ndarray, longest: int, least: int = LEAST_LENGTH) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of 64-bit word codes, by start and period.

    A run is a stretch with smallest period q, of at least 2 * q and at least ``least``
    words, that neither neighbouring word extends.  ``longest`` bounds the length of a run.
    """
    found: list[tuple[np.ndarray, np.ndarray, int]] = []
    # For each word the period and start of one run that it lies in.
    period, begins = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)

    def keep(starts: np.ndarray, ends: np.ndarray, lag: int) -> None:
        enough = ends - starts >= max(least, 2 * lag)
        starts, ends = starts[enough], ends[enough]
        if len(starts):
            found.append((starts, ends, lag))
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                if not (period[start] and period[start] == period[end - 1] and begins[end - 1] <= start):
                    period[start:end], begins[start:end] = lag, start

    for lag in range(1, min(SHORT_LAGS, longest // 2 + 1)):
        keep(*_stretches(codes, lag), lag)
    blocks, size, lag = codes, 1, SHORT_LAGS
    while lag <= longest // 2:
        while size < lag // 2:
            blocks, size = _joined(blocks, size), 2 * size
        opened = _repeated_blocks(blocks, size, lag)
        at, ahead = opened[np.lexsort(opened.T)].T
        known = (period[at] > 0) & (begins[at] <= at - ahead) & (ahead % np.maximum(period[at], 1) == 0)
        done = (0, 0)
        for chosen, place in zip(ahead[~known].tolist(), at[~known].tolist(), strict=True):
            if (chosen, place) < done:
                continue
            end = place + _matches_ahead(codes, place, chosen)
            start = place - _matches_behind(codes, place, chosen) - chosen
            done = (chosen, end)
            keep(np.array([start]), np.array([end]), chosen)
        lag *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate([np.stack([s, e - s, np.full(len(s), lag)], 1) for s, e, lag in found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the smallest period gives the same stretch once more.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, with only the first period left of each run."""
    if len(runs):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, times in zip(words, np.cumsum(covered).tolist(), strict=False) if not times]
    return b" ".join(words).decode()


def _searched(ids: list[int | None], texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    codes = np.fromiter((hash(w) for words in texts for w in words), np.int64, int(ends[-1])).view(np.uint64)
    owner = np.repeat(np.arange(1, len(texts) + 1, dtype=np.uint64), sizes)
    runs = find_runs(codes ^ (owner * np.uint64(0x9E3779B97F4A7C15)), int(sizes.max()), least)
    cuts = np.searchsorted(runs[:, 0], np.append(ends - sizes, ends[-1]))
    runs[:, 0] -= np.repeat(ends - sizes, np.diff(cuts))
    collapsed = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, cuts, cuts[1:], strict=False)]
    described = pa.StructArray.from_arrays([pa.array(column) for column in runs.T.copy()], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(cuts.astype(np.int32), described)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def _run_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            # Bytes are split at the six ASCII white-space characters only.
            words = (text.as_py() or "").encode().split()
            ids.append(doc_id)
            texts.append(words)
            held += len(words)
            if held > BATCH_WORDS:
                yield _searched(ids, texts, least)
                ids, texts, held = [], [], 0
    if ids:
        yield _searched(ids, texts, least)


def periodic_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text).

    Words stand between white space (space, tab, line breaks, form feed) and are
    numbered from 0.  ``runs`` lists start, length and period of each run: a stretch with a
    smallest period of q words, of at least 2 * q and ``least`` words, that cannot be
    extended.  ``collapsed`` is the text with single spaces and only the first period of each run.

    A null, empty or blank text has no words and no runs.  Repeated rows give a row
    each, an empty table none; other columns of ``docs`` are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _run_batches(batches, least),
        "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def run_digests(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """The number of runs of each document, its longest run, and SHA-256 sums of all runs and of the collapsed text.

    exponent_milli is 1000 * length / period, rounded down.  Of equally long runs the
    first counts.  Without a run, the four columns of the longest one are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("less")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs, least).withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
