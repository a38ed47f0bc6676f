"""Align the tokens of two tokenizers on the same texts, and count which tokens they use for one another.

Byte offsets where tokens of both sides end cut a text into groups.  The last two
tokens of a group end together and are linked.  Most groups hold one token a side, with
equal bytes, so a table from each id of A to the id of B with the same bytes names the
pair.  These links are counted in a vector as long as the vocabulary; only the
others are counted by shuffling their pairs.

The tokens of a link end together, so the bytes of one are an ending of the other's.
That bounds the different pairs by the bytes of both vocabularies, however large the
corpus is, and the finished counts are small enough to be sent to every task.

A is a byte-level BPE of the tokenizers library, B a BPE model of sentencepiece.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.packing import SPACE
from rollcall.llm.shared import Memo, Scratch, small_batches, text_groups

# Spans that neither tokenizer joins: a word with one space before it, a line feed between words,
# or whatever else leads up to the next word that ends before a space or line feed.
_UNIT = re.compile(f"(?s: ?[^{SPACE}]+(?=[ \n]|\\Z)|\n(?=[^{SPACE}])|.+?(?:(?<=[^{SPACE}])(?=[ \n])|\\Z))")
_PLACE = "▁"


# Spans remembered; each takes about half a kilobyte.
SPANS = 750_000


class Aligned(NamedTuple):
    """Groups of a span: their text, the ids of A linked to equal bytes, other links, and the tokens of each side.

    The ids are 32-bit and the other links 64-bit numbers, laid end to end.
    """

    groups: str
    direct: bytes
    others: bytes
    n_a: int
    n_b: int


def byte_letters() -> dict[str, int]:
    """The letters in which a byte-level vocabulary writes bytes: printable ones stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Aligns texts; common spans are aligned once."""

    def __init__(self, tokenizer: bytes, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        letters, special = byte_letters(), self.a.get_added_tokens_decoder()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            if k not in special:
                self.bytes_a[k] = bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(_PLACE, " ").encode() for k, p in enumerate(pieces)
        ]
        # Pieces that hold a space or line feed after other characters would join spans.
        self.divisible = not any(_PLACE in p.lstrip(_PLACE) or "\n" in p for p in pieces)
        by_bytes = {b: k for k, b in reversed(list(enumerate(self.bytes_b))) if not self.b.is_byte(k)}
        self.same = [by_bytes.get(b, -1) if b else -1 for b in self.bytes_a]
        self.spans = Memo(self.span, most=SPANS)

    def span(self, text: str) -> Aligned | None:
        """The groups of a span, or none if the tokens' bytes differ from the text's."""
        return self.all_spans([text])[0]

    def all_spans(self, texts: list[str]) -> list[Aligned | None]:
        """The groups of several spans; one tokenizer runs after the other, as each needs the processor's cache."""
        of_a = [self.a.encode(text, add_special_tokens=False).ids for text in texts]
        # The line feed keeps the space that B puts before a text apart.
        of_b = self.b.encode(["\n" + text for text in texts], num_threads=1)
        return [self.groups(text, a, b[2:]) for text, a, b in zip(texts, of_a, of_b, strict=True)]

    def groups(self, text: str, a: list[int], b: list[int]) -> Aligned | None:
        """Cut the ids of a span where tokens of both sides end."""
        spelt_a, spelt_b = [self.bytes_a[k] for k in a], [self.bytes_b[k] for k in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == text.encode():
            return None
        groups, direct, others = [], [], []
        at_a = at_b = i = j = ahead = 0
        while i < len(a):
            # The side that lies behind takes its next token.
            if ahead <= 0:
                ahead += len(spelt_a[i])
                i += 1
            else:
                ahead -= len(spelt_b[j])
                j += 1
            while ahead > 0 and i == len(a):
                ahead -= len(spelt_b[j])
                j += 1
            if ahead == 0:
                if i == at_a + 1 and j == at_b + 1 and self.same[a[at_a]] == b[at_b]:
                    groups.append(f"{a[at_a]}|{b[at_b]}")
                    direct.append(a[at_a])
                else:
                    groups.append(f"{','.join(map(str, a[at_a:i]))}|{','.join(map(str, b[at_b:j]))}")
                    others.append(a[i - 1] << 32 | b[j - 1])
                at_a, at_b = i, j
        return Aligned(";".join(groups), array("i", direct).tobytes(), array("q", others).tobytes(), len(a), len(b))

    def texts(self, texts: list[str]) -> Iterator[Aligned | None]:
        """The groups of each text with a space before it, or none if its tokens' bytes differ from that."""
        units = [_UNIT.findall(" " + text) if self.divisible else [" " + text] for text in texts]
        new = [unit for unit in set(chain.from_iterable(units)) if unit not in self.spans]
        self.spans.learn(new, self.all_spans(new))
        for each in units:
            spans = [self.spans[unit] for unit in each]
            if None in spans:
                yield None
            else:
                groups, direct, others, n_a, n_b = zip(*spans, strict=True)
                yield Aligned(";".join(groups), b"".join(direct), b"".join(others), sum(n_a), sum(n_b))


@lru_cache(1)
def aligner_of(tokenizer: bytes, model: bytes) -> Aligner:
    """The aligner of two tokenizers; a Python worker keeps it, with the spans it knows, from task to task."""
    return Aligner(tokenizer, model)


# Characters of texts aligned at a time.
TEXT_GROUP = 1_000_000
# Characters of group texts returned at a time.
BATCH_TEXT = 8_000_000


def _lists(rows: list[bytes], dtype: str) -> pa.ListArray:
    """Numbers laid end to end in each row, as a list of each row."""
    values = np.frombuffer(b"".join(rows), dtype)
    return pa.ListArray.from_arrays((np.cumsum([0, *map(len, rows)]) // values.itemsize).astype(np.int32), values)


def _aligned_batches(batches: Iterator[pa.RecordBatch], tokenizer: bytes, model: bytes, digest: bool) -> Iterator[pa.RecordBatch]:
    aligner, nothing = aligner_of(tokenizer, model), Aligned("", b"", b"", 0, 0)
    ids, rows, held = [], [], 0

    def packed() -> pa.RecordBatch:
        groups, direct, others, n_a, n_b = zip(*rows, strict=True)
        direct, others = _lists(direct, "<i4"), _lists(others, "<i8")
        n_groups = np.diff(np.asarray(direct.offsets)) + np.diff(np.asarray(others.offsets))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *[pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)], pa.array(groups, pa.string()), direct, others],
            ["doc_id", "n_a", "n_b", "n_groups", "groups", "direct", "others"],
        )

    for group_ids, texts in text_groups(batches, TEXT_GROUP):
        for doc_id, text, found in zip(group_ids, texts, aligner.texts(texts), strict=True):
            found = (found if text else None) or nothing
            held += len(found.groups)
            if digest and found.groups:
                found = found._replace(groups=hashlib.sha256(found.groups.encode()).hexdigest())
            ids.append(doc_id)
            rows.append(found)
            if held > BATCH_TEXT:
                yield packed()
                ids, rows, held = [], [], 0
    if rows:
        yield packed()


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_tokens(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None, digest: bool = False) -> DataFrame:
    """Align each row of ``docs`` (doc_id, text): (doc_id, n_a, n_b, n_groups, groups, direct, others).

    ``groups`` lists ids as "a1,a2|b1;a3|b2,b3", or its lower-case SHA-256 sum with ``digest``.
    ``direct`` has A's id of each link between equal bytes, ``others`` the other links as
    A's id * 2 ** 32 + B's id.  A text is encoded with a space before it, and special tokens in it count as plain
    text.  A null or empty text has no tokens, nor has one that either side's tokens do not spell.
    The files default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    context = docs.sparkSession.sparkContext
    tokenizer = context.broadcast(_read(tokenizer_file, "byte_bpe_50k.json"))
    model = context.broadcast(_read(model_file, "piece_bpe_32k.model"))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _aligned_batches(batches, tokenizer.value, model.value, digest),
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, direct array<int>, others array<bigint>",
    )


# Rows whose links are looked up at a time, as that takes many times the memory of the links themselves.
SCORED_ROWS = 500


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The texts are aligned by now; the spans that this worker knows would take memory for nothing.
    aligner_of.cache_clear()
    for batch in batches:
        for k in range(0, batch.num_rows, SCORED_ROWS):
            yield batch.slice(k, SCORED_ROWS)


def _vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in _parts(batches):
        more = np.bincount(np.asarray(batch.column(0).flatten()), minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "links"])


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often each pair of ids is linked: ids of A with equal bytes and their counts, other pairs and theirs, both sorted."""
    direct = aligned.select("direct").mapInArrow(_vector_batches, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))
    others = aligned.select(F.explode("others").alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    tables = [counts.toArrow().sort_by("id") for counts in (direct, others)]
    return tuple(np.asarray(table[c].combine_chunks()) for table in tables for c in ("id", "links"))


def _sums(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """The sum of each list's values; ``values`` stand in the order of the flattened lists."""
    ends = np.append(0, np.cumsum(values))
    offsets = np.asarray(lists.offsets).astype(np.int64)
    return np.diff(ends[offsets - offsets[0]])


def _scored_batches(batches: Iterator[pa.RecordBatch], counts: tuple[np.ndarray, ...], best: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        totals = []
        for k, (lists, ids) in enumerate(zip(batch.columns[-2:], counts[::2], strict=True)):
            at = np.searchsorted(ids, np.asarray(lists.flatten()))
            totals.append([_sums(lists, best[k][at]), _sums(lists, counts[2 * k + 1][at])])
        n_best, count_sum = np.sum(totals, 0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(n_best), pa.array(count_sum)], [*batch.schema.names[:-2], "n_best", "count_sum"]
        )


def alignment_report(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How each text's tokens align, and how usual its links are in all of ``docs``.

    The columns are doc_id, n_a and n_b (tokens), n_groups, n_links, groups_sha256 (empty without tokens),
    n_best, the links whose pair is the most frequent of their id of B, ties included, and
    count_sum, the corpus-wide counts of its links added up.  Rows that repeat a document count
    each.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    aligned = scratch.write(aligned_tokens(docs, tokenizer_file, model_file, digest=True))
    with small_batches(spark):
        counts = link_counts(aligned)
    same = np.array(aligner_of(_read(tokenizer_file, "byte_bpe_50k.json"), _read(model_file, "piece_bpe_32k.model")).same)
    of_b = same[counts[0]], counts[2] & 0xFFFFFFFF
    highest = np.zeros(1 + max(x.max(initial=0) for x in of_b), np.int64)
    for ids, links in zip(of_b, counts[1::2], strict=True):
        np.maximum.at(highest, ids, links)
    best = tuple((links == highest[ids]).astype(np.int64) for ids, links in zip(of_b, counts[1::2], strict=True))
    shared = spark.sparkContext.broadcast((counts, best))
    scored = aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.col("groups").alias("groups_sha256"), "direct", "others"
    ).mapInArrow(
        lambda batches: _scored_batches(batches, *shared.value),
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint",
    )
    # Stored here, as a caller would read the long lists of links in larger batches.
    return scratch.write(scored)
