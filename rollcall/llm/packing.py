"""Token packing: cut documents into pieces and fill training sequences of fixed length with them.

Pieces of equal length are interchangeable, so the packing is planned on the number
of pieces of each length alone.  That table has as many rows as a sequence has
tokens, whatever the size of the corpus.  Spark then ranks the pieces of each length and
looks up each rank's place in the plan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.shared import REMEMBERED, Memo, Scratch

# White space as the tokenizer's split pattern means it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Spans that the tokenizer never joins: a Latin word before a mark other than an apostrophe or before
# white space, any other run of characters, each with one space before it, or white space between words.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_CHUNK = re.compile(f" ?[{_LATIN}]++(?=[!-&(-/:-@{SPACE}|]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# Pieces ranked together.
RANKED = 50_000
# Chunks whose ids a worker keeps for packing; each takes about 300 bytes.
KEPT_CHUNKS = 1_500_000
# Chunks whose ids a task knows that lets them go at its end; common ones are soon known again after a new start.
CHUNKS = 100_000
# Bytes of token ids returned at a time.
BATCH_BYTES = 2_000_000


class ByteIds:
    """Token ids of texts as little-endian 32-bit numbers; common chunks are encoded once."""

    def __init__(self, tokenizer: bytes, most: int = REMEMBERED) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks = Memo(self.whole, most=most)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.whole(text)
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))


@lru_cache(1)
def byte_ids(tokenizer: bytes, most: int = REMEMBERED) -> ByteIds:
    """The encoder of a tokenizer; a Python worker keeps it, with the chunks it knows, from task to task."""
    return ByteIds(tokenizer, most)


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer: bytes, length: int, end_id: int, keep: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = byte_ids(tokenizer, KEPT_CHUNKS) if keep else ByteIds(tokenizer, CHUNKS), np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encoder.of(text.as_py() or "") + end
            n = len(ids) // 4
            cuts = [0, *range(n % length or length, n + 1, length)]
            rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            held += len(ids)
            if held > BATCH_BYTES:
                yield packed(rows)
                rows, held = [], 0
    if rows:
        yield packed(rows)


def token_pieces(docs: DataFrame, length: int = 2048, end_id: int = 0, tokenizer_file: str | None = None, keep: bool = True) -> DataFrame:
    """Cut each document into pieces of at most ``length`` tokens: (doc_id, piece, start, length, ids).

    ``ids`` holds little-endian unsigned 32-bit token ids; ``end_id`` closes each
    document.  Only documents of more than ``length`` tokens are cut; their first piece takes
    the remainder and may be shorter.  A null text counts as empty and gives one piece
    with the closing id.  ``tokenizer_file`` defaults to byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names.

    With ``keep``, Python workers remember the ids of common words from task to task.  That takes
    up to 450 MB in each; without it, a job with other stages leaves them more memory, but encodes slower.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _piece_batches(batches, tokenizer.value, length, end_id, keep),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for ``counts`` pieces by length; each length is between 1 and ``capacity``.

    A bin is filled greedily with the longest piece that still fits.  Then two
    unpacked pieces replace its shortest one as long as they fill the widened gap
    more tightly.  The bin is repeated while the pieces for it last.

    Returns runs (length, first_rank, pieces, per_bin, first_bin, offset): the pieces of
    that length from first_rank on go to bins first_bin, first_bin + 1, ..., with
    per_bin pieces in each from the given offset on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    used, plan, bins = np.zeros(capacity + 1, np.int64), [], 0
    sizes = np.arange(capacity + 1)
    while left.any():
        free, gap, content = left.copy(), capacity, {}
        while gap and len(fits := np.flatnonzero(free[: gap + 1])):
            size = int(fits[-1])
            n = min(int(free[size]), gap // size)
            content[size] = content.get(size, 0) + n
            free[size] -= n
            gap -= n * size
        while gap:
            shortest = min(content)
            room = gap + shortest
            longest = np.maximum.accumulate(np.where(free[: room + 1] > 0, sizes[: room + 1], 0))
            first = np.flatnonzero(free[: room + 1])
            second = longest[room - first]
            # Two of one length need two such pieces; otherwise the next shorter one is taken.
            alone = (second == first) & (free[first] < 2)
            second[alone] = longest[np.maximum(first[alone] - 1, 0)]
            both = np.where(second > 0, first + second, 0)
            if not len(both) or both.max() <= shortest:
                break
            a, b = int(first[both.argmax()]), int(second[both.argmax()])
            content[shortest] -= 1
            free[shortest] += 1
            if not content[shortest]:
                del content[shortest]
            for size in (a, b):
                content[size] = content.get(size, 0) + 1
                free[size] -= 1
            gap = room - a - b
        times = min(int(left[size]) // n for size, n in content.items())
        offset = 0
        for size, n in sorted(content.items(), reverse=True):
            plan.append((size, int(used[size]), times * n, n, bins, offset))
            used[size] += times * n
            left[size] -= times * n
            offset += n * size
        bins += times
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any further columns).

    Pieces in one sequence follow each other without gaps from offset 0.  Repeated
    rows are packed each on their own.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = Scratch(spark).write(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        best_two_fit(counts, capacity),
        "length bigint, first_rank bigint, pieces bigint, per_bin bigint, first_bin bigint, first_offset bigint",
    )
    shards = 1 + sum(counts.values()) // RANKED
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = (
        dealt.groupBy("length", "shard")
        .count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("shard", "length").orderBy(*[c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns])
    ranked = (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(before, ["shard", "length"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < first_rank + pieces")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[F.col(c) for c in pieces.columns],
        (F.col("first_bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_bin") * F.col("length")).alias("offset"),
    )


def packed_digests(docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None, keep: bool = True) -> DataFrame:
    """Pack ``docs`` and describe each piece: its span, the CRC-32 of its ids, its sequence and offset.

    ``keep`` is explained at ``token_pieces``.
    """
    pieces = token_pieces(docs, capacity, tokenizer_file=tokenizer_file, keep=keep)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, capacity)
