"""Token files: the ids of a corpus in as few bits as its vocabulary needs, ready for random access.

A file holds consecutive documents:

    magic "RCTOKENS", then eight unsigned 64-bit numbers: bits of an id, ids of a block, documents,
        ids, blocks, the file's place (partition, number in it) and one spare
    doc_id of each document; -1 stands for one without an id, which the next table tells apart
    place of each document's first id and of the end, times two, plus one if it has no doc_id
    byte offset of each block and of the end, counted from the start of the file
    the blocks: ids one after another, lowest bit first, each block starting at a whole byte

All numbers are little-endian and 64 bits wide.  A line feed closes the file.  Spark
writes the files, so they can lie in any store that it reaches, and a task that is run
again leaves no half-written file behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.packing import byte_ids
from rollcall.llm.shared import small_batches

MAGIC = b"RCTOKENS"
# Ids of a block; a multiple of 8, so that only the last block has spare bits.
BLOCK_IDS = 1 << 16
# Ids from which on a file is closed.
FILE_IDS = 1 << 24


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 ** ``bits`` in that many bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes | memoryview, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", count, 2 * first).astype("<u4")
    at = (first + np.arange(count, dtype=np.int64)) * bits
    begin = int(first * bits // 8)
    data = np.frombuffer(packed, np.uint8)[begin : (first + count) * bits // 8 + 1]
    data = np.append(data, np.zeros(8, np.uint8))
    # The eight bytes from each one on, as a number; an id and its shift take 39 bits at most.
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    ids = windows[at // 8 - begin] >> (at % 8).astype(np.uint64)
    return (ids & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenFile:
    """A token file in memory, mapped or loaded; reads only the blocks that a request touches."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.data = memoryview(data)
        if self.data[:8] != MAGIC:
            raise ValueError("not a token file")
        head = np.frombuffer(self.data, "<u8", 8, 8)
        self.bits, self.block_ids, documents, self.ids, blocks, *place, _ = (int(x) for x in head)
        self.place = tuple(place)
        self.doc_ids = np.frombuffer(self.data, "<i8", documents, 72)
        ends = np.frombuffer(self.data, "<i8", documents + 1, 72 + 8 * documents)
        self.starts, self.nameless = ends >> 1, (ends[:-1] & 1).astype(bool)
        self.offsets = np.frombuffer(self.data, "<i8", blocks + 1, 80 + 16 * documents)

    def read(self, first: int, count: int) -> np.ndarray:
        """``count`` ids of the file from the ``first`` on."""
        parts = [np.zeros(0, "<u4")]
        for block in range(first // self.block_ids, -(-(first + count) // self.block_ids)):
            begin = max(first - block * self.block_ids, 0)
            end = min(first + count - block * self.block_ids, self.block_ids)
            parts.append(unpack_ids(self.data[self.offsets[block] : self.offsets[block + 1]], self.bits, begin, end - begin))
        return np.concatenate(parts)

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, by its number in the file."""
        return self.read(int(self.starts[number]), int(self.starts[number + 1] - self.starts[number]))


def token_file(doc_ids: list[int | None], ids: list[bytes], bits: int, place: tuple[int, int]) -> bytes:
    """The content of a token file; ``ids`` holds each document's ids as unsigned 32-bit numbers."""
    starts = np.cumsum([0, *[len(x) // 4 for x in ids]]) * 2
    starts[:-1] += [doc_id is None for doc_id in doc_ids]
    every = np.frombuffer(b"".join(ids), "<u4")
    blocks = [pack_ids(every[k : k + BLOCK_IDS], bits) for k in range(0, len(every), BLOCK_IDS)]
    head = [bits, BLOCK_IDS, len(doc_ids), len(every), len(blocks), *place, 0]
    first = 80 + 16 * len(doc_ids) + 8 * (len(blocks) + 1)
    offsets = first + np.cumsum([0, *[len(block) for block in blocks]])
    tables = [head, [-1 if doc_id is None else doc_id for doc_id in doc_ids], starts, offsets]
    return b"".join([MAGIC, *[np.array(table, "<i8").tobytes() for table in tables], *blocks])


def _file_batches(batches: Iterator[pa.RecordBatch], tokenizer: bytes, end_id: int, file_ids: int) -> Iterator[pa.RecordBatch]:
    encoder, end = byte_ids(tokenizer), np.array([end_id], "<u4").tobytes()
    bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
    partition, written = TaskContext.get().partitionId(), 0
    doc_ids, ids, held = [], [], 0

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([token_file(doc_ids, ids, bits, (partition, written))], pa.binary())], ["value"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            doc_ids.append(doc_id)
            ids.append(encoder.of(text.as_py() or "") + end)
            held += len(ids[-1]) // 4
            if held >= file_ids:
                yield closed()
                doc_ids, ids, held, written = [], [], 0, written + 1
    if doc_ids:
        yield closed()


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer_file: str | None = None, file_ids: int = FILE_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write token files to the new folder ``path``, by ascending doc_id.

    ``end_id`` closes each document.  A null text counts as empty.  Documents without a doc_id
    come first; rows that repeat a doc_id follow each other.  A file ends with the
    document that fills it to ``file_ids`` ids, so documents are never divided.  An empty table gives
    an empty folder.  ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(lambda batches: _file_batches(batches, tokenizer.value, end_id, file_ids), "value binary")
    # The text writer stores a row's bytes as they are.
    with small_batches(docs.sparkSession):
        files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def _document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["partition", "number", "doc_id", "place", "n_tokens", "ids"]
    for batch in batches:
        for content in batch.column(0):
            file = TokenFile(content.as_buffer())
            # Documents are returned about one block's ids at a time.
            cuts = np.unique(np.searchsorted(file.starts, np.arange(0, file.ids, file.block_ids)))
            for a, b in zip(cuts, [*cuts[1:], len(file.doc_ids)], strict=True):
                starts = file.starts[a : b + 1]
                ids = file.read(int(starts[0]), int(starts[-1] - starts[0])).tobytes()
                ends = pa.py_buffer(((starts - starts[0]) * 4).astype("<i8").tobytes())
                packed = pa.Array.from_buffers(pa.large_binary(), int(b - a), [None, ends, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        *[pa.array(np.full(b - a, place)) for place in file.place],
                        pa.array(file.doc_ids[a:b], mask=file.nameless[a:b]),
                        pa.array(starts[:-1]),
                        pa.array(np.diff(starts)),
                        packed.cast(pa.binary()),
                    ],
                    names,
                )


def _size_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, 8)
        yield pa.RecordBatch.from_arrays([pa.array(heads[:, k]) for k in (5, 6, 3)], ["partition", "number", "held"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document in the token files of a folder.

    ``start`` counts the ids of all documents before it, ``ids`` holds its ids as
    little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    sizes = stored.select(F.substring("content", 9, 64).alias("head")).mapInArrow(_size_batches, "partition bigint, number bigint, held bigint")
    # One row for each file: the files are large, so that these rows are few enough to be sent to every task.
    before = F.sum("held").over(Window.orderBy("partition", "number")) - F.col("held")
    files = sizes.select("partition", "number", before.alias("before"))
    documents = stored.select("content").mapInArrow(
        _document_batches, "partition bigint, number bigint, doc_id bigint, place bigint, n_tokens bigint, ids binary"
    )
    return documents.join(F.broadcast(files), ["partition", "number"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def stored_token_digests(docs: DataFrame, path: str, end_id: int = 0, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and describe each document as read back: its place, length and the CRC-32 of its ids."""
    write_token_files(docs, path, end_id, tokenizer_file)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
