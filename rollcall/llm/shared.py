"""Helpers shared by the training-data operators: word arrays, labelled samples and stored intermediate results."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.common import checkpoint_root

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"


# Bits of the filter that leaves out rows before a join; its size never depends on the data.
FILTER_BITS = 1 << 26
# Results that a memo keeps, and the longest text that it keeps one for.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
# Rows that Python workers get at a time.  Spark's default, ten times as many, takes hundreds of MB where rows hold long texts.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Memo(dict):
    """Results of a function of words, so that a Python worker computes the common ones once.

    Its size is bounded: when it is full, it starts again from the ``fixed`` results.
    """

    def __init__(self, function: Callable[[str], Any], fixed: Mapping[str, Any] | None = None, most: int = REMEMBERED) -> None:
        super().__init__(fixed or {})
        self.function, self.fixed, self.most = function, fixed or {}, most

    def __missing__(self, word: str) -> Any:
        result = self.function(word)
        self.learn([word], [result])
        return result

    def learn(self, found: Iterable[str], results: Iterable[Any]) -> None:
        """Keep results that were computed elsewhere, but for those of very long words."""
        for word, result in zip(found, results, strict=True):
            if len(word) <= LONGEST_REMEMBERED:
                if len(self) >= self.most + len(self.fixed):
                    self.clear()
                    self.update(self.fixed)
                self[word] = result


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within hand at most ``BATCH_ROWS`` rows at a time to Python workers; the session's setting returns afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def text_groups(batches: Iterator[pa.RecordBatch], characters: int) -> Iterator[tuple[list[int | None], list[str]]]:
    """The ids and texts of batches, in groups of about so many characters; a null text is empty."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= characters:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_BREAKS[1:], " " * (len(WORD_BREAKS) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def folded_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; other letters keep their case."""
    return words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to: the CRC-32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with a label, as (text, label), chosen by a hash of their ids.

    Labels that are null, or whose document is missing, are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _passing(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = np.asarray(batch.column(0))
        batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
        yield batch.select(range(1, batch.num_columns))


def likely_matches(df: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose key may occur in ``others``: all that do, and few others.

    Used before joining a large table with a much smaller one, so that the join does
    not shuffle rows without a match.  The filter has a fixed size; when ``others`` is
    huge it lets most rows pass, and the join that follows decides.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    held = others.select(place.alias("place")).groupBy(F.floor(F.col("place") / 8).alias("byte"))
    held = held.agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("place") % 8).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[np.asarray(held["byte"])] = np.asarray(held["bits"])
    shared = df.sparkSession.sparkContext.broadcast(bits)
    return df.select(place.alias("filter_place"), "*").mapInArrow(lambda batches: _passing(batches, shared.value), df.schema)


class Scratch:
    """Tables written to the shared folder to cut lineage, so that lost executors cost little repeated work."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
        self.written: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read from storage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with small_batches(self.spark):
            df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        # The table is kept with its path: while it lives, no other object can have its id.
        self.written[id(stored)] = stored, path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that this object wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.written.pop(id(stored))[1])
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
