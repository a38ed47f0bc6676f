"""Made-up texts for the tests of the training-data operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id bigint, text string, source string, component_id string, words string"


def sentence(rng: random.Random, n: int, letters: str = "aeioulnrst") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text[, source]) with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "a", "x", "y") for r in rows], COLUMNS)


ODD = [(None, "a text without an id"), (901, None), (902, ""), (903, " \t\n"), (904, "one"), (905, "same same"), (905, "same same"), (906, "é😀 ß " * 30_000)]
