"""Near-duplicate search among embeddings by Euclidean locality-sensitive hashing.

Each table projects the normalised vectors on a few random directions and rounds
the results; vectors that agree on all of them share a bucket.  Exact cosines
are taken within buckets only, as matrix products over tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.ngram_join import by_tile, into_tiles, spanning_links
from rollcall.llm.shared import Scratch

# Vectors on each side of a tile.
TILE = 1024


def _bucket_batches(batches: Iterator[pa.RecordBatch], tables: int, projections: int, width: float, seed: int) -> Iterator[pa.RecordBatch]:
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    scramble = np.random.default_rng(seed).integers(1, 1 << 62, projections, dtype=np.int64) | 1
    for batch in batches:
        lists = batch.column(1)
        sizes = np.diff(np.asarray(lists.offsets))
        starts = np.asarray(lists.offsets)[:-1]
        for size in np.unique(sizes[sizes > 0]).tolist():
            if size not in planes:
                rng = np.random.default_rng([seed, size])
                planes[size] = rng.standard_normal((size, tables * projections)), rng.uniform(0, width, tables * projections)
            at = np.flatnonzero(sizes == size)
            vectors = np.asarray(lists.values)[starts[at][:, None] + np.arange(size)].astype(np.float64)
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            direction, shift = planes[size]
            cells = np.floor((vectors @ direction + shift) / width).astype(np.int64).reshape(len(at), tables, projections)
            buckets = (cells * scramble).sum(2) ^ (np.arange(tables) * 0x9E3779B97F4A7C1 + size)
            ends = np.arange(0, buckets.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.ListArray.from_arrays(ends, buckets.ravel())],
                ["vector_key", "embedding", "buckets"],
            )


def _cosine_batches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for tile in by_tile(batches, 3):
        tile = tile.combine_chunks()
        keys, part, copies = (np.asarray(tile[c]) for c in ("vector_key", "part", "copies"))
        bucket, row, column = (tile[c][0].as_py() for c in ("bucket", "tile_row", "tile_column"))
        vectors = np.asarray(tile["embedding"].combine_chunks().flatten(), np.float64).reshape(len(keys), -1)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        buckets = np.asarray(tile["buckets"].combine_chunks().flatten()).reshape(len(keys), -1)
        table = int(np.flatnonzero(buckets[0] == bucket)[0])
        a, b = np.flatnonzero(part == row), np.flatnonzero(part == column)
        linked = vectors[a] @ vectors[b].T >= least
        if row == column:
            np.fill_diagonal(linked, False)
        # Each pair counts in the first table that brings it together.
        for earlier in range(table):
            if not linked.any():
                break
            linked &= buckets[a, earlier][:, None] != buckets[b, earlier]
        high, low = spanning_links(linked, keys[a], keys[b])
        counted = [(keys[a], linked @ copies[b])] + [(keys[b], copies[a] @ linked)] * (row != column)
        nodes = np.concatenate([k[n > 0] for k, n in counted] + [high])
        others = np.concatenate([np.full(len(nodes) - len(high), -1), low])
        links = np.concatenate([n[n > 0] for _, n in counted] + [np.zeros(len(high), np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(others, mask=np.arange(len(nodes)) < len(nodes) - len(high)), pa.array(links.astype(np.int64))],
            ["a", "b", "n_links"],
        )


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.95, tables: int = 24, projections: int = 8, width: float = 1.2, seed: int = 11
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of at least ``least`` are linked, if a table brings them
    together; no link is below it.  n_links counts the other vectors linked directly,
    component_id is the smallest vec_id that links lead to, and the row with that
    id is kept.  Equal vectors are compared once and counted each.

    Vectors that are null, empty, zero or hold null or non-finite numbers have no
    links, nor have vectors of different lengths with one another.  Rows that
    repeat a vec_id count as separate vectors.  Other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("vector_key"))
    distinct = rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = scratch.write(distinct)
    hashed = distinct.select("vector_key", "embedding").mapInArrow(
        lambda batches: _bucket_batches(batches, tables, projections, width, seed),
        "vector_key bigint, embedding array<{}>, buckets array<bigint>".format(distinct.schema["embedding"].dataType.elementType.simpleString()),
    )
    hashed = scratch.write(hashed)
    each = hashed.select("vector_key", F.explode("buckets").alias("bucket"))
    sizes = each.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    members = each.join(sizes, "bucket").join(hashed, "vector_key").join(distinct.select("vector_key", "copies"), "vector_key")
    members = members.select("bucket", "vector_key", "embedding", "buckets", "copies", "held")
    tiles = into_tiles(members, "bucket", "vector_key", F.ceil(F.col("held") / TILE).cast("int")).drop("held")
    found = scratch.write(
        tiles.repartition("bucket", "tile_row", "tile_column")
        .sortWithinPartitions("bucket", "tile_row", "tile_column")
        .mapInArrow(lambda batches: _cosine_batches(batches, least), "a bigint, b bigint, n_links bigint")
    )
    links = found.groupBy("a").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("a", "vector_key")
    groups = connected_components(found.where("b is not null").select("a", "b"), scratch).withColumnRenamed("node", "vector_key")
    named = (
        distinct.select("vector_key", "copies", "first_id")
        .join(links, "vector_key", "left")
        .join(groups, "vector_key", "left")
        .withColumn("component", F.coalesce("component", "vector_key"))
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select(
        "vector_key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = rows.drop("embedding").join(named, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
