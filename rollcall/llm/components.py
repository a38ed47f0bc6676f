"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import Scratch

# Links that a task connects at a time.
LINKS_AT_A_TIME = 500_000


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the smallest that the task's links lead to, some at a time; they connect the same nodes."""
    held, count = [], 0
    for batch in batches:
        held.append(np.stack([np.asarray(column) for column in batch.columns]))
        count += batch.num_rows
        if count >= LINKS_AT_A_TIME:
            yield _to_smallest(np.concatenate(held, 1))
            held, count = [], 0
    if count:
        yield _to_smallest(np.concatenate(held, 1))


def _to_smallest(links: np.ndarray) -> pa.RecordBatch:
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(links.shape)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["high", "low"])


def _is_finished(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    parents = links.select(F.col("low").alias("high")).distinct()
    deep = links.join(parents, "high", "left_semi").select(F.lit(1)).limit(1)
    several = links.groupBy("high").count().where("count > 1").select(F.lit(1)).limit(1)
    return deep.union(several).isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for each linked node; the component is its smallest node.

    ``links`` has columns a and b.  Links to oneself and links with a null end
    count for nothing.  Every task first shortens the paths among its own links, so
    a small graph is soon done.  Each round then hangs the larger neighbours of every node, then
    the smaller ones, on the smallest neighbour; the number of rounds grows with
    the logarithm of the longest path.  No neighbourhood is gathered in one place.
    """
    schema = "high bigint, low bigint"
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = scratch.write(links.mapInArrow(_shortened, schema))
    while not _is_finished(links):
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("lowest"))
        large = (
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
            .join(lowest.withColumnRenamed("high", "node"), "node")
            .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = (
            large.join(lowest, "high")
            .where("low != lowest")
            .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        )
        done, links = links, scratch.write(small.union(lowest).distinct().mapInArrow(_shortened, schema))
        scratch.drop(done)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
