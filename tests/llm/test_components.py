import random

import numpy as np
import pyarrow as pa

from rollcall.llm import components
from rollcall.llm.components import connected_components
from rollcall.llm.shared import Scratch


class CountingScratch(Scratch):
    tables = 0

    def write(self, df):
        self.tables += 1
        return super().write(df)


def smallest_reachable(links):
    lowest = {node: node for link in links for node in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_a_long_path_is_stored_a_few_times_only(spark):
    path = list(range(100, 300))
    random.Random(2).shuffle(path)
    scratch = CountingScratch(spark)
    links = spark.createDataFrame([*zip(path, path[1:], strict=False), (7, 7), (None, 8), (9, 5)], "a bigint, b bigint")
    found = connected_components(links.coalesce(1), scratch).collect()
    assert sorted(map(tuple, found)) == [(5, 5), (9, 5), *[(k, 100) for k in range(100, 300)]]
    assert scratch.tables <= 2


def test_components_of_links_that_several_tasks_hold(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7), Scratch(spark)).collect()
    assert sorted(map(tuple, found)) == sorted(smallest_reachable(links).items())


def test_shortened_links_connect_the_same_nodes(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_A_TIME", 20)
    rng = np.random.default_rng(6)
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in rng.integers(0, 200, (2, 15))], ["high", "low"]) for _ in range(9)]
    pairs = lambda found: [pair for b in found for pair in zip(*(c.to_pylist() for c in b.columns), strict=True)]
    before, after = pairs(batches), pairs(components._shortened(iter(batches)))
    assert len(after) < len(before)
    reached = smallest_reachable(after)
    assert {node: reached.get(node, node) for link in before for node in link} == smallest_reachable(before)
