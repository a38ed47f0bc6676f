import random

import numpy as np

from rollcall.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.texts import ODD, documents


def all_runs(words, least=12):
    """Every run, by following each diagonal word by word."""
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        at = lag
        while at < n:
            start = at
            while at < n and words[at] == words[at - lag]:
                at += 1
            stretch = (start - lag, at - start + lag)
            if stretch[1] >= max(least, 2 * lag):
                found.setdefault(stretch, lag)
            at += at == start
    return sorted((*stretch, lag) for stretch, lag in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        words += [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(1, 40))] * rng.randint(1, 4)
    return words


def test_runs_equal_those_of_every_diagonal():
    rng = random.Random(4)
    for _ in range(400):
        words = repetitive(rng)
        codes = np.array([int(w) for w in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        assert sorted(map(tuple, find_runs(codes, len(words)).tolist())) == all_runs(words)


def test_documents_of_a_batch_stay_apart(spark):
    rng = random.Random(5)
    texts = {k: repetitive(rng) for k in range(200)}
    rows = periodic_runs(documents(spark, [(k, "\t".join(words)) for k, words in texts.items()]).coalesce(1)).collect()
    for row in rows:
        assert sorted(map(tuple, row.runs)) == all_runs(texts[row.doc_id])


def test_only_the_first_period_is_kept(spark):
    song = "so we sing " + "la la lo " * 5 + "and rest"
    [row] = run_digests(documents(spark, [(1, song)])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 3, 15, 3, 5000)
    assert periodic_runs(documents(spark, [(1, song)])).first().collapsed == "so we sing la la lo and rest"


def test_odd_rows(spark):
    rows = {(r.doc_id, r.n_runs, r.length) for r in run_digests(documents(spark, ODD)).collect()}
    assert rows == {(None, 0, None), *((k, 0, None) for k in range(901, 906)), (906, 1, 60_000)}
    assert run_digests(documents(spark, [])).count() == 0
