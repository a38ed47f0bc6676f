import math
from collections import Counter, defaultdict

from rollcall.llm.mixing import source_mixture, with_source_weights
from tests.llm.texts import ODD, documents


def corpus(spark):
    rows = [(k, "w " * 10, "big") for k in range(800)] + [(1000 + k, "w " * 10, "mid") for k in range(160)]
    return documents(spark, [*rows, *[(2000 + k, "w " * 10, None) for k in range(40)]])


def tokens_by_source(found):
    tokens = defaultdict(int)
    for r in found:
        tokens[r.source] += r.tokens
    return tokens


def test_repetition_limit(spark):
    found = source_mixture(corpus(spark), max_repeats=4).collect()
    tokens, copies = tokens_by_source(found), Counter(r.doc_id for r in found)
    assert tokens["big"] == 8000 and set(copies[k] for k in range(800)) == {1}
    assert abs(tokens[None] - 4 * 400) <= 20
    assert len(copies) == 1000 and max(copies.values()) - min(copies[k] for k in range(2000, 2040)) <= 1
    # One exponent gives all weights: ln(repeats) is linear in ln(share).
    slope = math.log(tokens["mid"] / 1600) / math.log(800 / 160)
    assert abs(slope - math.log(4) / math.log(800 / 40)) < 0.03
    assert len({(r.doc_id, r.copy) for r in found}) == len(found)
    assert all(0 <= r.position <= 1.01 for r in found)


def test_entropy_and_budget(spark):
    tokens = tokens_by_source(source_mixture(corpus(spark), min_entropy=1.0, budget=6000).collect())
    total = sum(tokens.values())
    assert abs(total - 6000) <= 40
    assert abs(-sum(t / total * math.log(t / total) for t in tokens.values()) - 1.0) < 0.02


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    mixture = with_source_weights(docs)
    assert mixture.columns == docs.columns and mixture.count() == len(ODD)
    assert source_mixture(documents(spark, [])).count() == 0
    assert source_mixture(documents(spark, [(1, None, "a"), (2, "", None)])).count() == 2
