import numpy as np

from rollcall.llm import vector_dedup
from rollcall.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, kept string"


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 32))
    vectors = [c + rng.standard_normal(32) * s for c in centres for s in (0, 0, 0.02, 0.05, 0.1, 0.1, 0.2, 0.25)]
    vectors = np.array(vectors, np.float32)
    monkeypatch.setattr(vector_dedup, "TILE", 3)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    counts = linked.sum(1) - 1
    got = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
    assert (got <= counts).all()
    assert got.sum() >= 0.97 * counts.sum()
    assert sum(r.kept for r in found) == len({r.component_id for r in found})


def test_vectors_without_a_direction_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 1.0]), (8, [2.0, 2.0]), (8, [1.0, 1.0]), (9, [1.0, 1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 2, 7), (8, 2, 7), (8, 2, 7), (9, 0, 9)
    ]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
