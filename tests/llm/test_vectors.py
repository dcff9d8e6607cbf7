"""Vector deduplication against all pairs in double precision."""

from __future__ import annotations

import numpy as np

from gridpulse.llm import vector_dedup


def test_very_small_and_very_large_vectors_are_linked(spark):
    rows = [(i, [3.0 * size, -4.0 * size]) for i, size in enumerate((1e-300, 1e-200, 1.0, 1e200, 1e307))] + [(9, [4.0, 3.0])]
    for few in (rows, rows[:0]):
        found = vector_dedup.group_similar_vectors(spark.createDataFrame(few, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
        assert [(r.vec_id, r.n_links, r.component_id) for r in found] == [(i, 0 if i == 9 else 4, 9 if i == 9 else 0) for i, _ in few]


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    monkeypatch.setattr(vector_dedup, "LEAST_BLOCK", 20)
    numbers = np.random.default_rng(2)
    centres = numbers.normal(size=(12, 16))
    vectors = [list(map(float, (c + numbers.normal(size=16) * s).astype(np.float32))) for c in centres for s in (0, 0.1, 0.2, 0.25, 0.3, 0.35, 0.4)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, vectors[0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    matrix = np.array([v if v and None not in v and np.isfinite(v).all() and any(v) else [0.0] * 16 for _, v, _ in rows])
    norms = np.linalg.norm(matrix, axis=1)
    links = (matrix @ matrix.T >= 0.95 * np.outer(norms, norms)) & np.outer(norms > 0, norms > 0)
    np.fill_diagonal(links, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.array([min(least[i], *least[links[i]]) if links[i].any() else least[i] for i in range(len(rows))])
    found = vector_dedup.group_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node long")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(int(n), int(c)) for n, c in zip(links.sum(axis=1), least)]
