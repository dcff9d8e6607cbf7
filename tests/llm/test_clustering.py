"""Clusters against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from gridpulse.llm.clustering import cluster_vectors


def plain_clusters(rows, length, k, rounds):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and len(v) == length and None not in v and all(map(math.isfinite, v))}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        placed = {i: nearest(v) for i, v in kept.items()}
        for c in range(len(centroids)):
            own = [kept[i] for i in kept if placed[i] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    placed = {i: (c := nearest(v), distance(v, centroids[c])) for i, v in kept.items()}
    total = lambda c: sum(d for own, d in placed.values() if c in (None, own))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, total(c), total(None), digest(c)) for i, (c, d) in placed.items())


def test_clusters_match_plain_arithmetic(spark):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    vectors = [[x + draw.gauss(0, 0.5) for x in draw.choice(centres)] for _ in range(300)]
    odd = [None, [], [0.5] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [0.0] * 12, [900.0] * 12, *vectors[:20]]
    rows = list(enumerate(vectors + odd))
    frame = spark.createDataFrame([(i, v, "x", 7) for i, v in rows], "vec_id long, embedding array<double>, cells string, cluster int")
    for k, rounds in ((8, 6), (3, 0)):
        found = cluster_vectors(frame.repartition(3), k=k, rounds=rounds, length=12)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 12, k, rounds)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    found = cluster_vectors(spark.createDataFrame([(None, [1e30, 0.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (1, [1.0, 2.0])], schema), length=2).collect()
    assert [(r.cluster, r.distance) for r in found] == [(0, 0)] * 3
