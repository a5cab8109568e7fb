"""Clustering in whole numbers, against the same in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from paddock.llm import clustering


def _plain(rows, clusters: int, rounds: int, width: int, scale: int, seed: int) -> list[tuple]:
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [tuple(sum(column) // len(g) for column in zip(*g)) if g else c for g, c in zip(groups, centroids)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, own in placed if own == c) for c in range(len(centroids))]
    return [(i, own, d, inertia[own], sum(inertia), hashlib.sha256(",".join(map(str, centroids[own])).encode()).hexdigest())
            for i, d, own in placed]


@pytest.mark.parametrize("n, clusters", [(200, 7), (3, 7), (0, 7)])
def test_clusters_equal_plain_ones(spark, n, clusters):
    """Made-up vectors with ties, repeated rows, nulls and wrong widths."""
    rng = random.Random(n)
    rows = [(i, [rng.randint(-9, 9) / 4 for _ in range(4)]) for i in range(n)]
    if n > 100:
        rows += [*rows[:20], (None, [0.5] * 4), *((900 + i, [1.0] * 4) for i in range(30)), (1 << 60, [-1000.25] * 4)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0, None, 1.0, 1.0]), (504, [1.0, float("nan"), 1.0, 1.0]),
             (505, [1.0, float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(3)
    got = clustering.cluster_vectors(table, clusters, rounds=3, width=4, scale=256, seed=2)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_plain(rows, clusters, 3, 4, 256, 2), key=repr)


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [1e18] * 4)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="a scaled component is"):
        clustering.cluster_vectors(table, width=4)
