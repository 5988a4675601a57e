"""Centroid clustering against comparing every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from shelfwise.llm import orchard_clusters

VECTORS = "vec_id long, embedding array<float>, cluster string"


def brute_force(vectors, clusters, rounds, seed=3):
    """Number, squared distance and centroid of each usable vector's cluster."""
    rows = [(i, [math.floor(float(np.float32(x)) * 1024) for x in v]) for i, v in vectors]
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(rows, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, d, centroids[k]) for (i, _), (d, k) in zip(rows, assign())}


@pytest.mark.parametrize("clusters", [1, 5, 8])
def test_clusters_match_brute_force(spark, clusters):
    r = np.random.default_rng(clusters)
    centres = r.standard_normal((6, 4))
    vectors = [(i, (centres[i % 6] + 0.3 * r.standard_normal(4)).tolist()) for i in range(200)]
    vectors += [(i, [0.0, 0.0, 0.0, 0.0]) for i in range(200, 230)]  # many equal vectors
    odd = [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 0.0, 0.0]), (904, [float("nan")] * 4), (905, [float("inf"), 0.0, 0.0, 0.0]), (906, [1e30] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], VECTORS).repartition(5)
    found = {x.vec_id: x for x in orchard_clusters.cluster_vectors(table, clusters, 6, 4).collect()}
    want = brute_force(vectors, clusters, 6)
    assert {i: (x.cluster, x.distance, x.centroid) for i, x in found.items()} == want
    for x in found.values():
        assert x.cluster_inertia == sum(d for k, d, _ in want.values() if k == x.cluster)
        assert x.inertia == sum(d for _, d, _ in want.values())


def test_ties_go_to_the_smaller_number():
    # made-up lattice points: many lie midway between centroids, also at exactly twice the current distance
    rows = np.array([(x, y) for x in range(-6, 7) for y in range(-6, 7)])
    centroids = np.array([(4, 0), (-4, 0), (0, 4), (0, -4), (0, 0), (4, 0), (2, 2)])
    cluster, distance = orchard_clusters.nearest(rows, centroids)
    every = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_little_or_no_input(spark):
    few = spark.createDataFrame([(7, [1.0] * 4, "x"), (7, [1.0] * 4, "x"), (None, [2.0] * 4, "x")], VECTORS)
    found = orchard_clusters.cluster_vectors(few, 8, 10, 4)
    # the row without an id draws the first of two equal centroids away from the other rows
    assert sorted((x.vec_id or 0, x.cluster, x.distance) for x in found.collect()) == [(0, 0, 0), (7, 1, 0), (7, 1, 0)]
    none = orchard_clusters.cluster_vectors(few.limit(0), 8, 10, 4)
    assert none.count() == 0 and none.schema.simpleString() == found.schema.simpleString()
