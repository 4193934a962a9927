"""Clusters against a plain version that measures every centroid."""

import hashlib
import math

import numpy as np
import pytest

from storeledger.llm.clustering import CentroidLists, cluster_report

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def _plain(rows):
    """Rows ``(id, vector)`` as the report should give them."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:16]]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances)))
        return found

    for _ in range(3):
        members = {}
        for (_, v), (_, c, _) in zip(kept, assign(), strict=True):
            members.setdefault(c, []).append(v)
        for c, vectors in members.items():
            centroids[c] = [sum(column) // len(vectors) for column in zip(*vectors, strict=True)]
    final = assign()
    inertia = {}
    for _, c, d in final:
        inertia[c] = inertia.get(c, 0) + d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in final)


def _written(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("count", [0, 5, 300])
def test_clusters_equal_a_full_search(spark, scratch, count):
    rng = np.random.default_rng(count)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(0, 0.3, (count, 64))]
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(vectors[:2] * 2)]  # equal vectors
    odd = [(2000, None, 1, ""), (2001, [0.0] * 63, 1, ""), (2002, [None] + [0.0] * 63, 1, ""),
           (2003, [float("nan")] * 64, 1, ""), (2004, [float("-inf")] + [0.0] * 63, 1, ""), (2005, [], 1, "")]
    got = cluster_report(spark, _written(spark, scratch, rows + odd)).collect()
    assert sorted(map(tuple, got)) == _plain([(r[0], r[1]) for r in rows])


def test_ties_go_to_the_smaller_number():
    lists = CentroidLists(np.array([[4, 0], [0, 4], [0, 0], [0, 0]]))
    number, distance = lists.nearest(np.array([[2, 2], [0, 0], [9, 0], [0, 2]]))
    assert number.tolist() == [0, 2, 0, 1]
    assert distance.tolist() == [8, 0, 25, 4]


def test_walk_agrees_with_all_distances():
    rng = np.random.default_rng(7)
    centroids, vectors = rng.integers(-9, 9, (12, 3)), rng.integers(-12, 12, (5000, 3))
    number, distance = CentroidLists(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all()
    assert (distance == every.min(axis=1)).all()
