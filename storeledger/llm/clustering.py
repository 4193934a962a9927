"""Cluster vectors around centroids with a threshold search for the nearest one.

For every dimension the centroids are listed by their component there. A vector
starts in each list at its own component and walks outward, to the next nearest
centroid on either side. Every centroid met is measured in full. One not met yet
is at least as far away, in each dimension, as the frontier of that walk, so the
search ends as soon as the frontiers' squared distances add up to more than the
best distance found. The sum must be larger, not equal: among equally near
centroids the one with the smallest number wins.

Components are integers (see :mod:`storeledger.llm.vectors`) and centroids are
exact floors of means, so results don't depend on how rows are dealt to tasks.
Only centroids and sums per cluster and dimension reach Spark's driver.

Defined results: vectors that are null, have a null or non-finite component or
another number of components are left out; repeated rows count each; rows without
an id are clustered, but start no centroid unless all others do; with fewer
vectors than clusters, each starts one; an empty table gives an empty result;
columns other than the id and the vector are not looked at.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, stored
from storeledger.llm.vectors import usable, whole_components

CLUSTERS = 16
ROUNDS = 3
#: Vectors searched at a time.
CHUNK = 4096


class CentroidLists:
    """Centroids, and for each dimension their order by that component."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T.copy()  # dimension x place
        self.sorted = np.take_along_axis(centroids.T, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        parts = [self._search(vectors[i : i + CHUNK]) for i in range(0, len(vectors), CHUNK)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = len(self.centroids), vectors.shape[1]
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.zeros(len(vectors), np.int64)
        met = np.zeros((len(vectors), count), bool)
        dimensions = np.arange(width)
        # The next centroid to the right, and the next to the left, in every list.
        right = np.stack([np.searchsorted(self.sorted[d], vectors[:, d]) for d in dimensions], axis=1)
        left = right - 1
        open_ = np.arange(len(vectors))
        for _ in range(count):
            here, low, high = vectors[open_], left[open_], right[open_]
            far = np.iinfo(np.int64).max
            down = np.where(low >= 0, here - self.sorted[dimensions, np.maximum(low, 0)], far)
            up = np.where(high < count, self.sorted[dimensions, np.minimum(high, count - 1)] - here, far)
            go_down = down <= up
            place = np.where(go_down, low, high)
            left[open_], right[open_] = low - go_down, high + ~go_down

            seen = np.zeros((len(open_), count), bool)
            seen[np.arange(len(open_))[:, None], self.order[dimensions, place]] = True
            seen &= ~met[open_]
            met[open_] |= seen
            for c in np.flatnonzero(seen.any(axis=0)):
                rows = open_[seen[:, c]]
                distance = ((vectors[rows] - self.centroids[c]) ** 2).sum(axis=1)
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
                best[rows[nearer]], number[rows[nearer]] = distance[nearer], c
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            open_ = open_[(frontier <= best[open_]) & ~met[open_].all(axis=1)]
            if not len(open_):
                break
        return number, best


@dataclass
class Clusters:
    """Rows ``(id, cluster, distance)`` and the final centroids."""

    members: DataFrame
    centroids: list[list[int]]


def _sums(vectors: DataFrame, lists: CentroidLists, scale: int) -> dict[int, tuple[int, list[int]]]:
    """Rows and sums of components of every cluster that has members."""
    width = lists.centroids.shape[1]

    def add(batches):
        sums, counts = np.zeros(lists.centroids.shape, np.int64), np.zeros(len(lists.centroids), np.int64)
        for batch in batches:
            whole = whole_components(batch.column("vector"), scale, width)
            number, _ = lists.nearest(whole)
            for c in np.unique(number):
                sums[c] += whole[number == c].sum(axis=0)
            counts += np.bincount(number, minlength=len(counts))
        cluster, dimension = np.indices(sums.shape)
        columns = [cluster.ravel(), dimension.ravel(), sums.ravel(), np.repeat(counts, sums.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dimension", "total", "n"])

    found = vectors.select("vector").mapInArrow(add, "cluster long, dimension long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    rows = found.groupBy("cluster", "dimension").agg(*exact).filter("n > 0").orderBy("cluster", "dimension").collect()
    sums: dict[int, tuple[int, list[int]]] = {}
    for row in rows:
        sums.setdefault(row["cluster"], (int(row["n"]), []))[1].append(int(row["total"]))
    return sums


def _first_centroids(vectors: DataFrame, clusters: int, scale: int, width: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    return whole_components(first["vector"].combine_chunks(), scale, width)


def cluster_vectors(
    vectors: DataFrame, width: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = 64, seed: int = 1
) -> Clusters:
    """Cluster rows ``(id, vector)`` of ``width`` components by squared distance, moving the centroids ``rounds`` times."""
    vectors = vectors.filter(usable("vector") & (F.size("vector") == width)).select("id", "vector")
    lists = CentroidLists(_first_centroids(vectors, clusters, scale, width, seed))
    if len(lists.centroids):
        for _ in range(rounds):
            moved = lists.centroids.copy()
            for cluster, (n, totals) in _sums(vectors, lists, scale).items():
                moved[cluster] = [total // n for total in totals]
            lists = CentroidLists(moved)

    def assign(batches):
        for batch in batches:
            number, distance = lists.nearest(whole_components(batch.column("vector"), scale, width))
            columns = [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    members = vectors.mapInArrow(assign, "id long, cluster int, distance long")
    return Clusters(stored(members, "cluster-members"), lists.centroids.tolist())


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding with 64 components, and how tight the clusters are."""
    vectors = corpus_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = cluster_vectors(vectors, width=64)
    inertia = found.members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()
    total = sum(row["n"] for row in inertia)
    tight = {row["cluster"]: row["n"] for row in inertia}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    named = spark.createDataFrame(
        [(c, tight.get(c, 0), total, digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.members.withColumnRenamed("id", "vec_id").join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
