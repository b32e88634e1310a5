"""Centroid clustering of vectors, with Orchard's search for the nearest centroid.

Each centroid has a list of the others, nearest first.  The search for a
vector's nearest centroid walks along the list of the closest one so far and
jumps to the list of any closer one that it meets.  By the triangle inequality
it may stop at the first entry that lies beyond twice the current distance.

Vectors are turned into whole numbers first, so that distances, sums and means
are exact and the result does not depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.session import new_work_dir

#: Largest value of a long column; greater sums are reported as this.
LARGEST = 2**63 - 1


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray
    #: For each centroid, the others from the nearest on, and their squared distances, ended by the largest number.
    lists: np.ndarray
    apart: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Centroids:
        apart = np.array([((points - p) ** 2).sum(axis=1) for p in points]).reshape(len(points), len(points))
        np.fill_diagonal(apart, -1)
        lists = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        apart = np.take_along_axis(apart, lists, axis=1)
        end = np.zeros((len(points), 1), np.int64)
        return cls(points, np.hstack([lists, end]), np.hstack([apart, end + LARGEST]))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and the squared distance."""
        n = len(vectors)
        current, place, walking = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)
        distance = ((vectors - self.points[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, len(self.points)), bool)
        visited[:, 0] = True
        while len(walking):
            # Twice the distance is four times its square.
            walking = walking[self.apart[current[walking], place[walking]] <= 4 * distance[walking]]
            met = self.lists[current[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = ((vectors[rows] - self.points[met]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < current[rows]))
            rows = rows[closer]
            current[rows], distance[rows], place[rows] = met[closer], found[closer], 0
        return current, distance


def whole_vectors(table: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Each usable vector's components times ``scale``, rounded down: columns id and point."""
    limit = math.isqrt(2**59 // size) - 1  # keeps four times any squared distance within 64 bits
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * F.lit(float(scale)))
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return (table.select(F.col(id_col).cast("long").alias("id"), scaled.alias("scaled"))
            .where((F.size("scaled") == size) & usable)
            .select("id", F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("point")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded ids have the smallest SHA-256; those without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([r["point"] for r in rows], np.int64)


def points_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(-1, size)


def next_centroids(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Every centroid's mean of its vectors, rounded down; one without vectors stays."""
    k, size = centroids.points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)  # the last place counts the vectors
        for batch in batches:
            points = points_of(batch, size)
            cluster, _ = centroids.nearest(points)
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            if len(used):
                sums[used, :size] += np.add.reduceat(points[order], first, axis=0)
                sums[:, size] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    # k * (size + 1) numbers reach the driver, however many vectors there are.
    totals = (vectors.select("point").mapInArrow(add_up, "cell long, total long")
              .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = [[0] * (size + 1) for _ in range(k)]
    for cell, total in totals:
        sums[cell // (size + 1)][cell % (size + 1)] = int(total)
    return np.array([[s // row[size] for s in row[:size]] if row[size] else old
                     for row, old in zip(sums, centroids.points.tolist(), strict=True)], np.int64)


def cluster_vectors(table: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its cluster, squared distance, the clusters' sums of those, and the centroid's SHA-256.

    Vectors take part if they have ``size`` components, none of them null, not
    finite, or so large that a distance would not fit 64 bits (over a million,
    with the defaults).  Fewer vectors than ``k`` each start a cluster; no
    vectors give no rows.  Repeated rows count each time, and a null id is kept.
    Other columns are ignored.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "clusters")
    whole_vectors(table, size, scale, id_col, vector_col).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema("id long, point array<long>").parquet(f"{folder}/vectors")
    points = first_centroids(vectors, k, seed)
    if not len(points):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    for _ in range(rounds):
        points = next_centroids(vectors, Centroids.of(points))
    centroids = Centroids.of(points)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = centroids.nearest(points_of(batch, size))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    vectors.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    total = sum(int(s) for _, s in sums)
    rows = [(cluster, min(int(s), LARGEST), min(total, LARGEST),
             hashlib.sha256(",".join(map(str, points[cluster].tolist())).encode()).hexdigest()) for cluster, s in sums]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the whole ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
