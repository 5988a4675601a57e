"""Centroid clustering of embeddings by an orchard search, in exact integers.

Every centroid has a list of all centroids, the nearest first. A vector starts at
one centroid and walks along its list; as soon as it meets a closer centroid, it
jumps to that one's list. Centroids that it has visited are marked. By the
triangle inequality nothing closer can follow once the list is strictly beyond
twice the current distance, so most centroids are never looked at.

Components are integers, floor(``SCALE`` * x), and distances are squared. A task
keeps one sum for each cluster, so a round moves as many rows as there are tasks
and clusters, whatever the sizes of the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep, read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

SCALE = 1024
#: Components from here on would make squared distances overflow 64 bits.
TOO_LARGE = float(1 << 16)


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distance of each row of ``a`` to the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number on a tie, and its squared distance."""
    k, n = len(centroids), len(rows)
    between = np.stack([squares(centroids, np.broadcast_to(c, centroids.shape)) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    cluster, place, left = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)
    distance = squares(rows, np.broadcast_to(centroids[0], rows.shape))
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    while len(left):
        here = cluster[left]
        met = lists[here, place[left]]
        within = between[here, met] <= 4 * distance[left]  # squares: twice the distance is four times
        left, met = left[within], met[within]
        place[left] += 1
        new = ~visited[left, met]
        row, met = left[new], met[new]
        visited[row, met] = True
        found = squares(rows[row], centroids[met])
        closer = (found < distance[row]) | ((found == distance[row]) & (met < cluster[row]))
        row = row[closer]
        cluster[row], distance[row], place[row] = met[closer], found[closer], 0
        left = left[place[left] < k]
    return cluster, distance


def integer_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """``vec_id`` and the integer ``components`` of the vectors that have ``length`` usable ones."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    good = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter((F.size("embedding") == length) & usable)
    return good.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("components"))


def first_centroids(table: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = table.filter("vec_id is not null").orderBy(drawn, "components").limit(clusters).select("components").collect()
    return np.array([r.components for r in rows], np.int64)


def move_centroids(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: each centroid becomes the floor of the mean of its vectors; one without vectors stays."""
    k, length = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 1), np.int64)  # the last column counts
        for batch in batches:
            rows = as_matrix(batch.column(0))
            cluster, _ = nearest(rows, centroids)
            for c in range(k):
                own = rows[cluster == c]
                total[c] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.divmod(np.arange(total.size), length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], names=["cluster", "place", "total"])

    parts = table.select("components").mapInArrow(sums, "cluster bigint, place bigint, total bigint")
    total = np.zeros((k, length + 1), np.int64)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # k * (length + 1) rows
        total[r.cluster, r.place] = r.total
    counts = total[:, -1:]
    return np.where(counts > 0, total[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``vectors`` (vec_id, embedding) that have ``length`` finite components.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its centroid,
    the sums of these distances over the cluster (``cluster_inertia``) and over
    all (``inertia``), and the ``centroid``. Vectors that are null, have another
    length, or null, non-finite or too large components (65,536 or more) are
    left out. Repeated rows count each time; rows without an id take part, but
    are never a first centroid. With fewer usable vectors than clusters there are
    only so many clusters; without any the result is empty.
    """
    table = keep(integer_vectors(vectors, length), "cluster_vectors")
    centroids = first_centroids(table, clusters, seed)
    if not len(centroids):
        return table.limit(0).select(
            "vec_id", *[F.lit(0).cast(kind).alias(n) for n, kind in (("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"))],
            F.col("components").cast("array<bigint>").alias("centroid"),
        )
    for _ in range(rounds):
        centroids = move_centroids(table, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(as_matrix(batch.column(1)), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = keep(table.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "vector_clusters")
    spark = vectors.sparkSession
    named = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    everything = assigned.agg(F.try_sum("distance").alias("inertia"))
    # one row for each cluster, and one in all
    sums = F.broadcast(sums.join(F.broadcast(named), "cluster").crossJoin(F.broadcast(everything)))
    return assigned.join(sums, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of all embeddings, with a digest of each final centroid."""
    found = cluster_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(text.cast("binary"), 256)).drop("centroid")
