"""Clusters of vectors around centroids of whole numbers, the same on every run.

All steps are column expressions.  A round measures every vector's squared distance to
centroids that stand as constants in the query, takes the smallest (distance, number),
and sums the components of every cluster.  Each task adds up its own vectors first, so
that one row per cluster and task is shuffled and one per cluster reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.storage import stored

DIMENSION = 64
SCALE = 64


def whole_vectors(embeddings: DataFrame, dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` as ``floor(scale * x)``; vectors of another size or with unusable components are left out."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = embeddings.where((F.size("embedding") == dimension) & usable)
    return kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(number, lambda x: F.floor(x * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The vectors with the smallest hash of seed and id, in that order; fewer when there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def nearest(centroids: np.ndarray) -> Column:
    """(distance, cluster) of the nearest centroid; the smaller number wins a tie."""

    def distance(centroid: np.ndarray) -> Column:
        squares = F.zip_with("vector", F.lit(centroid), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floor of their vectors' means; one without vectors stays."""
    assigned = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "vector")
    size = centroids.shape[1]
    components = assigned.select("cluster", *(F.get("vector", F.lit(i)).alias(f"x{i}") for i in range(size)))
    sums = components.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"x{i}") for i in range(size)))
    after = centroids.copy()
    for row in sums.collect():
        after[row["cluster"]] = [row[f"x{i}"] // row["n"] for i in range(size)]
    return after


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Every usable vector with its cluster, its squared distance, and the sums of these distances.

    Columns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    Null vectors and those of another size, or with null or non-finite components, are
    left out.  Repeated rows stay and count as often as they stand there; a null
    ``vec_id`` is hashed as blank.  Other columns are ignored, and an empty table gives
    an empty result.  A distance beyond 64 bits fails the job (Spark's ANSI mode).
    """
    vectors = whole_vectors(embeddings)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    assigned = stored(vectors.select("vec_id", nearest(centroids).alias("to")).select("vec_id", "to.cluster", "to.distance"), "clustered-vectors")
    by_cluster = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    numbers = range(len(centroids))
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([by_cluster.get(i, 0) for i in numbers]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(by_cluster.values())).cast("bigint").alias("inertia"),
        F.sha2(of_cluster([",".join(map(str, c)) for c in centroids.tolist()]), 256).alias("centroid_sha256"),
    )
