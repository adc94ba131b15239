"""Cluster embeddings around centroids, exactly and with few full distances.

Vectors are turned into integers, and k-means runs on these: every distance, mean and tie
is exact, so a result doesn't depend on how the vectors are dealt to tasks.

Each vector is stored with its leading coordinates on the principal axes and the norm of
the rest.  The distance of these to a centroid's is a lower bound of the full distance.
A full distance, in integers, is only computed where the bound leaves a centroid open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.sources.shared import stored

#: Integer steps in a unit.
SCALE = 1024
#: Largest component whose squared distances always fit in a long, for up to 64 dimensions.
MAX_COMPONENT = 1 << 17
#: Coordinates on the principal axes that are stored with each vector.
LEADING = 16
#: Rounding of the stored coordinates, as a share of a vector's norm; bounds are lowered by it.
_ROUNDING = 1e-6

_NEAREST = T.StructType().add("cluster", T.IntegerType()).add("distance", T.LongType())


@dataclass
class Centroids:
    """Integer centroids with their coordinates on the principal axes."""

    vectors: np.ndarray
    axes: np.ndarray

    def __post_init__(self):
        self.leading, self.rest = rotate(self.vectors, self.axes)

    def nearest(self, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, the first of equally near ones, and the squared distance."""
        gaps = np.sqrt(((leading[:, None] - self.leading) ** 2).sum(axis=2) + (rest[:, None] - self.rest) ** 2)
        norms = np.sqrt((leading**2).sum(axis=1) + rest**2)[:, None] + np.sqrt((self.leading**2).sum(axis=1) + self.rest**2)
        bounds = np.maximum(gaps - _ROUNDING * norms, 0) ** 2
        cluster = gaps.argmin(axis=1)
        distance = self._distances(vectors, cluster)
        for c in range(len(self.vectors)):
            left = np.flatnonzero((bounds[:, c] <= distance) & (cluster != c))
            exact = self._distances(vectors[left], c)
            nearer = (exact < distance[left]) | ((exact == distance[left]) & (c < cluster[left]))
            cluster[left[nearer]], distance[left[nearer]] = c, exact[nearer]
        return cluster, distance

    def _distances(self, vectors: np.ndarray, cluster: np.ndarray | int) -> np.ndarray:
        return ((vectors - self.vectors[cluster]) ** 2).sum(axis=1)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(cluster, n, total) from a table's batches: the members of each cluster and the sum of their vectors."""
        n = np.zeros(len(self.vectors), np.int64)
        total = np.zeros_like(self.vectors)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            cluster, _ = self.nearest(vectors, *_rotation(batch["leading"], batch["rest"]))
            n += np.bincount(cluster, minlength=len(n))
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        yield pa.record_batch({"cluster": pa.array(range(len(n)), pa.int32()), "n": n, "total": list(total)})

    def moved(self, table: DataFrame) -> np.ndarray:
        """The means of the clusters, rounded down; a centroid without vectors stays."""
        sums = table.select("vector", "leading", "rest").mapInArrow(self.sums, "cluster int, n long, total array<long>")
        places = sums.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at")
        vectors = self.vectors.copy()
        for cluster, at, n, total in places.agg(F.sum("n").alias("n"), F.sum("total")).where("n > 0").collect():
            vectors[cluster, at] = total // n
        return vectors

    def nearest_column(self) -> Column:
        """Column (cluster, distance) of a table from ``rotated_vectors``."""

        @F.arrow_udf(_NEAREST)
        def nearest(vectors: pa.Array, leading: pa.Array, rest: pa.Array) -> pa.Array:
            cluster, distance = self.nearest(_matrix(vectors), *_rotation(leading, rest))
            return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

        return nearest("vector", "leading", "rest")


def _matrix(arrays: pa.Array) -> np.ndarray:
    """Rows of a table's vectors; components are longs, as their squares are."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64 if values.dtype.kind == "i" else float).reshape(len(arrays), -1)


def _rotation(leading: pa.Array, rest: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _matrix(leading), rest.to_numpy(zero_copy_only=False).astype(float)


def rotate(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of each vector on ``axes``, and the norm of what they leave out."""
    leading = vectors @ axes
    squares = (vectors.astype(float) ** 2).sum(axis=1) - (leading**2).sum(axis=1)
    return leading, np.sqrt(np.maximum(squares, 0))


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """(id, vector) with each component as ``floor(SCALE * x)``.

    Vectors of another length, or with a component that is null, not finite or beyond
    ``MAX_COMPONENT``, are left out.
    """
    usable = lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False))
    kept = vectors.where((F.size(vector_column) == dimensions) & F.forall(vector_column, usable))
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return kept.select(F.col(id_column).alias("id"), scaled.alias("vector"))


def first_centroids(integers: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with ``seed``; equal ids go by their components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = integers.orderBy(F.asc_nulls_last(order), "vector").limit(n_clusters).select("vector").collect()
    return np.array([r[0] for r in rows], np.int64)


def rotated_vectors(integers: DataFrame, axes: np.ndarray) -> DataFrame:
    """``integers`` with ``leading`` and ``rest``, as ``rotate`` gives them."""

    @F.arrow_udf("leading array<float>, rest float")
    def rotated(vectors: pa.Array) -> pa.Array:
        leading, rest = rotate(_matrix(vectors), axes)
        ends = np.arange(0, leading.size + 1, axes.shape[1], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(leading.ravel().astype(np.float32)))
        return pa.StructArray.from_arrays([lists, pa.array(rest.astype(np.float32))], ["leading", "rest"])

    return integers.withColumn("rotated", rotated("vector")).select("id", "vector", "rotated.*")


def cluster_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, dimensions: int = 64, n_clusters: int = 8, rounds: int = 10, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the centroids.

    ``distance`` is squared, in the integer steps.  A centroid without vectors stays
    where it is.  Rows with equal ids are vectors of their own.  Fewer vectors than
    ``n_clusters`` give as many clusters.
    """
    integers = integer_vectors(vectors, id_column, vector_column, dimensions)
    centroids = first_centroids(integers, n_clusters, seed)
    n_axes = min(LEADING, dimensions)
    axes = np.eye(dimensions)[:, :n_axes]
    if len(centroids) > 1:
        as_vector = integers.select(array_to_vector(F.col("vector").cast("array<double>")).alias("vector"))
        axes = PCA(k=n_axes, inputCol="vector", outputCol="rotated").fit(as_vector).pc.toArray()
    table = stored(rotated_vectors(integers, axes), "rotated-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = Centroids(centroids, axes).moved(table)
    if not len(centroids):
        return table.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    return table.select("id", Centroids(centroids, axes).nearest_column().alias("nearest")).select("id", "nearest.*"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia and a digest of its centroid."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    assigned, centroids = cluster_vectors(vectors, "vec_id", "embedding")
    assigned = stored(assigned, "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("id").alias("vec_id"), *_NEAREST.names, *clusters.columns[1:])
