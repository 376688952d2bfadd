"""Grouping vectors around centroids, with a table of distances to fixed pivots that saves most exact distances.

The distance of a vector to a few pivots is measured once and stored with it. By the triangle inequality the difference
between a vector's and a centroid's distance to a pivot is never more than the distance between the two. So each round
rules out centroids by these differences alone, and only those that could still be the nearest are measured exactly, in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.session import checkpoint_dir

#: Components beyond this, after scaling, could give squared distances beyond 64 bits.
LARGEST = 2**27
#: Room for the rounding of distances in doubles when a centroid is ruled out.
SLACK = 1e-6


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """vec_id and `whole`, the components as 32-bit integers: floor(scale * component). Unusable vectors are left out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("embedding")), components))
            values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
            scaled = np.floor(scale * values).reshape(-1, components)
            usable = (np.abs(scaled) <= LARGEST).all(1)
            rows = scaled[usable].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(usable)), pa.array([row.tobytes() for row in rows], pa.binary())], ["vec_id", "whole"])

    return vectors.select("vec_id", "embedding").mapInArrow(work, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whole binary")


def matrix(column: pa.Array, kind: str = "<i4") -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def far_apart(points: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` of the points, each the farthest from those before it."""
    chosen, near = [0], squared(points, points[0])
    while len(chosen) < most and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared(points, points[chosen[-1]]))
    return points[chosen]


def with_pivot_distances(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("whole")) if batch.num_rows else np.empty((0, pivots.shape[1]), np.int32)
            far = np.sqrt(np.stack([squared(vectors, pivot) for pivot in pivots], 1).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in far], pa.binary())], ["vec_id", "whole", "to_pivots"])

    return whole.mapInArrow(work, whole.schema.simpleString()[7:-1] + ",to_pivots:binary")


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, of_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and its squared distance."""
    least = np.stack([np.abs(to_pivots - own).max(1) for own in of_centroids], 1) * (1 - 1e-12) - SLACK
    label = least.argmin(1)
    best = squared(vectors, centroids[label])
    for c, point in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= np.sqrt(best.astype(float))) & (label != c))
        far = squared(vectors[rows], point)
        closer = (far < best[rows]) | (far == best[rows]) & (c < label[rows])
        label[rows[closer]], best[rows[closer]] = c, far[closer]
    return label, best


def assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance of every vector."""
    of_centroids = np.sqrt(np.stack([squared(centroids, pivot) for pivot in pivots], 1).astype(float))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                label, far = nearest(matrix(batch.column("whole")), matrix(batch.column("to_pivots"), "<f8"), centroids, of_centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    return table.mapInArrow(work, f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids at the floored means of the vectors nearest to them; those that have none stay.

    Each task adds up its own vectors, so that what is shuffled depends on the number of tasks and centroids alone.
    """
    of_centroids = np.sqrt(np.stack([squared(centroids, pivot) for pivot in pivots], 1).astype(float))
    clusters, components = centroids.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, components + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("whole"))
                label, _ = nearest(vectors, matrix(batch.column("to_pivots"), "<f8"), centroids, of_centroids)
                for c in np.unique(label):
                    sums[c, :-1] += vectors[label == c].sum(0, dtype=np.int64)
                    sums[c, -1] += (label == c).sum()
        places = np.flatnonzero(np.repeat(sums[:, -1] > 0, components + 1))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    totals = table.mapInArrow(work, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    known = {row.place: row.total for row in totals}
    after = centroids.copy()
    for c in range(clusters):
        if n := known.get(c * (components + 1) + components):
            after[c] = [known[c * (components + 1) + i] // n for i in range(components)]
    return after


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1, pivots: int = 8) -> DataFrame:
    """One row per usable row of `vectors`: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    `vectors` has vec_id and embedding. A vector is usable if it has exactly `components` components, none of them null, NaN,
    infinite or, times `scale`, beyond 2 ** 27; components are then floored to integers. The first centroids are the
    `clusters` vectors with the smallest SHA-256 of `seed:vec_id`, or all vectors if they are fewer. In each round every
    vector goes to its nearest centroid, the lower number on ties, and centroids move to the floored mean of their vectors.
    `distance` is the squared distance to the final centroid, the inertias are its sums over the cluster and over all
    vectors, and `centroid_sha256` is the digest of the centroid's components, joined by commas. Repeated rows count each
    time, a null vec_id hashes as an empty one, and a table without usable vectors gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/pivot-table-{uuid4().hex}"
    whole_vectors(vectors, components, scale).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(key.alias("key"), "whole").orderBy("key", "whole").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long, "
                                         "cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.stack([np.frombuffer(row.whole, "<i4") for row in first]).astype(np.int64)
    fixed = far_apart(centroids, pivots)
    with_pivot_distances(whole, fixed).write.parquet(f"{folder}/distances")
    table = spark.read.parquet(f"{folder}/distances")
    for _ in range(rounds):
        centroids = moved(table, centroids, fixed)
    found = assigned(table, centroids, fixed).checkpoint()
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.tolist()]
    described = spark.createDataFrame(
        [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
