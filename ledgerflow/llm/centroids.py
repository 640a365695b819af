"""Clusters of whole-number vectors by exact k-means with a progressive search.

Every vector is replaced by its Walsh-Hadamard coefficients, from the coarsest
pattern of signs to the finest. The transform keeps distances up to a constant
factor, so a sum of squared differences over the first coefficients never exceeds
the whole one. For each vector the centroid that looks nearest after the coarse
coefficients is measured in full; others take part until their partial sum is
strictly larger, and those left at the end have exact distances.

All arithmetic is on integers. Each round sends one row per task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Components larger than this could overflow the 64 bits of a squared distance.
LARGEST = 1 << 24
#: Ends of the groups of coefficients, as shares of all, after which centroids are dropped.
STEPS = (1 / 8, 1 / 4, 1 / 2, 1)


def hadamard(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix; rows with fewer changes of sign come first."""
    if size < 1 or size & (size - 1):
        raise ValueError(f"the number of components must be a power of two, not {size}")
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance, both from coefficients.

    Ties go to the smaller number. Distances are as many times too large as a
    vector has components.
    """
    ends = [max(1, int(vectors.shape[1] * share)) for share in STEPS]
    partial = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for i in range(ends[0]):
        partial += (vectors[:, i, None] - centroids[None, :, i]) ** 2
    guess = partial.argmin(axis=1)
    limit = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    row, number = np.nonzero(partial <= limit[:, None])
    total = partial[row, number]
    for start, end in zip(ends, ends[1:]):
        total = total + ((vectors[row, start:end] - centroids[number, start:end]) ** 2).sum(axis=1)
        left = total <= limit[row]
        row, number, total = row[left], number[left], total[left]
    best = np.lexsort((number, total, row))
    best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
    return number[best], total[best]


def _coefficients(vectors: DataFrame, size: int) -> DataFrame:
    """``id`` and the coefficients of each vector as little-endian 32-bit integers."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = hadamard(size).astype(np.float64)  # sums stay far below 2**53
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            if len(rows) and np.abs(rows).max() > LARGEST:
                raise ValueError(f"components must be whole numbers of at most {LARGEST} in size")
            data = (rows @ matrix.T).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in data], pa.binary())], ["id", "data"])

    whole = F.col("vector").cast("array<double>").alias("vector")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("id", whole).filter(F.col("id").isNotNull() & (F.size("vector") == size) & ~odd)
    return kept.mapInArrow(transform, "id long, data binary")


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("data").to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _next_centroids(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of their vectors' mean; one without vectors stays."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            rows = _matrix(batch, size)
            number, _ = nearest_centroids(rows, centroids)
            np.add.at(sums, number, rows)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    wide = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]
    totals = coded.mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*wide).alias("sums"))
    matrix = hadamard(size).astype(object)
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid
        components = np.array([int(s) for s in row.sums], dtype=object) @ matrix // size // row.n
        moved[row.cluster] = (matrix @ components).astype(np.int64)
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: str, size: int = 64) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means.

    ``vectors`` has columns ``id`` and ``vector``, whole numbers of at most 2**24
    in size. The centroids start as the ``k`` vectors whose ``seed:id`` has the
    smallest SHA-256, in that order; fewer vectors make fewer clusters. Returns
    ``id``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``. Rows without an id, or whose vector is null, of another length or holds
    null or non-finite values, take no part; repeated rows all do. An empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    coded = stored(_coefficients(vectors, size), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = coded.orderBy(order, "data").limit(k).collect()
    result = "id long, cluster int, distance long"
    if not starts:
        empty = spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
        return empty
    centroids = np.array([np.frombuffer(r.data, "<i4") for r in starts], dtype=np.int64)
    for _ in range(rounds):
        centroids = _next_centroids(coded, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_matrix(batch, size), centroids)
            columns = [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance // size)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = stored(coded.mapInArrow(assign, result), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    components = centroids @ hadamard(size) // size
    about = [(c, inertia[c], sum(inertia.values()), components[c].tolist()) for c in inertia]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
