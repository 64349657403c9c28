"""Exact k-means over whole-number vectors that rescans only vectors whose bounds expire.

A vector may change its cluster only after the centroids have moved by more than the gap
between its distances to the nearest and the second nearest one. Each cluster keeps its
vectors in a heap by the drift at which their gaps expire. A round pops the expired ones off the
heaps and compares them with all centroids. The others are not looked at.

The vectors lie in packed rows, each with its own heaps. A round maps every packed row to its next
state, which stays cached on the executors; only sums of changes per cluster reach the driver. A lost
executor's rows are computed again from the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm.storage import saved
from mortwx.llm.vectors import filled_batches, products, selected_vectors, unpacked, whole_numbers

# Vectors and their state in packed rows. ``heap`` lists the vectors by cluster and, within one, by
# ``expiry``; each such run is an ascending array, which is a heap whose expired entries lead.
STATE = "ids binary, vectors binary, clusters binary, expiry binary, heap binary, change array<long>"
NAMES = ["ids", "vectors", "clusters", "expiry", "heap", "change"]
# Rounding errors of distances stay far below this share of them.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * products(vectors, centroids)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first), and how much farther the next is."""
    squares = squared_distances(vectors, centroids)
    found = squares.argmin(1)
    rows = np.arange(len(vectors))
    first = np.sqrt(squares[rows, found])
    second = np.full(len(vectors), np.inf)
    if len(centroids) > 1:
        squares[rows, found] = np.iinfo(np.int64).max
        second = np.sqrt(squares.min(1))
    return found, second - first - SLACK * (1 + np.nan_to_num(second, posinf=0))


def rescan(vectors: np.ndarray, clusters: np.ndarray, expiry: np.ndarray, heap: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Brings ``clusters`` and ``expiry`` up to date; returns the rescanned vectors and the new heaps.

    ``drift`` is what the gaps of each cluster have lost since the start.
    """
    bounds = np.searchsorted(clusters[heap], np.arange(len(centroids) + 1))
    runs = [heap[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    popped = np.concatenate([run[: np.searchsorted(expiry[run], drift[k], "right")] for k, run in enumerate(runs)])
    if len(popped):
        clusters[popped], gaps = nearest(vectors[popped], centroids)
        expiry[popped] = gaps + drift[clusters[popped]]
        heap = np.lexsort((expiry, clusters))
    return popped, heap


def _sums(vectors: np.ndarray, clusters: np.ndarray, count: int) -> np.ndarray:
    """Per cluster the number of its vectors and their sum."""
    sums = np.zeros((count, vectors.shape[1] + 1), np.int64)
    np.add.at(sums, clusters, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
    return sums


def _packed_vectors(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Packed rows in which every vector has expired."""
    for table in filled_batches(batches):
        vectors, _ = whole_numbers(table.column("vector"), scale)
        count = table.num_rows
        start = [table.column("vec_id").to_numpy().astype(np.int64), vectors.astype(np.int32), np.zeros(count, np.int32), np.full(count, -np.inf), np.arange(count, dtype=np.int32)]
        yield pa.RecordBatch.from_arrays([*[pa.array([x.tobytes()], pa.binary()) for x in start], pa.array([[]], pa.list_(pa.int64()))], NAMES)


def _next_state(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray, first: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            expiry, clusters = np.frombuffer(row["expiry"]).copy(), np.frombuffer(row["clusters"], np.int32).copy()
            vectors, before = unpacked(row["vectors"], len(expiry)), clusters.copy()
            popped, heap = rescan(vectors, clusters, expiry, np.frombuffer(row["heap"], np.int32), centroids, drift)
            moved = popped if first else popped[clusters[popped] != before[popped]]
            change = _sums(vectors[moved], clusters[moved], len(centroids))
            if not first:
                change -= _sums(vectors[moved], before[moved], len(centroids))
            row |= {"clusters": clusters.tobytes(), "expiry": expiry.tobytes(), "heap": heap.astype(np.int32).tobytes(), "change": change.ravel().tolist()}
            yield pa.RecordBatch.from_pylist([row], batch.schema)


def _distances(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            clusters = np.frombuffer(row["clusters"], np.int32)
            distances = ((unpacked(row["vectors"], len(clusters)) - centroids[clusters]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["ids"], np.int64)), pa.array(clusters), pa.array(distances)], ["vec_id", "cluster", "distance"])


def k_means(
    table: DataFrame, dimension: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: str = "3", id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Clusters the vectors of ``table``: ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``.

    Takes the vectors with ``dimension`` components, none NULL or not finite, and an id. Component
    ``x`` counts as ``floor(scale * x)``. The first centroids are the vectors with the least SHA-256 of
    ``<seed>:<id>``. Each of the ``rounds`` assigns every vector to the nearest centroid (of equal
    ones the first) and moves every centroid that has vectors to the floor of their mean. ``distance``
    is squared, and the inertias are its sums. All results are exact whole numbers.

    Fewer vectors than ``clusters`` give fewer clusters, and none give no row. Repeated rows count
    each. Other columns are ignored. A component of 2**27 or more after scaling raises OverflowError.
    """
    spark = table.sparkSession
    kept = table.where(F.col(id_col).isNotNull() & (F.size(vector_col) == dimension))
    kept = selected_vectors(kept, vector_col, F.col(id_col).cast("long").alias("vec_id"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(order, "vector").limit(clusters).toArrow().column("vector")
    if not len(starts):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids, _ = whole_numbers(starts, scale)
    drift, sums = np.zeros(len(centroids)), np.zeros((len(centroids), dimension + 1), np.int64)

    states = [kept.mapInArrow(lambda batches: _packed_vectors(batches, scale), STATE)]
    for step in range(rounds + 1):
        arguments = centroids, drift.copy(), step == 0
        state = states[-1].mapInArrow(lambda batches, arguments=arguments: _next_state(batches, *arguments), STATE).persist()
        changes = state.select(F.posexplode("change").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
        if step:
            states[-1].unpersist()
        states.append(state)
        for r in changes:
            sums.ravel()[r["place"]] += r["value"]
        if step < rounds:
            moved = centroids.copy()
            filled = sums[:, 0] > 0
            moved[filled] = sums[filled, 1:] // sums[filled, :1]
            way = np.sqrt(((moved - centroids) ** 2).sum(1)) * (1 + SLACK)
            others = [np.delete(way, k).max(initial=0) for k in range(len(way))]
            centroids, drift = moved, drift + way + others

    found = saved(states[-1].mapInArrow(lambda batches: _distances(batches, centroids), "vec_id long, cluster int, distance long"))
    states[-1].unpersist()
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per cluster
    total = {r["cluster"]: r["cluster_inertia"] for r in inertia.collect()}
    per_cluster = spark.createDataFrame([(k, total.get(k, 0), sum(total.values()), name) for k, name in names], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
