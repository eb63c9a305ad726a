"""Exact k-means over integer vectors that leaves out most distance computations.

Vectors lie in blocks.  Each keeps its cluster, an upper bound of the distance to its own centroid
and a lower bound of the distance to all others.  When centroids have moved, the upper bound grows by
the own centroid's step.  The lower bound shrinks by less than the longest step: all vectors of a cluster
lie in a sphere around its old centroid, and in the plane through that sphere and another centroid's
step only a part of the step can lead towards the sphere (``loosening``).  A vector whose bounds stay
apart keeps its cluster; the others are compared with all centroids in whole numbers.

Every round reads one table of blocks and writes the next; the sums that move the centroids lie in
columns of their own.  Only centroids, sums and radii reach Spark's driver: they do not grow with the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.staging import staged, staged_with_path
from coursemill.sinks.files import remove_own_folder

BLOCK_ROWS = 4096
LARGEST = 1 << 27  # components below it keep squared distances of 64 of them within 64 bits
SLACK = 1e-9  # relative room for rounding in the bounds; distances themselves are exact
_BLOCKS = ("ids array<long>, points array<int>, clusters array<int>, upper array<double>, lower array<double>, "
           "sums array<long>, radii array<double>")


def clustered(vectors: DataFrame, start: list[list[int]], rounds: int) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of moving the centroids of ``start``.

    ``vectors`` has ``id`` (long) and ``point`` (integers, as many as each centroid has, each below
    ``LARGEST`` in size).  A round assigns every vector to its nearest centroid, ties to the first, and
    moves each centroid to the rounded-down mean of its vectors; one without vectors stays.  Repeated rows count
    as often as they stand there, null ids are allowed.  Returns ``id``, ``cluster`` (number of the centroid),
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256`` (of its components as text, joined by commas).  No vectors: no rows.
    """
    spark = vectors.sparkSession
    if not start:
        return vectors.select("id").limit(0).selectExpr("id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    centroids = np.array(start, np.int64)
    blocks, path = staged_with_path(vectors.select("id", "point").mapInArrow(_first_blocks(centroids), _BLOCKS), "blocks")
    step = np.zeros(len(centroids)), np.zeros(len(centroids))
    for number in range(rounds):
        moved, radii = _moved(blocks, centroids)
        step = np.sqrt(((moved - centroids) ** 2).sum(axis=1)), loosening(centroids, moved, radii)
        centroids = moved
        if number == rounds - 1 or not step[0].any():  # once nothing moves, further rounds change nothing
            break
        following = staged_with_path(blocks.mapInArrow(_next_blocks(centroids, *step), _BLOCKS), "blocks")
        remove_own_folder(spark, path)
        blocks, path = following
    found = staged(blocks.mapInArrow(_final_rows(centroids, *step), "id long, cluster int, distance long"), "clusters")
    remove_own_folder(spark, path)
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}  # one row per centroid
    total = None if None in sums.values() else sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(j, sums.get(j), total, digests[j]) for j in range(len(digests))],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer than before any other centroid can be to a vector of it.

    For a centroid moving from c to c', a vector x comes nearer by at most |c' - c| times the cosine of
    the angle at the middle of the step between its direction and x.  The smallest angle to a sphere is that
    to its centre less that of the cone around it, found in the plane of the step and the centre.
    """
    old, new, radii = old.astype(float), new.astype(float), radii * (1 + SLACK)
    steps = new - old
    length = np.sqrt((steps ** 2).sum(axis=1))
    towards = old[:, None, :] - ((old + new) / 2)[None, :, :]  # from the middle of step j to the centre of cluster i
    away = np.sqrt((towards ** 2).sum(axis=2))
    along = np.einsum("ijd,jd->ij", towards, steps / np.maximum(length, 1e-300)[:, None])
    centre = np.arccos(np.clip(along / np.maximum(away, 1e-300), -1, 1))
    cone = np.arcsin(np.clip(radii[:, None] / np.maximum(away, 1e-300), 0, 1))
    nearer = length[None, :] * np.cos(np.clip(centre - cone, 0, np.pi / 2))
    nearer[radii[:, None] >= away] = np.broadcast_to(length, nearer.shape)[radii[:, None] >= away]
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1) * (1 + SLACK)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids' next places, and the radius of each cluster around its present centroid."""
    k, width = len(centroids), centroids.shape[1] + 1
    sums = np.zeros(k * width, dtype=object)
    for row in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect():  # one row per component
        sums[row.pos] = row.total
    radii = np.zeros(k)
    for row in blocks.select(F.posexplode("radii")).groupBy("pos").agg(F.max("col").alias("most")).collect():
        radii[row.pos] = row.most
    moved = [[total // own[-1] for total in own[:-1]] if own[-1] else old.tolist() for own, old in zip(sums.reshape(k, width), centroids)]
    return np.array(moved, np.int64), radii


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each centroid."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids ** 2).sum(axis=1)


def _scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each point, its distance and that of the second nearest."""
    squared = _distances(points, centroids)
    nearest = squared.argmin(axis=1)
    upper = np.sqrt(np.take_along_axis(squared, nearest[:, None], 1)[:, 0])
    if len(centroids) == 1:
        return nearest, upper, np.full(len(points), np.inf)
    return nearest, upper, np.sqrt(np.partition(squared, 1, axis=1)[:, 1])


def _block(ids: pa.Array, points: np.ndarray, clusters: np.ndarray, upper: np.ndarray, lower: np.ndarray, k: int) -> pa.RecordBatch:
    sums = np.zeros((k, points.shape[1] + 1), np.int64)
    order = np.argsort(clusters, kind="stable")
    present, first = np.unique(clusters[order], return_index=True)
    sums[present, :-1] = np.add.reduceat(points[order], first, axis=0)
    sums[:, -1] = np.bincount(clusters, minlength=k)
    radii = np.zeros(k)
    np.maximum.at(radii, clusters, upper)
    whole = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), whole(points.ravel().astype(np.int32), pa.int32()), whole(clusters.astype(np.int32), pa.int32()),
         whole(upper, pa.float64()), whole(lower, pa.float64()), whole(sums.ravel(), pa.int64()), whole(radii, pa.float64())],
        ["ids", "points", "clusters", "upper", "lower", "sums", "radii"])


def _first_blocks(centroids: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(first, BLOCK_ROWS)
                points = piece.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(piece.num_rows, -1)
                yield _block(piece.column("id"), points, *_scan(points, centroids), len(centroids))
    return build


def _reassigned(row: pa.RecordBatch, centroids: np.ndarray, steps: np.ndarray, loosened: np.ndarray) -> tuple[np.ndarray, ...]:
    """Points of one block with their cluster and bounds after the centroids have moved."""
    points, clusters, upper, lower = (row.column(c).flatten().to_numpy().copy() for c in ("points", "clusters", "upper", "lower"))
    points = points.astype(np.int64).reshape(len(clusters), -1)
    upper = (upper + steps[clusters]) * (1 + SLACK)
    lower = lower * (1 - SLACK) - loosened[clusters]
    doubtful = np.flatnonzero(upper >= lower)
    upper[doubtful] = np.sqrt(((points[doubtful] - centroids[clusters[doubtful]]) ** 2).sum(axis=1))
    doubtful = doubtful[upper[doubtful] * (1 + SLACK) >= lower[doubtful]]
    clusters[doubtful], upper[doubtful], lower[doubtful] = _scan(points[doubtful], centroids)
    return points, clusters, upper, lower


def _next_blocks(centroids: np.ndarray, steps: np.ndarray, loosened: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield _block(row.column("ids").flatten(), *_reassigned(row, centroids, steps, loosened), len(centroids))
    return build


def _final_rows(centroids: np.ndarray, steps: np.ndarray, loosened: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                points, clusters, _, _ = _reassigned(row, centroids, steps, loosened)
                distance = ((points - centroids[clusters]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), pa.array(clusters, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
    return build
