"""Nearest vectors by cosine: multi-index hashing of learned binary codes, reranked on the vectors.

Codes are the signs of rotated vectors; the rotations are learned so that signs lose little.  A code is
split into bytes, and each block of vectors has an index for every byte.  Two codes within a radius of
``r`` bits differ by at most ``r // bytes`` bits in some byte (pigeonhole), so probing the bytes around
the query's own finds every code within the radius; cosines in double precision rank what is found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.sampling import bounded_sample

ROTATIONS = 2
ROUNDS = 15
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
COVERED = 0.985  # part of the sample's true neighbours that the radius must take in
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 8_192
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Coder(NamedTuple):
    """``centre`` and ``rotation`` make codes; ``radius`` (bits) holds nearly all true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        return np.packbits((unit - self.centre) @ self.rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def fit_coder(sample: np.ndarray, k: int, seed: int = 0) -> Coder:
    """Learn rotations from sample vectors, and the radius that covers the ``k`` nearest of each."""
    rng = np.random.default_rng(seed)
    unit = _unit(sample)
    centre = unit.mean(0)
    moved, size = unit - centre, unit.shape[1]
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(moved.T @ np.sign(moved @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    coder = Coder(centre, np.concatenate(rotations, 1), 0)
    codes, chosen = coder.codes(unit), rng.permutation(len(unit))[:SAMPLE_QUERIES]
    distances = []
    for i in chosen:
        near = unit @ unit[i]
        near[i] = -2
        best = np.argpartition(-near, min(k, len(near)) - 1)[:k]
        distances.append(np.bitwise_count(codes[best[best != i]] ^ codes[i]).sum(1))
    found = np.concatenate(distances)
    return coder._replace(radius=int(np.quantile(found, COVERED, method="higher")) if len(found) else 0)


class CodeIndex:
    """One block of vectors with an inverted list for each value of each code byte."""

    def __init__(self, coder: Coder, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.coder, self.ids, self.vectors = coder, ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(1))
        self.codes = coder.codes(self.vectors / self.norms[:, None])
        self.lists = [np.argsort(byte, kind="stable") for byte in self.codes.T]
        self.starts = [np.searchsorted(byte[at], np.arange(257)) for byte, at in zip(self.codes.T, self.lists)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        hit = np.zeros(len(self.ids), bool)
        for byte, own, at, starts in zip(range(len(code)), code, self.lists, self.starts):
            for value in np.flatnonzero(_BITS[own] <= radius // len(code)):
                hit[at[starts[value]:starts[value + 1]]] = True
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors; the radius widens until ``k`` are found or none is left."""
        norm = np.sqrt((query * query).sum())
        code = self.coder.codes((query / norm)[None])[0]
        radius, most = self.coder.radius, 8 * len(code)
        while True:
            found = self.within(code, radius)
            found = found[self.ids[found] != query_id]
            if len(found) >= k or radius >= most:
                break
            radius = min(most, radius + len(code))
        scores = (self.vectors[found] * query).sum(1) / (self.norms[found] * norm)
        best = np.lexsort([self.ids[found], -scores])[:k]
        return self.ids[found[best]], scores[best]


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with finite, non-null components that are not all zero.

    Vectors of another length than most have no cosine with them and are left out too.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def nearest_vectors(rows: DataFrame, queries, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest cosine for every query row, without the query itself.

    ``queries`` is a condition on ``id`` that picks the query rows.  Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller id, and all other rows come back if there are at most ``k``.  Codes are
    fitted on at most ``SAMPLE_ROWS`` vectors, every usable vector is indexed.  Queries and vectors meet
    in blocks of bounded size.  Ids are unique.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    result = "query_id long, vec_id long, score double"
    sample = bounded_sample(vectors, "id", SAMPLE_ROWS).toArrow().sort_by("id").column("vector").combine_chunks()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coder = fit_coder(sample.flatten().to_numpy().reshape(len(sample), -1), k)
    size = vectors.agg(F.count("*").alias("rows"), F.count(F.when(queries, 1)).alias("queries")).first()
    blocks, parts = -(-size.rows // BLOCK_ROWS), max(1, -(-size.queries // BLOCK_QUERIES))

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and held.num_rows:
            index = CodeIndex(coder, *_arrays(held))
            for query_id, query in zip(*_arrays(asked)):
                ids, scores = index.nearest(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    asked = dealt(vectors.filter(queries), "part", parts, "block", blocks).groupBy("block", "part")
    held = dealt(vectors, "block", blocks, "part", parts).groupBy("block", "part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.cogroup(held).applyInArrow(search, result).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)
