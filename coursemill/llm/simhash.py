"""Groups of texts whose SimHash fingerprints differ in few bits.

A bit of a fingerprint is set if more than half of the text's three-word shingles, counted as often as
they occur, have it set in their hash.  Equal fingerprints are joined first, so exact copies cost nothing
further.  The distinct ones are dealt to shards by a vantage-point tree that is built from a bounded sample;
the sample decides how even the shards are, never which pairs are found.  Fingerprints near a border
also visit the shard behind it, and each shard is searched with a tree of its own.

Fingerprints of unrelated texts are about equally far apart, which no metric tree can prune well: about a fifth
of them visit the other side of each border, so the visits per fingerprint grow with about the square root of
the number of shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.components import connected
from coursemill.llm.hot_keys import joined_by_key
from coursemill.llm.sampling import bounded_sample
from coursemill.llm.staging import staged
from coursemill.llm.vantage_tree import dealt, linked_rows, shards

SHINGLE = 3
SEED = 42
PIECE_BYTES = 1 << 20
SAMPLE_ROWS = 200_000
SHARD_ROWS = 8_000  # about as many fingerprints go to a shard, more if the sample would give it under 50
MOST_ROWS = 500_000  # larger shards are searched in parts, each against all later ones
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 2) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable by fingerprints that differ in ``reach`` bits or fewer.
    A-Z count as a-z; words are runs of anything but ASCII white space.  A text of fewer than three words is
    one shingle; null texts and texts without words have the fingerprint 0 and are linked like any other.  Ids are
    integers; rows that repeat an id are all kept, rows without one get the group of their fingerprint.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = staged(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected(_links(classes, reach))  # named by fingerprint, as ids may be missing or repeated
    grouped = classes.join(groups, classes.fingerprint == groups.node, "left").select("fingerprint", "n", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints"))
    labelled = staged(joined_by_key(grouped, least, "component", "prints").select("fingerprint", "n", "component_id"), "labelled_fingerprints")
    return joined_by_key(prints, labelled, "fingerprint", "n").select("doc_id", "fingerprint", "component_id")


def simhash(text: bytes) -> int:
    """The fingerprint of one text, read in pieces so that memory does not follow the number of its words."""
    ones, total, carried, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        border = _SPACE.search(text, at + PIECE_BYTES)
        end = border.start() if border else len(text)
        words = carried + text[at:end].lower().split()
        carried, at = words[-SHINGLE + 1:], end
        if len(words) >= SHINGLE:
            hashes = _hashes(words)
            total += len(hashes)
            ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _hashes(words: list[bytes]) -> np.ndarray:
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    borders = zip((ends - lengths)[:-SHINGLE + 1].tolist(), ends[SHINGLE - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in borders), np.uint64, len(words) - SHINGLE + 1)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("text")
        found = np.fromiter((simhash((column[i].as_py() or "").encode()) for i in range(len(column))), np.uint64, len(column))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _links(classes: DataFrame, reach: int) -> DataFrame:
    """Links between distinct fingerprints that differ in ``reach`` bits or fewer; they span each group."""
    sample = np.array([r.fingerprint for r in bounded_sample(classes.select("fingerprint"), "fingerprint", SAMPLE_ROWS).collect()], np.int64).view(np.uint64)
    rows = classes.count()
    tree, count = shards(np.sort(sample), max(50, int(SHARD_ROWS * len(sample) / max(1, rows))), reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy()
            own, shard, home = dealt(points.view(np.uint64), tree, reach)
            yield pa.RecordBatch.from_arrays([pa.array(points[own]), pa.array(shard, pa.int32()), pa.array(home)], ["fingerprint", "shard", "home"])

    placed = staged(classes.select("fingerprint").mapInArrow(deal, "fingerprint long, shard int, home boolean"), "shards")
    # At most one row per leaf of the tree, which the sample bounds.
    sizes = F.broadcast(placed.filter("home").groupBy("shard").agg(F.ceil(F.count("*") / MOST_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    visits = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), (F.col("home") & (p == part)).alias("home")))
    parts = placed.join(sizes, "shard").select("fingerprint", "shard", F.explode(F.filter(visits, lambda v: ~F.col("home") | (v["part"] >= part))).alias("v"))
    gathered = parts.select("shard", "v.part", "fingerprint", "v.home").repartition("shard", "part").sortWithinPartitions("shard", "part")
    return gathered.mapInArrow(_search(reach), "a long, b long")


def _search(reach: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, points, home = None, [], []
        for batch in batches:
            keys = np.stack([batch.column("shard").to_numpy(), batch.column("part").to_numpy()], axis=1)
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for first, last in zip(borders, borders[1:]):
                if first == last:
                    continue
                if tuple(keys[first]) != key:
                    yield _links_of(points, home, reach)
                    key, points, home = tuple(keys[first]), [], []
                points.append(batch.column("fingerprint").to_numpy()[first:last])
                home.append(batch.column("home").to_numpy(zero_copy_only=False)[first:last])
        yield _links_of(points, home, reach)

    return search


def _links_of(points: list[np.ndarray], home: list[np.ndarray], reach: int) -> pa.RecordBatch:
    own = np.concatenate([np.zeros(0, np.int64), *points])
    a, b = linked_rows(own.view(np.uint64), np.concatenate([np.zeros(0, bool), *home]), reach)
    return pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], ["a", "b"])
