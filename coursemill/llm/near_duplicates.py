"""Groups of near-duplicate texts: an exact Jaccard join of word n-gram sets by prefix trees.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at least
the threshold; groups are the connected components of these links.

1. Each text becomes a set of 64-bit shingle hashes in one global order, the order of the hashes.
   Equal sets are joined into one class, so exact copies cost nothing further.
2. The first ``SIGNATURE`` entries of each set are its signature.  Of the first 64 entries of the union
   of two sets with a similarity of 0.8, each is in both with a chance of 0.8, so a pair at the threshold
   shares fewer than ``SHARED`` of them with a chance of 3e-7, and a closer pair with less.
   Classes whose signatures share that many are gathered into families; they meet through bands, each
   made of two min-hashes of the signature.  A pair at the threshold agrees in no band with a chance of
   3e-7, even if one set holds the other; a pair missed here can still meet through its family.
3. Within a family, whole sets are stored in a prefix tree and searched with exact counts: texts
   with a common beginning share the overlap counted so far, and a subtree is left as soon as the
   entries that remain cannot reach the threshold.

Families of any size are whole: large ones are cut into blocks, searched one by one.  Then every text
outside the largest group found so far is searched for in all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.components import connected
from coursemill.llm.hot_keys import joined_by_key
from coursemill.llm.prefix_tree import linked_groups
from coursemill.llm.staging import staged
from coursemill.llm.words import mixed, shingle_sets, text_slices, words_of

SIGNATURE = 64
SHARED = 34  # of 64, and as large a part of shorter signatures
BANDS = 24
CROWD = 1000
BLOCK_CHARS = 4_000_000
_rng = np.random.default_rng(5)
_ORDERS = _rng.integers(1, 2**62, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = _rng.integers(1, 2**62, BANDS, dtype=np.uint64)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links of at least ``percent`` per cent
    similarity.  Null and empty texts and texts without words have no shingles and stay alone; texts
    of fewer than five words count as one shingle.  Ids are integers; rows that repeat an id
    are all kept and count as linked, and rows without one find no partner but exact copies.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = staged(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, key binary, signature binary, bands array<long>"), "sets")
    classes = sets.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    first = F.col("doc_id") == F.col("class_id")
    members = staged(joined_by_key(sets.filter("n_shingles > 0"), staged(classes, "keys"), "key", "copies")
                     .select("doc_id", "n_shingles", "class_id", *[F.when(first, F.col(c)).alias(c) for c in ("signature", "bands")]), "classes")
    routes = members.filter(first).select("doc_id", "signature", "bands")
    families = staged(connected(_family_links(routes)), "families")
    groups = connected(_exact_links(texts, families, percent))
    labelled = (members.join(groups, members.class_id == groups.node, "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return labelled.unionByName(alone)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures, bands = [], [], [], []
        for text in text_slices(batch.column("text")):
            for entries in shingle_sets(words_of(text)):
                sizes.append(len(entries))
                total = int(entries.sum(dtype=np.uint64)), int((entries * (entries | np.uint64(1))).sum(dtype=np.uint64))
                keys.append(b"".join(x.to_bytes(8, "little") for x in (*total, len(entries))))
                sample = entries[:SIGNATURE].astype(np.uint32)
                signatures.append(sample.tobytes())
                bands.append(_bands(sample))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "signature", "bands"])


def _bands(sample: np.ndarray) -> np.ndarray:
    """One number per pair of orders: the entries of the sample that come first in both."""
    if not len(sample):
        return np.zeros(0, np.int64)
    least = ((sample.astype(np.uint64)[:, None] * _ORDERS) >> np.uint64(32)).min(axis=0)
    return mixed((least[::2] << np.uint64(32)) + least[1::2] + _BAND_SEEDS).view(np.int64)


def _family_links(routes: DataFrame) -> DataFrame:
    """Links that join classes which share a band and at least ``SHARED`` entries of their signatures.

    The rows of a crowded band are dealt over several tasks; its first class goes to all of them.
    """
    bands = routes.select("doc_id", F.explode("bands").alias("band"))
    common = staged(bands.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).filter("n > 1"), "bands")
    parts = _crowds(F.col("n"))
    part = F.when(F.col("doc_id") == F.col("first_id"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id", "band"), parts).cast("int")))
    shared = bands.join(common.hint("merge"), "band").select("doc_id", "band", F.explode(part).alias("low"), F.lit(0).alias("high"))
    within = staged(_signature_links(shared, routes), "links_in_crowds")
    crowded = common.filter(F.col("n") > CROWD).select("band")
    if crowded.isEmpty():
        return within
    return within.unionByName(_links_across_crowds(bands.join(crowded, "band"), routes, within)).distinct()


def _links_across_crowds(bands: DataFrame, routes: DataFrame, within: DataFrame) -> DataFrame:
    """Links between the parts of crowded bands.

    Classes of the largest group of a band are linked already.  All others meet every class of the band.
    """
    groups = connected(within)
    grouped = bands.join(groups, bands.doc_id == groups.node, "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    by_group = grouped.groupBy("band", "group").agg(F.count("*").alias("n"))
    main = by_group.groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.max("n").alias("main_n"), F.sum("n").alias("n"))
    main = main.filter("n > main_n").select("band", "main", _crowds(F.col("main_n")).alias("mains"), _crowds(F.col("n") - F.col("main_n")).alias("others"))
    place, meets = _meetings(F.col("group") != F.col("main"))
    dealt = (grouped.join(main, "band").select("doc_id", "band", place.alias("place"), F.explode(meets).alias("other"))
             .select("doc_id", "band", F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")))
    return _signature_links(dealt, routes)


def _crowds(rows: Column) -> Column:
    return F.ceil(rows / CROWD).cast("int")


def _meetings(asks: Column) -> tuple[Column, Column]:
    """Block of a row, and the blocks it meets: rows that ask meet all, the ``mains`` only the ``others``."""
    place = F.when(asks, F.pmod(F.xxhash64("doc_id"), "others")).otherwise(F.col("others") + F.pmod(F.xxhash64("doc_id"), "mains")).cast("int")
    return place, F.sequence(F.lit(0), F.col("others") + F.when(asks, F.col("mains")).otherwise(0) - 1)


def _signature_links(dealt: DataFrame, routes: DataFrame) -> DataFrame:
    """Links among the classes of each ``band``, ``low`` and ``high``."""
    placed = (dealt.join(routes.select("doc_id", "signature").hint("merge"), "doc_id")
              .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "doc_id"))
    return placed.mapInArrow(_similar_signatures, "a long, b long").distinct()


def _similar_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per band, ``low`` and ``high``, link each class to the first one that similar signatures connect it to."""
    held: list[tuple[int, bytes]] = []
    key = None
    links: list[tuple[int, int]] = []
    for batch in batches:
        columns = [batch.column(x).to_pylist() for x in ("band", "low", "high", "doc_id", "signature")]
        for *now, doc_id, signature in zip(*columns):
            if now != key:
                links += _chain(held)
                held, key = [], now
            held.append((doc_id, signature))
        yield _link_batch(links)
        links = []
    yield _link_batch(_chain(held))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _chain(held: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    """Link the classes in one crowd that similar signatures connect to the first of them, found breadth first."""
    if len(held) < 2:
        return []
    ids = [i for i, _ in held]
    sizes = np.array([len(s) // 4 for _, s in held])
    begin = np.cumsum(sizes) - sizes
    values, entries = np.unique(np.frombuffer(b"".join(s for _, s in held), np.uint32), return_inverse=True)
    present = np.zeros(len(values), bool)
    left = np.ones(len(held), bool)
    links = []
    for seed in range(len(held)):
        if not left[seed]:
            continue
        left[seed] = False
        queue = [seed]
        while queue and left.any():
            at = queue.pop()
            own = entries[begin[at]:begin[at] + sizes[at]]
            present[own] = True
            shared = np.add.reduceat(present[entries], begin, dtype=np.int64)
            present[own] = False
            near = np.flatnonzero(left & (SIGNATURE * shared >= SHARED * np.minimum(sizes, len(own))))
            left[near] = False
            links += [(ids[seed], ids[x]) for x in near]
            queue += near.tolist()
    return links


def _exact_links(texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links of the classes in each family whose whole sets reach the threshold; they span each group."""
    chosen = (texts.join(families.hint("merge"), texts.doc_id == families.node)
              .select("doc_id", "text", F.col("component").alias("family"), F.length("text").alias("chars")))
    chosen = staged(chosen, "members")
    sizes = chosen.groupBy("family").agg(_blocks(F.sum("chars")).alias("blocks"), F.min("doc_id").alias("first_id"))
    block = F.when(F.col("doc_id") == F.col("first_id"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")))
    dealt = chosen.join(sizes, "family").select("family", "doc_id", "text", F.lit(True).alias("asks"), F.explode(block).alias("low"), F.lit(0).alias("high"))
    within = staged(_searched(dealt, percent), "links_within")
    large = sizes.filter("blocks > 1").select("family")
    if large.isEmpty():
        return within
    return within.unionByName(_links_across(chosen, large, within, percent))


def _links_across(chosen: DataFrame, large: DataFrame, within: DataFrame, percent: int) -> DataFrame:
    """Links between the blocks of large families.

    The largest group that the blocks have found in a family needs no search of its own any more.  All
    other texts are searched for in every block, so the work grows with their number times the family.
    """
    groups = connected(within)
    slim = chosen.select("family", "doc_id", "chars").join(large, "family").dropDuplicates(["doc_id"])
    grouped = slim.join(groups, slim.doc_id == groups.node, "left").select("family", "doc_id", "chars", F.coalesce("component", "doc_id").alias("group"))
    by_group = grouped.groupBy("family", "group").agg(F.sum("chars").alias("chars"))
    main = by_group.groupBy("family").agg(F.max_by("group", F.struct("chars", "group")).alias("main"), F.max("chars").alias("main_chars"), F.sum("chars").alias("chars"))
    main = main.filter("chars > main_chars").select("family", "main", _blocks(F.col("main_chars")).alias("mains"), _blocks(F.col("chars") - F.col("main_chars")).alias("others"))
    asks = F.col("group") != F.col("main")
    place, meets = _meetings(asks)
    placed = grouped.join(main, "family").select("doc_id", asks.alias("asks"), place.alias("place"), meets.alias("meets"))
    dealt = (chosen.join(placed, "doc_id").withColumn("other", F.explode("meets"))
             .select("family", "doc_id", "text", "asks", F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")))
    return _searched(dealt, percent)


def _blocks(chars: Column) -> Column:
    return F.ceil(chars / BLOCK_CHARS).cast("int")


def _searched(dealt: DataFrame, percent: int) -> DataFrame:
    """Links among the texts of each ``family``, ``low`` and ``high``, each with one that ``asks``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        asks: list[bool] = []
        key = None
        for batch in batches:
            keys = list(zip(*(batch.column(x).to_pylist() for x in ("family", "low", "high"))))
            found = [s for text in text_slices(batch.column("text")) for s in shingle_sets(words_of(text))]
            links: list[tuple[int, int]] = []
            for now, doc_id, ask, entries in zip(keys, batch.column("doc_id").to_pylist(), batch.column("asks").to_pylist(), found):
                if now != key:
                    links += linked_groups(ids, sets, percent, asks)
                    ids, sets, asks, key = [], [], [], now
                ids.append(doc_id)
                sets.append(entries)
                asks.append(ask)
            yield _link_batch(links)
        yield _link_batch(linked_groups(ids, sets, percent, asks))

    placed = dealt.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "doc_id")
    return placed.mapInArrow(search, "a long, b long")
