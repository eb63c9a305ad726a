"""Similarity operators against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.llm import near_duplicates
from coursemill.llm.components import connected
from coursemill.llm.near_duplicates import near_duplicate_groups
from coursemill.llm.neighbours import nearest_vectors
from coursemill.llm.prefix_tree import linked_groups


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_components_of_a_long_path_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (7, 3), (200, 201), (201, 200)]
    found = connected(spark.createDataFrame(links, "a long, b long"))
    rows = {r.node: r.component for r in found.collect()}
    assert rows == {**{i: 0 for i in range(61)}, 200: 200, 201: 200} and found.count() == len(rows)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_prefix_tree_finds_all_groups():
    rng = random.Random(1)
    for _ in range(60):
        bases = [rng.sample(range(200), rng.randint(1, 30)) for _ in range(4)]
        sets = []
        for _ in range(rng.randint(2, 25)):
            own = set(rng.choice(bases)) ^ set(rng.sample(range(200), rng.randint(0, 4)))
            sets.append(own or {0})
        links = linked_groups(list(range(len(sets))), [np.array(sorted(s), np.uint64) for s in sets], 80)
        true = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
        assert smallest_reachable(range(len(sets)), links) == smallest_reachable(range(len(sets)), true)


@pytest.mark.parametrize("block_chars", [4_000_000, 2_000])
def test_near_duplicates_against_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    bases = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)] for n in (3, 6, 40, 200, 400)]
    texts = [None, "", "  ", "A b", "a  B"]
    for _ in range(120):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    true = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(sets)), true)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), want[i]) for i, s in enumerate(sets)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_all_pairs_of_a_crowded_band_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 5)
    kinds = [i % 20 if i < 40 else 99 for i in range(70)]  # twenty pairs and one large group
    rows = [(i, bytearray(np.arange(64 * k, 64 * k + 64, dtype=np.uint32).tobytes()), [7]) for i, k in enumerate(kinds)]
    routes = spark.createDataFrame(rows, "doc_id long, signature binary, bands array<long>")
    found = {r.node: r.component for r in connected(near_duplicates._family_links(routes)).collect()}
    assert found == {i: kinds.index(k) for i, k in enumerate(kinds)}


def test_candidates_include_every_pair_at_the_threshold():
    rng = np.random.default_rng(12)
    signature = lambda entries: np.sort(entries)[:near_duplicates.SIGNATURE].astype(np.uint32)
    for turn in range(3000):
        size = int(rng.integers(2, 60)) * 10
        whole = rng.integers(0, 2**63, size, dtype=np.uint64)
        pair = (whole, whole[:size * 8 // 10]) if turn % 2 else (whole[:size * 9 // 10], whole[size // 10:])
        a, b = map(signature, pair)
        assert (near_duplicates._bands(a) == near_duplicates._bands(b)).any()
        assert near_duplicates.SIGNATURE * len(np.intersect1d(a, b)) >= near_duplicates.SHARED * min(len(a), len(b))


def test_repeated_ids_and_long_texts_are_joined(spark):
    long = " ".join(f"w{i % 7919}" for i in range(60_000))
    rows = [(5, long), (5, long + " end"), (3, long), (None, "a b c d e f"), (8, "a b c d e f")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 8), (3, 3), (5, 3), (5, 3), (8, 8)]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("id") % 50 == 0, 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(scores[r.vec_id] - r.score) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / 60 >= 0.9
    assert nearest_vectors(frame.filter("vec_id < 3"), F.col("id") == 0, 5).count() == 2
    assert nearest_vectors(frame.limit(0), F.col("id") == 0, 5).count() == 0
