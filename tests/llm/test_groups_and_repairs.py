"""Centroid clustering, fingerprint groups and conversation repair against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from coursemill.llm import centroids, conversation_repair, simhash, vantage_tree
from coursemill.llm.centroids import clustered, loosening
from coursemill.llm.conversation_repair import ordered_turns, repair_report, repaired_turns, repairs
from coursemill.llm.hot_keys import joined_by_key
from coursemill.llm.simhash import fingerprint_groups
from coursemill.llm.turn_grammar import cheapest, compressed, transfers
from tests.llm.test_similarity import smallest_reachable


# ------------------------------------------------------------- clusters ----

def plain_clusters(points, start, rounds):
    centres = np.array(start, np.int64)
    for n in range(rounds + 1):
        squared = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = squared.argmin(axis=1)
        if n < rounds:
            centres = np.array([points[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centres)])
    return own, squared.min(axis=1), centres


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_k_means(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(rounds)
    points = np.concatenate([rng.normal(c, 9, (90, 5)) for c in (0, 30, 60, 200)]).round().astype(int)
    points[100:140] = points[100]  # equal rows, and two equal centroids, of which the second stays empty
    start = points[[0, 1, 100, 101, 300]].tolist()
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, point array<int>").withColumn("cluster", F.lit("clash"))
    own, distance, centres = plain_clusters(points, start, rounds)
    digest = lambda j: hashlib.sha256(",".join(map(str, centres[j].tolist())).encode()).hexdigest()
    want = [(i, int(j), int(d), int(distance[own == j].sum()), int(distance.sum()), digest(j)) for i, (j, d) in enumerate(zip(own, distance))]
    assert sorted(map(tuple, clustered(frame, start, rounds).collect())) == want


def test_clusters_of_nothing_and_of_one(spark):
    frame = spark.createDataFrame([(1, [5, 5]), (None, [-2, 6]), (1, [5, 5])], "id long, point array<int>")
    assert clustered(frame, [], 3).count() == 0 and clustered(frame.limit(0), [[0, 0]], 3).count() == 0
    rows = clustered(frame, [[0, 0]], 3).collect()
    assert sorted((r.id or 0, r.distance) for r in rows) == [(0, 17), (1, 9), (1, 9)]  # around (2, 5)


def test_lower_bounds_hold_in_every_sphere():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(200):
        old = rng.normal(size=(4, 3)) * 5
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.1, 2])
        radii = rng.uniform(0, 4, 4)
        allowed = loosening(old, new, radii)
        for i in range(4):
            x = rng.normal(size=(300, 3))
            x = old[i] + x / np.linalg.norm(x, axis=1)[:, None] * radii[i] * rng.uniform(0, 1, (300, 1))
            nearer = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
            others = np.arange(4) != i
            assert nearer[:, others].max() <= allowed[i] + 1e-9
            tighter += allowed[i] < 0.9 * np.linalg.norm(new - old, axis=1)[others].max()
    assert tighter > 200


# --------------------------------------------------------- fingerprints ----

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 40)
    rng = random.Random(5)
    long = ["w%d" % rng.randrange(999) for _ in range(3000)]
    texts = [None, "", " \t\n", "One", "one\x0bTWO", "one two", "É é x y", "x " * 500, " ".join(long)]
    for _ in range(150):
        words = list(long[:rng.choice([20, 400, 3000])])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fingerprint_groups(docs).collect()}
    assert got == {i: (p, want[i]) for i, p in enumerate(prints)}
    assert fingerprint_groups(docs.limit(0)).count() == 0
    repeated = fingerprint_groups(docs.filter("doc_id = 8").union(docs.filter("doc_id = 8")).withColumn("doc_id", F.when(F.rand(1) < 2, F.lit(4))))
    assert [r.component_id for r in repeated.collect()] == [4, 4]


@pytest.mark.parametrize("most", [500_000, 40])
def test_shards_find_every_pair(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 60)
    monkeypatch.setattr(simhash, "MOST_ROWS", most)
    monkeypatch.setattr(vantage_tree, "LEAF", 8)
    rng = random.Random(most)
    points = {rng.getrandbits(64) for _ in range(300)}
    for base in [*list(points)[:60], *[next(iter(points))] * 200]:  # pairs, and a crowd around one fingerprint
        points.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    points = sorted(p - 2**64 if p >> 63 else p for p in points)
    links = [(a, b) for a, b in itertools.combinations(points, 2) if ((a ^ b) % 2**64).bit_count() <= 2]
    found = simhash._links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), 2).collect()
    assert all(((r.a ^ r.b) % 2**64) for r in found)
    assert smallest_reachable(points, [tuple(r) for r in found]) == smallest_reachable(points, links)


def test_common_keys_join_without_losing_rows(spark):
    rows = spark.range(4000).select((F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))).alias("k"), "id")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    assert joined_by_key(rows, groups, "k", "n").agg(F.count("*"), F.sum("least")).first() == (4000, sum(range(3000, 4000)))


# -------------------------------------------------------- conversations ----

def plain_repair(symbols):
    """Cheapest edits by trying all states turn by turn; the state is the last role."""
    after = {"u": ("", "s", "a"), "a": ("u",), "s": ("",)}

    def opened(ways):
        for _ in range(2):
            for state, (cost, edits) in list(ways.items()):
                for to in "ua":
                    if state in after[to] and (cost + 5, edits + "I") < ways.get(to, (1 << 60, "")):
                        ways[to] = cost + 5, edits + "I"
        return ways

    ways = {"": (0, "")}
    for role, fault in symbols:
        found = {}
        for state, (cost, edits) in opened(ways).items():
            options = [(state, 2, "D")]
            if fault != "d":
                extra = 5 * (fault == "t")
                options += [(to, extra + (to != role), "K" if to == role else "R") for to in "sua" if state in after[to] and (to != "s" or role == "s")]
            for to, more, edit in options:
                found[to] = min(found.get(to, (1 << 60, "")), (cost + more, edits + edit))
        ways = found
    return min(way for state, way in opened(ways).items() if state in ("", "a"))


def test_grammar_gives_the_cheapest_and_least_edits():
    rng = random.Random(3)
    texts = ["".join(rng.choice("suax") + rng.choice("---td") for _ in range(rng.randint(1, 12))) for _ in range(300)] + ["u-a-" * 500 + "atu-" * 7]
    matrices = transfers(texts)
    for text, matrix in zip(texts, matrices):
        cost, parts, last = cheapest([matrix])
        assert (cost, "".join(parts) + last) == plain_repair([text[i:i + 2] for i in range(0, len(text), 2)])
        half = len(text) // 4 * 2
        if half:
            cost, parts, last = cheapest(transfers([text[:half], text[half:]]))
            assert (cost, "".join(parts) + last) == plain_repair([text[i:i + 2] for i in range(0, len(text), 2)])


def test_rules_expand_to_the_sequences():
    rng = random.Random(4)
    texts = [[rng.randrange(3) for _ in range(n)] for n in (1, 2, 5, 400)] + [[1] * 33]
    short, rules = compressed(texts, 3)

    def expanded(x):
        return [x] if x < 3 else expanded(rules[x - 3][0]) + expanded(rules[x - 3][1])

    assert [[y for x in s for y in expanded(x)] for s in short] == texts and sum(map(len, short)) < 250


def test_repairs_of_made_up_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 1)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "user", "Because."), (2, None, "user", "\t"),
            (3, 0, None, None), (4, 0, "user", "One."), (4, 1, "assistant", "cut off")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {1: (1, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
            2: (0, 1, 1, 0, 3, 5, "DKDR", sha("user:Why?\nassistant:Because.")),
            3: (0, 1, 0, 0, 0, 2, "D", sha("")), 4: (0, 0, 0, 1, 0, 4, "DD", sha("")), 5: (0, 0, 0, 0, 0, 0, "", sha(""))}
    found = repair_report(frame, ids).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    turns = ordered_turns(frame)
    assert [r.text for r in repaired_turns(turns, repairs(turns)).filter("conv_id = 1").orderBy("position").collect()] == ["Be kind.", "Hi!", "Hello."]
    assert repair_report(frame.limit(0), ids.limit(0)).count() == 0
