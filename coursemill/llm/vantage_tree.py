"""Joining 64-bit fingerprints by Hamming distance with vantage-point trees.

A node holds one fingerprint, the vantage point, and a border: fingerprints up to that distance from it lie
inside, all others outside.  By the triangle inequality a fingerprint within ``reach`` of another one differs from
it by at most ``reach`` in its distance to the vantage point, so only those near the border can have partners
on the other side.  A pair that a border parts is found outside: its inner fingerprint visits that side as well.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 128  # fingerprints that are compared directly
_CELLS = 1 << 22  # comparisons held at once


class Node(NamedTuple):
    vantage: int
    border: int
    inside: "Node | int"
    outside: "Node | int"


def distances(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage))


def _border(points: np.ndarray, reach: int) -> tuple[int, int] | None:
    """A vantage point and border that leave the least work on both sides, or none if little is saved."""
    n, best = len(points), None
    for vantage in points[[0, n // 3, 2 * n // 3]].tolist():
        inside = np.cumsum(np.bincount(distances(points, vantage), minlength=65)).astype(float)
        visiting = inside - np.concatenate([np.zeros(reach), inside[:-reach]]) if reach else 0 * inside
        work = inside ** 2 + (n - inside) * (n - inside + visiting)
        border = int(work.argmin())
        if best is None or work[border] < best[0]:
            best = work[border], vantage, border
    return best[1:] if best[0] < 0.95 * n * n else None


def _sides(points: np.ndarray, home: np.ndarray, vantage: int, border: int, reach: int):
    """Which rows go inside and outside, and which of them are at home there; rows not at home only visit."""
    away = distances(points, vantage).astype(int)
    inner = away <= border
    return (np.where(home, inner, away <= border + reach), home), (away > border - reach, home & ~inner)


def shards(sample: np.ndarray, rows: int, reach: int) -> tuple["Node | int", int]:
    """A tree that deals fingerprints to shards of about ``rows`` of the sample each, and the number of shards."""
    count = 0

    def grown(points: np.ndarray) -> Node | int:
        nonlocal count
        found = _border(points, reach) if len(points) > rows else None
        if found is None:
            count += 1
            return count - 1
        inner = distances(points, found[0]) <= found[1]
        return Node(*found, grown(points[inner]), grown(points[~inner]))

    return grown(sample), count


def dealt(points: np.ndarray, tree: "Node | int", reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, the shard each goes to, and whether it is at home there; every row has one home."""
    rows, shard, at_home = [], [], []
    stack = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, own, home = stack.pop()
        if isinstance(node, int):
            rows.append(own)
            shard.append(np.full(len(own), node))
            at_home.append(home)
            continue
        for side, (goes, stays) in zip((node.inside, node.outside), _sides(points[own], home, node.vantage, node.border, reach)):
            stack.append((side, own[goes], stays[goes]))
    return np.concatenate(rows), np.concatenate(shard), np.concatenate(at_home)


def linked_rows(points: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers linked to the first row that pairs within ``reach`` connect them to.

    ``points`` are distinct among the rows at ``home``; pairs of two visitors are left to their own shard.
    """
    firsts, seconds = [np.zeros(0, int)], [np.zeros(0, int)]
    stack = [(np.arange(len(points)), home)]
    while stack:
        own, at_home = stack.pop()
        here = own[at_home]
        if not len(here) or len(own) < 2:
            continue
        found = _border(points[here], reach) if len(here) > LEAF else None
        if found:
            stack += [(own[goes], stays[goes]) for goes, stays in _sides(points[own], at_home, *found, reach)]
            continue
        step = max(1, _CELLS // len(own))
        for first in range(0, len(here), step):
            near = np.bitwise_count(points[here[first:first + step], None] ^ points[own]) <= reach
            a, b = np.nonzero(near)
            firsts.append(here[first + a])
            seconds.append(own[b])
    first, second = np.concatenate(firsts), np.concatenate(seconds)
    label = np.arange(len(points))
    while True:  # the smallest row number spreads along the pairs
        least = np.minimum(label[first], label[second])
        after = label.copy()
        np.minimum.at(after, first, least)
        np.minimum.at(after, second, least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    members = np.flatnonzero(label != np.arange(len(points)))
    return label[members], members
