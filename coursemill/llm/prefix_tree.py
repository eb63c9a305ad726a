"""Exact set-similarity search in a prefix tree of ordered sets."""

from __future__ import annotations

import numpy as np

WIDE = 8  # nodes with more children than this test them all at once


class _Node:
    """A run of set entries that all sets below it share, after the same beginning."""

    __slots__ = ("entries", "depth", "children", "members", "smallest", "largest", "left", "parent", "fan")

    def __init__(self, entries: np.ndarray, depth: int, parent: _Node | None) -> None:
        self.entries, self.depth, self.parent = entries, depth, parent  # depth: entries up to its end
        self.children: list[_Node] = []
        self.fan: _Fan | None = None
        self.members: list[int] = []
        self.smallest, self.largest, self.left = 1 << 62, 0, 0

    def add(self, member: int, size: int) -> None:
        self.members.append(member)
        node: _Node | None = self
        while node:
            node.smallest, node.largest, node.left = min(node.smallest, size), max(node.largest, size), node.left + 1
            node = node.parent


class _Fan:
    """The many children of a node, of which one vector operation leaves out most by their first entries.

    The bound is the one of ``_search``, taken after a quarter of each child's run: sets with little in
    common fail it there already, so a family of many loosely related sets stays cheap.
    """

    def __init__(self, node: _Node) -> None:
        self.nodes = node.children
        sizes = np.array([-(-len(n.entries) // 4) for n in self.nodes])
        self.heads = np.concatenate([n.entries[:size] for n, size in zip(self.nodes, sizes)])
        self.begin = np.cumsum(sizes) - sizes
        self.last = self.heads[self.begin + sizes - 1]
        self.depth = node.depth + sizes
        self.smallest = np.array([n.smallest for n in self.nodes])
        self.largest = np.array([n.largest for n in self.nodes])

    def hopeful(self, own: np.ndarray, present: np.ndarray, percent: int, overlap: int) -> list[_Node]:
        """The children that may still lead to a set similar enough to ``own``."""
        shared = overlap + np.add.reduceat(present[self.heads], self.begin, dtype=np.int64)
        rest = len(own) - np.searchsorted(own, self.last, side="right")
        best = np.minimum(np.maximum(self.depth + rest, self.smallest), self.largest)
        reachable = (100 + percent) * (shared + np.minimum(rest, best - self.depth)) >= percent * (len(own) + best)
        return [self.nodes[i] for i in np.flatnonzero(reachable)]


def _build(sets: list[np.ndarray]) -> tuple[_Node, list[_Node]]:
    """The tree of all sets, and the node at which each set ends."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    root = _Node(np.zeros(0, np.int64), 0, None)
    ends: list[_Node] = [root] * len(sets)
    last, node = np.zeros(0, np.int64), root
    for i in order:
        own = sets[i]
        n = min(len(own), len(last))
        differ = np.flatnonzero(own[:n] != last[:n])
        common = int(differ[0]) if len(differ) else n
        while node.depth - len(node.entries) >= common and node.parent:
            node = node.parent
        if node.depth > common:  # cut the run where the new set leaves it
            upper = _Node(node.entries[:len(node.entries) - (node.depth - common)], common, node.parent)
            upper.smallest, upper.largest, upper.left = node.smallest, node.largest, node.left
            upper.children = [node]
            node.parent.children[-1] = upper
            node.entries, node.parent = node.entries[len(upper.entries):], upper
            node = upper
        if len(own) > common:
            child = _Node(own[common:], len(own), node)
            node.children.append(child)
            node = child
        node.add(i, len(own))
        ends[i], last = node, own
    stack = [root]
    while stack:
        node = stack.pop()
        node.fan = _Fan(node) if len(node.children) > WIDE else None
        stack += node.children
    return root, ends


def linked_groups(ids: list[int], sets: list[np.ndarray], percent: int, asks: list[bool] | None = None) -> list[tuple[int, int]]:
    """Link each group of sets connected by a Jaccard similarity of ``percent`` or more to its first set.

    ``sets`` are sorted and distinct.  Groups grow breadth first: each set searches the tree for sets
    not reached yet, so a large group of copies needs about one search of the whole tree.
    Sets that do not ask, if ``asks`` is given, count as linked with each other already.
    """
    if len(ids) < 2:
        return []
    values, dense = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(dense.astype(np.int64), np.cumsum([len(s) for s in sets])[:-1])
    root, ends = _build(sets)
    present = np.zeros(len(values), bool)
    reached = [False] * len(ids)
    links = []

    def reach(member: int) -> None:
        reached[member] = True
        node: _Node | None = ends[member]
        while node:
            node.left -= 1
            node = node.parent

    asks = asks or [True] * len(ids)
    for seed in range(len(ids)):
        if reached[seed] or not asks[seed]:
            continue
        reach(seed)
        queue = [seed]
        while queue and root.left:
            at = queue.pop()
            present[sets[at]] = True
            near = [x for x in _search(root, sets[at], present, percent) if not reached[x]]
            present[sets[at]] = False
            asking = [x for x in near if asks[x]]
            for x in asking:
                reach(x)
            known = [x for x in near if not asks[x]][:1]
            links += [(ids[seed], ids[x]) for x in asking + known]
            queue += asking
    return links


def _search(root: _Node, own: np.ndarray, present: np.ndarray, percent: int) -> list[int]:
    """Sets below ``root`` with at least ``percent`` per cent similarity to ``own``."""
    found, size = [], len(own)
    stack = [(root, 0)]
    while stack:
        node, overlap = stack.pop()
        if not node.left:
            continue
        rest = size
        if len(node.entries):
            overlap += int(np.count_nonzero(present[node.entries]))
            rest = size - int(np.searchsorted(own, node.entries[-1], side="right"))
        if node.members and (100 + percent) * overlap >= percent * (size + node.depth):
            found += node.members
        # the set size below this node that could still come closest
        best = min(max(node.depth + rest, node.smallest), node.largest)
        if (100 + percent) * (overlap + min(rest, best - node.depth)) >= percent * (size + best):
            children = node.fan.hopeful(own, present, percent, overlap) if node.fan else node.children
            stack += [(child, overlap) for child in children]
    return found
