"""Cheapest repairs of sequences of turns, computed on a grammar that compresses them.

A turn counts as a symbol: the initial of its role and what is wrong with it.  ``transfers`` compresses all sequences it is
given with Re-Pair: the most frequent pair of neighbouring symbols becomes a new symbol, again and again.
Each symbol has one transfer matrix: for every two states of the repaired conversation, the least cost of
going from one to the other over the symbol's turns, and the edits that do it.  A rule's matrix is the min-plus
product of its two parts, computed once for all sequences that hold the pair.

Edits are K (keep), R (change the role), D (delete) and I (insert).  Among edits of equal cost the
least string wins.  It may be chosen part by part: the edits of one symbol between the same two states never begin one
another, since every turn has one edit and insertions stand before the turn they belong to.
"""

from __future__ import annotations

import numpy as np

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
_USER_AFTER = (START, SYSTEM, ASSISTANT)
NO_WAY = None
# A rope of edits is a string or a pair of ropes, so that products share their parts.
Rope = "str | tuple"
Matrix = "list[list[tuple[int, Rope] | None]]"
INSERTED = [[(0, ""), None, (INSERT, "I"), (2 * INSERT, "II")], [None, (0, ""), (INSERT, "I"), (2 * INSERT, "II")],
            [None, None, (0, ""), (INSERT, "I")], [None, None, (INSERT, "I"), (0, "")]]


def flat(rope: Rope) -> str:
    if isinstance(rope, str):
        return rope
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(parts)


def product(left: Matrix, right: Matrix) -> Matrix:
    """Min-plus product; ties go to the least edits."""
    out = []
    for row in left:
        cells = []
        for to in range(4):
            best = NO_WAY
            for via in range(4):
                if row[via] is None or right[via][to] is None:
                    continue
                found = row[via][0] + right[via][to][0], (row[via][1], right[via][to][1])
                if best is None or found[0] < best[0] or found[0] == best[0] and flat(found[1]) < flat(best[1]):
                    best = found
            cells.append(best)
        out.append(cells)
    return out


def turn_matrix(role: str, fault: str) -> Matrix:
    """Transfer matrix of one turn: ``role`` is s, u, a or x (any other), ``fault`` d (must go), t (truncated) or '-'."""
    ways: Matrix = [[NO_WAY] * 4 for _ in range(4)]
    if fault != "d":
        extra = TRUNCATED if fault == "t" else 0
        if role == "s":
            ways[START][SYSTEM] = extra, "K"
        for state in _USER_AFTER:
            ways[state][USER] = (extra, "K") if role == "u" else (extra + REROLE, "R")
        ways[USER][ASSISTANT] = (extra, "K") if role == "a" else (extra + REROLE, "R")
    for state in range(4):
        ways[state][state] = DELETE, "D"
    return product(INSERTED, ways)


def compressed(sequences: list[list[int]], symbols: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Re-Pair: sequences of new symbols, and the pair that each new symbol (from ``symbols`` on) stands for.

    It ends when no pair is frequent enough for its rule to save more than finding it costs.
    """
    text = np.array([x for s in sequences for x in (*s, -1)], np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        limit = symbols + len(rules)
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * limit + text[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < max(2, len(text) / 1000):
            break
        pair = int(kinds[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair // limit == pair % limit:  # of a run of equal symbols, every other pair
            first = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        text[at] = limit
        text = np.delete(text, at + 1)
        rules.append((pair // limit, pair % limit))
    ends = np.flatnonzero(text < 0)
    return [text[a:b].tolist() for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())], rules


def transfers(sequences: list[str]) -> list[Matrix]:
    """Transfer matrix of each sequence, given as two characters per turn (see ``turn_matrix``)."""
    kinds = sorted({s[i:i + 2] for s in sequences for i in range(0, len(s), 2)})
    number = {kind: i for i, kind in enumerate(kinds)}
    short, rules = compressed([[number[s[i:i + 2]] for i in range(0, len(s), 2)] for s in sequences], len(kinds))
    matrices = [turn_matrix(*kind) for kind in kinds]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    return [joined([matrices[x] for x in s]) for s in short]


def joined(parts: list[Matrix]) -> Matrix:
    """Product of neighbouring parts, joined two by two."""
    while len(parts) > 1:
        parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def cheapest(parts: list[Matrix]) -> tuple[int, list[str], str]:
    """Least cost of a whole conversation, the edits of each of its parts, and the insertions at its end.

    The result is empty, or a user and an assistant turn in turn, the first possibly after a system turn.
    """
    ways = {START: (0, "", [])}  # cost, all edits so far, edits by part
    for matrix in parts:
        reached: dict = {}
        for state, (cost, edits, own) in ways.items():
            for to, cell in enumerate(matrix[state]):
                if cell:
                    text = flat(cell[1])
                    found = cost + cell[0], edits + text, [*own, text]
                    if to not in reached or found[:2] < reached[to][:2]:
                        reached[to] = found
        ways = reached
    ends = [(cost + INSERTED[state][end][0], edits + INSERTED[state][end][1], own, INSERTED[state][end][1])
            for state, (cost, edits, own) in ways.items() for end in (START, ASSISTANT) if INSERTED[state][end]]
    cost, _, own, last = min(ends, key=lambda e: e[:2])
    return cost, own, last
