"""Deep-shallow sorting of byte strings, and what their order says about repeats."""

from __future__ import annotations

import numpy as np

WORD = 8  # bytes that multikey quicksort compares at once
SHALLOW = 32  # bytes; strings equal so far are ordered by a blind trie


def common_start(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    return n if a == b else n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class BlindTrie:
    """Orders strings that share a long start, looking only at the bytes where they branch.

    An inner node is ``[depth, {byte: child}]``, a leaf ``(string, numbers)``; the
    end of a string counts as byte -1.  A new string follows the branching bytes
    to some leaf, is compared with that one string, and branches off where they
    differ.
    """

    def __init__(self, text: bytes, number: int):
        self.root: list | tuple = (text, [number])

    def add(self, text: bytes, number: int) -> None:
        node = self.root
        while isinstance(node, list):
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1) or next(iter(children.values()))
        other, numbers = node
        if text == other:
            numbers.append(number)
            return
        same = common_start(text, other)
        mine = text[same] if same < len(text) else -1
        above, edge, node = None, None, self.root
        while isinstance(node, list) and node[0] < same:
            above, edge = node, text[node[0]]
            node = node[1][edge]
        leaf = (text, [number])
        if isinstance(node, list) and node[0] == same:
            node[1][mine] = leaf
            return
        split = [same, {mine: leaf, other[same] if same < len(other) else -1: node}]
        if above is None:
            self.root = split
        else:
            above[1][edge] = split

    def order(self) -> list[int]:
        out, left = [], [self.root]
        while left:
            node = left.pop()
            if isinstance(node, list):
                left += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                out += node[1]
        return out


def deep_shallow_order(texts: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Numbers of ``texts`` in ascending order.

    Multikey quicksort splits them word by word; those that still agree after
    ``shallow`` bytes go into a blind trie.
    """
    out: list[int] = []
    left: list[tuple[list[int], int]] = [(list(range(len(texts))), 0)]
    while left:
        group, depth = left.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            trie = BlindTrie(texts[group[0]], group[0])
            for i in group[1:]:
                trie.add(texts[i], i)
            out += trie.order()
        else:
            words = [texts[i][depth:depth + WORD] for i in group]
            pivot = sorted((words[0], words[len(words) // 2], words[-1]))[1]
            same = [i for i, w in zip(group, words) if w == pivot]
            left.append(([i for i, w in zip(group, words) if w > pivot], depth))
            # A word cut short by the end of the text is the whole rest of it.
            left.append((same, depth + WORD if len(pivot) == WORD else shallow))
            left.append(([i for i, w in zip(group, words) if w < pivot], depth))
    return out


class Classes:
    """Which of ``texts`` agree in their first bytes, for any number of bytes."""

    def __init__(self, texts: list[bytes]):
        order = deep_shallow_order(texts)
        self.shared = np.array([common_start(texts[a], texts[b]) for a, b in zip(order, order[1:])], np.int32)
        self.place = np.empty(len(texts), np.int64)
        self.place[order] = np.arange(len(texts))

    def at(self, depth: int) -> np.ndarray:
        """One number for each text; texts of at least ``depth`` bytes share it if they agree that far."""
        return np.concatenate([[0], np.cumsum(self.shared < depth)])[self.place]


def repeated_starts(texts: list[bytes], anchor: np.ndarray, last: np.ndarray, times: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each text, ranges of starts whose next ``length`` bytes occur more than once at the same distance from an anchor.

    A text is searched from its first byte to ``last``, and stands for ``times``
    equal ones.  What lies after the anchors and, turned round, before them is
    sorted once; a start's bytes are equal where both sides agree far enough.
    """
    after = Classes([t[a:] for t, a in zip(texts, anchor.tolist())])
    before = Classes([t[:a][::-1] for t, a in zip(texts, anchor.tolist())])
    hits = []
    for back in range(int((anchor - last).min()), int(anchor.max()) + 1):
        rows = np.flatnonzero((anchor - last <= back) & (back <= anchor))
        both = after.at(length - back)[rows] * len(texts) + before.at(back)[rows]
        _, group, n = np.unique(both, return_inverse=True, return_counts=True)
        found = rows[(n[group] > 1) | (times[rows] > 1)]
        hits.append(np.stack([found, anchor[found] - back]))
    row, start = np.concatenate(hits, axis=1)
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])) if len(row) else row
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    for r, a, b in zip(row[new].tolist(), start[new].tolist(), start[np.append(new[1:], len(row)) - 1].tolist() if len(row) else []):
        out[r].append((a, b))
    return out
