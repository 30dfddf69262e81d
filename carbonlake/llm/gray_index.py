"""A hierarchical index over groups of 64-bit fingerprints in Gray order.

Neighbours in Gray order share most bits, so runs of them have long common
patterns. A node of the index keeps the bits on which all fingerprints below it
agree and its parent doesn't have yet. A search goes down from the top and adds
up the differing bits; once there are too many, everything below is skipped.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS = 1 << 21      # (fingerprint, node) pairs looked at together


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes over runs of ``FANOUT`` entries of the level below, per group."""

    def __init__(self, sizes: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.sizes = -(-sizes // FANOUT)               # nodes of each group
        first = np.cumsum(sizes) - sizes
        node_first = np.cumsum(self.sizes) - self.sizes
        group = np.repeat(np.arange(len(sizes)), self.sizes)
        self.start = first[group] + FANOUT * (np.arange(len(group)) - node_first[group])
        self.end = np.minimum(self.start + FANOUT, (first + sizes)[group])
        self.ones = np.bitwise_and.reduceat(ones, self.start)     # 1 in all below
        self.zeros = np.bitwise_and.reduceat(zeros, self.start)   # 0 in all below


def _one(label: np.ndarray, level: _Level) -> np.ndarray:
    """The label that all entries below each node have, or -1."""
    low, high = np.minimum.reduceat(label, level.start), np.maximum.reduceat(label, level.start)
    return np.where(low == high, low, -1)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the smallest entry of each component) with links a - b."""
    parent = np.arange(len(label))
    a, b = label[a], label[b]
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent[label]
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def linked_groups(group: np.ndarray, codes: np.ndarray, most_bits: int) -> np.ndarray:
    """For each code, the position of a code of the same group to which a chain
    of codes with at most ``most_bits`` differing bits leads; the same position
    for all codes of a chain. ``group`` may be in any order."""
    order = np.lexsort((gray_rank(codes), group))
    sorted_group, sorted_codes = group[order], codes[order]
    new = np.ones(len(group), bool)
    new[1:] = sorted_group[1:] != sorted_group[:-1]
    first = np.nonzero(new)[0]
    sizes = np.diff(np.append(first, len(group)))
    label = np.arange(len(group))
    height = np.ceil(np.log(np.maximum(sizes, 2)) / np.log(FANOUT) - 1e-9).astype(int)
    for h in np.unique(height[sizes > 1]):
        own = (height == h) & (sizes > 1)
        rows = np.nonzero(np.repeat(own, sizes))[0]
        label[rows] = rows[_search(sorted_codes[rows], sizes[own], int(h), most_bits)]
    out = np.empty(len(group), np.int64)
    out[order] = order[label]
    return out


def _search(codes: np.ndarray, sizes: np.ndarray, height: int, most_bits: int) -> np.ndarray:
    """``linked_groups`` for consecutive groups that need the same height."""
    levels, ones, zeros, n = [], codes, ~codes, sizes
    for _ in range(height):
        levels.append(_Level(n, ones, zeros))
        ones, zeros, n = levels[-1].ones, levels[-1].zeros, levels[-1].sizes
    label = np.arange(len(codes))
    near = np.nonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= most_bits)[0]
    group = np.repeat(np.arange(len(sizes)), sizes)
    near = near[group[near] == group[near + 1]]
    label = _join(label, near, near + 1)
    step = max(1, PAIRS // FANOUT ** height)
    for begin in range(0, len(codes), step):
        query = np.arange(begin, min(begin + step, len(codes)))
        node = group[query]                      # each group has one top node
        top = levels[-1]
        differing = np.bitwise_count((codes[query] & top.zeros[node])
                                     | (~codes[query] & top.ones[node])).astype(np.int64)
        same = [label]
        for level in levels:
            same.append(_one(same[-1], level))
        for depth in range(height, 0, -1):
            level = levels[depth - 1]
            # Nothing to learn where all below already belongs to the query's component.
            keep = (differing <= most_bits) & (same[depth][node] != label[query])
            query, node, differing = query[keep], node[keep], differing[keep]
            width = level.end[node] - level.start[node]
            at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            below = np.repeat(level.start[node], width) + at
            query, node, differing = (np.repeat(x, width) for x in (query, node, differing))
            known = level.ones[node] | level.zeros[node]
            one, zero = (levels[depth - 2].ones, levels[depth - 2].zeros) if depth > 1 \
                else (codes, ~codes)
            differing += np.bitwise_count(((codes[query] & zero[below])
                                           | (~codes[query] & one[below])) & ~known)
            node = below
        found = differing <= most_bits
        label = _join(label, query[found], node[found])
    return label
