"""Join sets of hashes by Jaccard similarity with signature trees, inside one task.

Every hash that at least two sets share gets a bit, folded to ``WIDTH`` bits when there are
more.  Leaves of the tree are sets ordered by size; an inner node holds the OR of its
children's bitmaps and the range of their sizes.  Two trees are walked together from the
roots: a pair of nodes is left out when even the largest overlap that its bitmaps and sizes
allow is too small for any two sets below it, or when all sets below it are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
WIDTH = 1 << 14
#: Node pairs looked at together.
STEP = 2048


class Links:
    """Disjoint groups of hashable names."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def root(self, name: int) -> int:
        path, above = [], self.above
        while (up := above.get(name, name)) != name:
            path.append(name)
            name = up
        for one in path:
            above[one] = name
        return name

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.above[max(a, b)] = min(a, b)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common values of two ascending sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


class _Level:
    def __init__(self, bits, slack, low, high, starts):
        self.bits, self.slack, self.low, self.high, self.starts = bits, slack, low, high, starts


def _tree(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[list[_Level], bool]:
    """Levels of the tree, sets first, and whether no two hashes share a bit."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    bit = (np.cumsum(shared) - 1)[place]
    kept = shared[place]
    owner, bit = owner[kept], bit[kept]
    n_bits = int(shared.sum())
    width = -(-min(max(n_bits, 1), WIDTH) // 64) * 64
    flags = np.zeros((len(sets), width), bool)
    flags[owner, bit % width] = True
    bits = np.packbits(flags, axis=1).view("u8")
    slack = np.bincount(owner, minlength=len(sets)) - flags.sum(axis=1)
    levels = [_Level(bits, slack, sizes, sizes, np.arange(len(sets)))]
    while len(levels[-1].low) > 1:
        last = levels[-1]
        at = np.arange(0, len(last.low), FANOUT)
        levels.append(_Level(
            np.bitwise_or.reduceat(last.bits, at), np.maximum.reduceat(last.slack, at),
            np.minimum.reduceat(last.low, at), np.maximum.reduceat(last.high, at), last.starts[at]))
    return levels, n_bits <= width


def similar_pairs(names: np.ndarray, sets: list[np.ndarray], percent: int, links: Links,
                  side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Join in ``links`` all ``names`` whose sets are similar, and give the pairs that did so.

    ``percent`` is the least Jaccard similarity.  With ``side`` only sets of different sides
    are compared.
    """
    sizes = np.array([len(one) for one in sets])
    needed = lambda a, b: percent * (a + b)  # of (100 + percent) * overlap
    if len(sets) == 2:
        low, high = sorted(sizes.tolist())
        if (100 * low >= percent * high and links.root(int(names[0])) != links.root(int(names[1]))
                and (100 + percent) * overlap(*sets) >= needed(low, high)):
            links.join(int(names[0]), int(names[1]))
            yield int(names[0]), int(names[1])
        return
    order = np.argsort(sizes, kind="stable")
    names, sets, sizes = names[order], [sets[i] for i in order], sizes[order]
    side = None if side is None else side[order]
    levels, exact = _tree(sets, sizes)
    roots = np.array([links.root(int(name)) for name in names])
    waiting = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > STEP:
            waiting.append((depth, a[STEP:], b[STEP:]))
            a, b = a[:STEP], b[:STEP]
        level = levels[depth]
        near = 100 * level.high[a] >= percent * level.low[b]  # a never holds larger sets than b
        lowest, highest = np.minimum.reduceat(roots, level.starts), np.maximum.reduceat(roots, level.starts)
        joined = (lowest[a] == highest[a]) & (lowest[b] == highest[b]) & (lowest[a] == lowest[b])
        keep = near & ~joined
        if not depth:
            keep &= a != b
            if side is not None:
                keep &= side[a] != side[b]
        a, b = a[keep], b[keep]
        common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype="i8")
        most = np.minimum(common + np.minimum(level.slack[a], level.slack[b]), level.high[a])
        keep = (100 + percent) * most >= needed(level.low[a], level.low[b])
        a, b = a[keep], b[keep]
        if depth:
            below = len(levels[depth - 1].low)
            children = np.arange(FANOUT)
            x = (a[:, None, None] * FANOUT + children[:, None] + 0 * children).ravel()
            y = (b[:, None, None] * FANOUT + children + 0 * children[:, None]).ravel()
            real = (x <= y) & (y < below)
            if real.any():
                waiting.append((depth - 1, x[real], y[real]))
            continue
        changed = False
        for i, j in zip(a.tolist(), b.tolist()):
            one, other = int(names[i]), int(names[j])
            if links.root(one) != links.root(other) and (
                    exact or (100 + percent) * overlap(sets[i], sets[j]) >= needed(sizes[i], sizes[j])):
                links.join(one, other)
                changed = True
                yield one, other
        if changed:
            roots = np.array([links.root(int(name)) for name in names])
