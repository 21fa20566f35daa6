"""Suffix trees built online, with longest common extensions in constant time.

The tree of a sequence is grown symbol by symbol (Ukkonen).  Its Euler tour
visits every node before, between and after its children; the smallest string
depth between the visits of two leaves is that of their lowest common ancestor,
which is how far the two suffixes agree.
"""

from __future__ import annotations

from array import array

import numpy as np


class SuffixTree:
    """Suffix tree of ``symbols``, integers from 1 on; the end counts as smaller than any symbol."""

    def __init__(self, symbols: list[int]):
        self.text = [*symbols, 0]
        self.width = max(self.text) + 1
        self._grow()
        self._tour()

    def _grow(self) -> None:
        text, width, size = self.text, self.width, len(self.text)
        # A tree has fewer inner nodes than leaves; node 0 is the root.
        start, stop, link = (array("q", bytes(16 * size)) for _ in range(3))
        child: dict[int, int] = {}
        count = 1
        node = edge = length = pending = 0  # the place reached, and suffixes still to be added
        for place, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = place
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    start[count], stop[count] = place, size
                    child[key] = count
                    count += 1
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    middle = first + length
                    if middle >= stop[below]:  # the place lies beyond this edge
                        span = stop[below] - first
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[middle] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    start[count], stop[count], start[below] = first, middle, middle
                    start[count + 1], stop[count + 1] = place, size
                    child[key] = count
                    child[count * width + text[middle]] = below
                    child[count * width + symbol] = count + 1
                    if unlinked:
                        link[unlinked] = count
                    unlinked = count
                    count += 2
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - pending + 1
        self.count, self.start, self.stop, self.child = count, start, stop, child

    def _tour(self) -> None:
        """Visit the inner nodes before, between and after their children, in the order of the symbols."""
        size, count = len(self.text), self.count
        edges = np.fromiter(self.child.keys(), np.int64, len(self.child))
        order = np.argsort(edges)
        below = np.fromiter(self.child.values(), np.int64, len(self.child))[order]
        first = np.searchsorted(edges[order] // self.width, np.arange(count + 1)).tolist()
        start, stop = (np.frombuffer(places, np.int64) for places in (self.start, self.stop))
        children = list(zip(below.tolist(), (stop[below] - start[below]).tolist()))
        del self.child, self.start, self.stop
        tour: list[int] = []
        visits: list[int] = []
        leaves: list[int] = []
        stack = [(0, iter(children[:first[1]]))]
        while stack:
            depth, rest = stack[-1]
            for node, span in rest:
                tour.append(depth)
                if first[node] == first[node + 1]:
                    visits.append(len(tour))
                    leaves.append(size - depth - span)
                else:
                    stack.append((depth + span, iter(children[first[node]:first[node + 1]])))
                    break
            else:
                stack.pop()
        self.depths = np.array(tour)
        self.visit, self.rank = np.empty(size, np.int64), np.empty(size, np.int64)
        self.visit[leaves] = visits  # visits before each suffix
        self.rank[leaves] = np.arange(size)  # place of each suffix in ascending order

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places share, for each pair of places."""
        low, high = np.minimum(self.visit[one], self.visit[other]), np.maximum(self.visit[one], self.visit[other])
        level = np.frexp(high - low)[1] - 1
        result = np.zeros(len(low), np.int64)
        # Row k of the table holds the minima of 2^k neighbours; only one row is kept at a time.
        row = self.depths
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                row = np.minimum(row[:-(1 << (k - 1))], row[1 << (k - 1):])
            asked = np.flatnonzero(level == k)
            result[asked] = np.minimum(row[low[asked]], row[high[asked] - (1 << k)])
        return result
