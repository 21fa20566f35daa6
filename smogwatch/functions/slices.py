"""Order statistics of many slices of one array."""

from __future__ import annotations

import numpy as np


class Slices:
    """A wavelet matrix: ranks and counts in any slice, in steps that don't depend on its length.

    Level by level, the values are dealt by one bit of their rank, zeros first;
    the zeros before each place tell where a slice goes on in the next level.
    """

    def __init__(self, values: np.ndarray):
        self.distinct, rank = np.unique(values, return_inverse=True)
        self.levels = []
        for bit in reversed(range(len(self.distinct).bit_length())):
            one = (rank >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, (~one).cumsum())))
            rank = np.concatenate([rank[~one], rank[one]])

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value at place ``k``, from 0, of each slice in ascending order."""
        rank = np.zeros(len(k), np.int64)
        for bit, zeros in self.levels:
            before, until = zeros[low], zeros[high]
            one = k >= until - before
            rank += one.astype(np.int64) << bit
            k = k - np.where(one, until - before, 0)
            low = np.where(one, zeros[-1] + low - before, before)
            high = np.where(one, zeros[-1] + high - until, until)
        return self.distinct[rank]

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each slice are less than its ``limit``."""
        rank, count = np.searchsorted(self.distinct, limit), np.zeros(len(limit), np.int64)
        for bit, zeros in self.levels:
            before, until = zeros[low], zeros[high]
            one = (rank >> bit & 1).astype(bool)
            count += np.where(one, until - before, 0)
            low = np.where(one, zeros[-1] + low - before, before)
            high = np.where(one, zeros[-1] + high - until, until)
        return count

    def median(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The median of each slice: the mean of the middle two if its length is even."""
        size = high - low
        return (self.smallest(low, high, (size - 1) // 2) + self.smallest(low, high, size // 2)) / 2

    def distance(self, low: np.ndarray, high: np.ndarray, middle: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The distance from ``middle`` at place ``k``, from 0, of each slice's distances in ascending order."""
        # The k + 1 nearest values stand together in order; their first place is found by halving.
        first, last = np.zeros(len(k), np.int64), high - low - k - 1
        while (first < last).any():
            half = (first + last) // 2
            after = np.minimum(half + k + 1, high - low - 1)
            further = (first < last) & (
                middle - self.smallest(low, high, half) > self.smallest(low, high, after) - middle)
            first, last = np.where(further, half + 1, first), np.where(further, last, half)
        return np.maximum(middle - self.smallest(low, high, first), self.smallest(low, high, first + k) - middle)

    def spread(self, low: np.ndarray, high: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """The median distance of each slice's values from its ``middle``."""
        size = high - low
        return (self.distance(low, high, middle, (size - 1) // 2) + self.distance(low, high, middle, size // 2)) / 2
