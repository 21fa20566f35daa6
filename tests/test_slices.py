"""Order statistics of slices against sorting each slice."""

from __future__ import annotations

import numpy as np
import pytest

from smogwatch.functions.slices import Slices


@pytest.mark.parametrize("values", [[3.5], [2.0, 2.0, 2.0, 2.0], None])
def test_slices_against_sorting(values):
    rng = np.random.default_rng(5)
    values = np.round(rng.lognormal(3, 1, 300), 0) if values is None else np.array(values)
    ends = np.sort(rng.integers(0, len(values) + 1, (500, 2)), axis=1)
    low, high = ends[ends[:, 0] < ends[:, 1]].T
    slices, parts = Slices(values), [values[a:b] for a, b in zip(low, high)]
    middle = slices.median(low, high)
    assert middle.tolist() == [np.median(part) for part in parts]
    assert slices.spread(low, high, middle).tolist() == [np.median(abs(p - m)) for p, m in zip(parts, middle)]
    limit = rng.choice([0.0, 2.0, 20.0, 20.5, 1e9], len(low))
    assert slices.below(low, high, limit).tolist() == [(p < x).sum() for p, x in zip(parts, limit)]
