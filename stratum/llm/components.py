"""Connected components of a small graph held in arrays."""

from __future__ import annotations

import numpy as np


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node 0..size-1 the smallest node that the links ``a[k]``-``b[k]`` connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
