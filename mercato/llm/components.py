"""Connected parts of links that fit one task."""

from __future__ import annotations

import numpy as np


def local_roots(count: int, left: np.ndarray, right: np.ndarray,
                roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest node that each of ``count`` nodes reaches over the given links.

    ``roots`` continues an earlier result, so links can come in portions.
    """
    roots = np.arange(count) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (further := roots[roots]).tobytes() != roots.tobytes():
            roots = further
