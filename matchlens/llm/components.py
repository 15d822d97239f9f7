"""Connected components of the rows that one task holds."""

from __future__ import annotations

import numpy as np


class Forest:
    """Disjoint sets over row numbers, joined many pairs at a time."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            self.root[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(self.root, self.root[self.root]):
                self.root = self.root[self.root]
