"""Texts of an Arrow batch as one array of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value starts in them (and the last one ends)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), ends


def stretch(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1`` and so on, ``count`` numbers for each."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
