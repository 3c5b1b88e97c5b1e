"""Compact integer columns for rows that hold the words of many documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(array: np.ndarray) -> bytes:
    """Compressed integers, their low bytes first: most words are frequent and have small numbers."""
    planes = array.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def stretch(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all members of lists that begin at ``starts`` and have ``lengths``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
