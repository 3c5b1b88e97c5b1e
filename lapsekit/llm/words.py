"""Words of a text column as 64-bit hashes, computed for a whole Arrow batch at once.

Separators are ASCII characters, and every byte of a non-ASCII character lies
above 0x7F, so words are found on the UTF-8 bytes. A-Z count as a-z. Equal
words have equal hashes; two of a billion different words share one with a
chance of about three in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Every ASCII character but letters and digits ends a word.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

SLICE_BYTES = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64)
_CODES = mix((_LOWER + np.uint64(1)) * _STEP)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and byte offsets of runs of rows of about ``SLICE_BYTES``."""
    texts = texts.cast(pa.large_string())
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    begins = inside & ~before
    starts = np.flatnonzero(begins[inside])
    bounds = np.searchsorted(np.flatnonzero(begins), offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    letters = data[inside]
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    return mix(np.add.reduceat(_CODES[letters] * powers[place], starts)), bounds


def hash_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashed shingles of all texts in a slice, and where each text's begin."""
    for row, data, offsets in slices(pc.fill_null(texts, "")):
        words, bounds = hash_words(data, offsets, WHITE_SPACE)
        counts = np.diff(bounds)
        # A word starts a shingle of the next ``size`` words, or of what its text has left.
        left = np.repeat(bounds[1:], counts) - np.arange(len(words))
        chained = words.copy()
        for k in range(1, size):
            at = np.flatnonzero(left > k)
            chained[at] = (chained[at] ^ (chained[at] >> np.uint64(29))) * _STEP + words[at + k]
        n = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
        ends = np.append(0, np.cumsum(n))
        yield row, chained[np.repeat(bounds[:-1] - ends[:-1], n) + np.arange(ends[-1])], ends
