"""Whole columns of texts as one byte buffer, so that NumPy can work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at a time; it bounds the memory whatever the length of a text.
BLOCK = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each starts; needs texts without nulls."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets[:-1] - offsets[0]


def blocks(data: np.ndarray, breaks: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Consecutive spans of about ``size`` bytes that start where ``breaks`` (a table over byte values) is true, if such a byte is near."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        if end < len(data):
            near = np.flatnonzero(breaks[data[max(start + 1, end - 4096) : end]])
            if len(near):
                end = max(start + 1, end - 4096) + int(near[-1])
        yield start, end
        start = end


def spread_sums(values: np.ndarray, starts: np.ndarray, begin: int, out: np.ndarray) -> None:
    """Adds the rows of ``values``, which belong to the bytes from ``begin`` on, to the texts in ``out`` that start at ``starts``."""
    end = begin + len(values)
    first = np.searchsorted(starts, begin, side="right") - 1
    last = np.searchsorted(starts, end, side="left")
    cuts = np.maximum(starts[first:last] - begin, 0)
    out[first:last] += np.add.reduceat(values, cuts, axis=0)
