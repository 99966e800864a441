"""Texts of Arrow batches as blocks of bytes small enough to work on as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# The characters that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch with a binary column ``text`` into slices of about ``block_bytes``.

    Yields each slice with the bytes of its texts laid end to end and the
    texts' bounds in them.  A null text is empty; a longer text has a slice of
    its own, so whole texts are always seen.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        bounds = np.concatenate([[0], ends[first:last] - before])
        part = batch.slice(first, last - first)
        data = b"".join(t for t in part["text"].to_pylist() if t)
        yield part, np.frombuffer(data, np.uint8), bounds
        first = last


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where a word begins; texts never share a word."""
    space = IS_SPACE[data]
    begins = np.empty(len(data), bool)
    begins[1:] = space[:-1]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(begins & ~space)


def counts_between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted positions ``marks`` lie between neighbouring bounds."""
    return np.diff(np.searchsorted(marks, bounds))
