"""Runs of chosen characters in many texts at once, read from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.common import row_ranges

BYTES_AT_ONCE = 4_000_000  # of text that a task splits in one go
ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` (text, ...) in parts of about ``BYTES_AT_ONCE`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for first, last in row_ranges(sizes, BYTES_AT_ONCE):
            yield batch.slice(first, last - first)


def text_runs(texts: pa.Array, member: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, pa.Array]:
    """All maximal runs of member characters, A-Z in lower case, and the number of the text that each is from.

    ``member`` marks the bytes that belong to runs.  Null texts have none.
    """
    # widened after lowering: on a widened slice, lowering loses where its texts start
    lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    _, offsets, data = lowered.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lowered.offset:lowered.offset + len(lowered) + 1] if len(lowered) else np.zeros(1, np.int64)
    codes = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = member(codes)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(codes)]
    first[edges] = inside[edges]  # a run ends with its text
    begins = np.flatnonzero(first)
    kept = codes[inside]
    starts = (np.cumsum(inside) - 1)[begins]
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(starts, len(kept)).astype(np.int64)), pa.py_buffer(kept))
    return np.searchsorted(offsets, begins, "right") - 1, words


def counted_terms(rows: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Text number, term number and occurrences of every distinct run of each text, and the terms by number."""
    encoded = words.dictionary_encode()
    width = max(len(encoded.dictionary), 1)
    keys, n = np.unique(rows * width + encoded.indices.to_numpy(), return_counts=True)
    return keys // width, keys % width, n, encoded.dictionary
