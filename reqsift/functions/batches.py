"""Executor-side helpers for processing Arrow string batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CODE_POINT_BITS = 21

# Bytes of text processed at a time. Limits task memory, as each character needs tens of bytes.
SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``SLICE_BYTES``."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), dtype="<u4")
    return code_points, pc.utf8_length(texts).to_numpy()


def code_points_to_strings(code_points: np.ndarray) -> pa.Array:
    """Decode each row of a code point matrix into a string."""
    num_rows, length = code_points.shape
    encoded = code_points.tobytes().decode("utf-32-le").encode()
    is_char_start = np.frombuffer(encoded, dtype=np.uint8) & 0xC0 != 0x80
    offsets = np.append(np.flatnonzero(is_char_start)[::length], len(encoded)).astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        num_rows, pa.py_buffer(offsets), pa.py_buffer(encoded)
    )


def count_per_row(rows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, item) pairs in ascending order, with their counts."""
    keys, counts = np.unique(rows.astype(np.int64) << 32 | items, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


class TextIndex:
    """Hash index from distinct texts to their positions, built once for repeated lookups."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._hashes = pd.Index(_hashes(texts))

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return the position of each query string, or -1 if it is not in the index."""
        if len(self._texts) <= len(queries) or not self._hashes.is_unique:
            return (
                pc.index_in(queries, self._texts)
                .fill_null(-1)
                .to_numpy()
                .astype(np.intp)
            )
        indices = self._hashes.get_indexer(_hashes(queries))
        is_equal = pc.equal(self._texts.take(np.maximum(indices, 0)), queries)
        return np.where(is_equal.to_numpy(zero_copy_only=False), indices, -1)


def _hashes(texts: pa.Array) -> np.ndarray:
    code_points, lengths = to_code_points(texts)
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], lengths)
    prefix_sums = np.cumsum(
        pd.util.hash_array(positions << CODE_POINT_BITS | code_points)
    )
    return np.diff(np.append(np.uint64(0), prefix_sums)[offsets])
