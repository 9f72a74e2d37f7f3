"""Executor-side sparse feature matrices and model weights for batches of requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reqsift.functions.batches import TextIndex
from reqsift.functions.terms import TermCounts

# Packed amounts take one byte. This sentinel marks a double stored in the next eight entries.
_WIDE = 255


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``indexes`` and ``values``."""

    offsets: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.values * coefficients.take(self.indexes), self.offsets[:-1]
        )

    def dense(self, features: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per index in ``features``."""
        offsets, indexes, values = self
        # Map unselected features to an extra column that is dropped from the result.
        columns = np.full(indexes.max() + 1, len(features))
        columns[features] = np.arange(len(features))
        matrix = np.zeros((len(offsets) - 1, len(features) + 1), values.dtype)
        row_starts = np.repeat(
            np.arange(0, matrix.size, matrix.shape[1]), np.diff(offsets)
        )
        matrix.ravel()[row_starts + columns.take(indexes)] = values
        return matrix[:, :-1]


Unpack = Callable[[pa.Array], SparseRows]


class ModelFields(dict[str, np.ndarray]):
    """Lazily built arrays of one model's feature fields, aligned to all models' feature names.

    Features missing from this model are filled with 0.
    """

    def __init__(self, features: pa.Table, name_count: int) -> None:
        self._features = features
        self._name_count = name_count

    @property
    def knows_all_names(self) -> bool:
        return len(self._features) == self._name_count

    @cached_property
    def numbers_all_names(self) -> bool:
        """Whether every name's position equals its feature index, as for a single fitted model."""
        indexes = self._features["feature_index"]
        columns = self._features["column"]
        return self.knows_all_names and indexes.equals(columns)

    def __missing__(self, field: str) -> np.ndarray:
        values = self._features[field].to_numpy()
        self[field] = np.zeros(self._name_count, values.dtype)
        self[field][self._features["column"].to_numpy()] = values
        return self[field]


class FeatureMatrix(NamedTuple):
    """Raw feature values for a batch of requests, with one column per feature across all models.

    Entries are sorted by row and column. No row is empty because each contains the intercept.
    """

    names: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray
    row_starts: np.ndarray

    @classmethod
    def of(
        cls, entries: TermCounts, names: pa.Array, index: TextIndex
    ) -> FeatureMatrix:
        """Build a matrix from ``entries``, dropping features that are not in ``names``."""
        columns = index.find(entries.terms)[entries.columns]
        matched = np.flatnonzero(columns >= 0)
        matched = matched[np.argsort(entries.rows[matched] << 32 | columns[matched])]
        rows = entries.rows[matched]
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        return cls(names, rows, columns[matched], entries.counts[matched], row_starts)

    @classmethod
    def unpack(
        cls, packed: pa.Array, entry_dtype: np.dtype, names: pa.Array
    ) -> FeatureMatrix:
        """Deserialise rows produced by ``pack`` into a matrix."""
        packed = packed.cast(pa.binary())
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int32, packed.offset + len(packed) + 1)[
            packed.offset :
        ]
        entries = np.frombuffer(data[bounds[0] : bounds[-1]], entry_dtype)
        bounds = (bounds - bounds[0]) // entry_dtype.itemsize
        columns = entries["column"].astype(np.intp)
        amounts = entries["amount"].astype(float)
        if len(payload_indexes := np.flatnonzero(columns == len(names))):
            amounts[payload_indexes[::8] - 1] = entries["amount"][payload_indexes].view(
                "<f8"
            )
            is_feature = columns != len(names)
            columns = columns[is_feature]
            amounts = amounts[is_feature]
            bounds = bounds - np.searchsorted(payload_indexes, bounds)
        rows = np.repeat(np.arange(len(packed)), np.diff(bounds))
        return cls(names, rows, columns, amounts, bounds[:-1])

    def pack(self, entry_dtype: np.dtype) -> pa.Array:
        """Serialise each row to binary. Nearly all amounts are small counts that fit in a byte."""
        byte_amounts = self.amounts.clip(0, _WIDE - 1).astype(np.uint8)
        wide_indexes = np.flatnonzero(byte_amounts != self.amounts)
        byte_amounts[wide_indexes] = _WIDE
        insert_at = np.repeat(wide_indexes + 1, 8)
        entries = np.empty(len(byte_amounts) + len(insert_at), entry_dtype)
        entries["column"] = np.insert(self.columns, insert_at, len(self.names))
        entries["amount"] = np.insert(
            byte_amounts,
            insert_at,
            self.amounts[wide_indexes].astype("<f8").view(np.uint8),
        )
        row_starts = self.row_starts + 8 * np.searchsorted(
            wide_indexes, self.row_starts
        )
        offsets = (np.append(row_starts, len(entries)) * entry_dtype.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        return pa.Array.from_buffers(pa.binary(), len(self.row_starts), buffers)

    def lookup(self, model: ModelFields, field: str) -> np.ndarray:
        """Look up the model's ``field`` value for each entry."""
        return model[field].take(self.columns)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.row_starts)

    def values(self, model: ModelFields) -> np.ndarray:
        """Compute model inputs: L2-normalised TF-IDF for terms, scaled amounts otherwise."""
        values = self.amounts * self.lookup(model, "idf")
        norms = np.sqrt(self.row_sums(values**2))
        values /= np.where(norms > 0, norms, 1).take(self.rows)
        scaled_indexes = np.flatnonzero(self.lookup(model, "has_factor"))
        values[scaled_indexes] = (
            self.amounts[scaled_indexes] * model["factor"][self.columns[scaled_indexes]]
        )
        return values

    def known_to(self, model: ModelFields) -> FeatureMatrix:
        """Drop entries for features that are not in the model.

        Even a zero entry changes the grouping of a floating-point sum. Dropping them gives
        bitwise-identical sums for identical model inputs, regardless of other models' features.
        """
        if model.knows_all_names:
            return self
        known_indexes = np.flatnonzero(self.lookup(model, "is_known"))
        entries = (
            field.take(known_indexes)
            for field in (self.rows, self.columns, self.amounts)
        )
        return FeatureMatrix(
            self.names, *entries, np.searchsorted(known_indexes, self.row_starts)
        )

    def of_rows(self, mask: np.ndarray) -> FeatureMatrix:
        """Filter rows by a boolean mask and reindex them from zero."""
        selected = np.flatnonzero(mask[self.rows])
        rows = (np.cumsum(mask) - 1)[self.rows[selected]]
        row_starts = np.searchsorted(selected, self.row_starts[mask])
        return FeatureMatrix(
            self.names, rows, self.columns[selected], self.amounts[selected], row_starts
        )

    def vectors(self, model: ModelFields) -> SparseRows:
        """Return sparse input vectors that use the model's own feature indexes."""
        known = self.known_to(model)
        indexes = (
            known.columns
            if model.numbers_all_names
            else known.lookup(model, "feature_index")
        )
        offsets = np.append(known.row_starts, len(indexes))
        return SparseRows(
            offsets, indexes.astype(np.intp, copy=False), known.values(model)
        )
