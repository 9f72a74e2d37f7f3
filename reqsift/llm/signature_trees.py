"""Exact Jaccard similarity join within one tile, using dual-tree traversal of signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from reqsift.llm.words import counts_to_bounds, enumerate_groups

FAN_OUT = 8
SIGNATURE_BITS = 1 << 14

# Node pairs are expanded in batches of this size to bound memory use during traversal.
_PAIR_BATCH_SIZE = 64


class TreeLevel(NamedTuple):
    """One level of a signature tree; the children of node ``i`` start at ``i * FAN_OUT``.

    ``bitmaps`` is the bitwise OR of the signatures of all sets under a node, whose sizes range from
    ``smallest`` to ``largest``. ``hidden`` is the maximum number of bit collisions in any one set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def at(self, indices: np.ndarray) -> TreeLevel:
        return TreeLevel(*(field[indices] for field in self))

    def parents(self) -> TreeLevel:
        child_starts = np.arange(0, len(self.hidden), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(field, child_starts)
                for reducer, field in zip(reducers, self)
            )
        )


def exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that ties are resolved in exact integer arithmetic."""
    return Fraction(threshold).limit_denominator(10**6)


def bitmaps(rows: np.ndarray, bits: np.ndarray, num_rows: int) -> np.ndarray:
    """Build ``num_rows`` bitmaps of 64-bit words, setting bit ``bits[i]`` in row ``rows[i]``."""
    words = np.zeros((num_rows, bits.max(initial=0) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        words, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return words


def _count_set_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


class SignatureJoin:
    """Finds the pairs of token sets whose Jaccard similarity is at least a threshold.

    ``tokens`` is the concatenation of the non-empty sets. Only tokens shared by two or more sets
    get a signature bit. If every such token has its own bit, the bound at the leaves is the exact
    overlap; otherwise the remaining candidate pairs are verified token by token.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: float) -> None:
        self._threshold = exact_fraction(threshold)
        self._sizes = sizes
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        token_mask = is_shared[token_ids]
        rows = np.repeat(np.arange(len(sizes)), sizes)[token_mask]
        self._vocabulary = np.count_nonzero(is_shared)
        self._tokens = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
        self._shared = np.bincount(rows, minlength=len(sizes))
        self._bounds = counts_to_bounds(self._shared)
        signatures = bitmaps(rows, self._tokens % SIGNATURE_BITS, len(sizes))
        self._leaves = TreeLevel(
            signatures, sizes, sizes, self._shared - _count_set_bits(signatures)
        )

    def pairs(self, split: int | None = None) -> np.ndarray:
        """Return similar pairs as a 2 x N index array; with ``split``, only pairs that cross it."""
        candidates = np.flatnonzero(self._reaches(self._shared, self._sizes))
        # Sort by first shared token, then by size, to tighten the node bounds.
        candidates = candidates[
            np.lexsort(
                (self._sizes[candidates], self._tokens[self._bounds[candidates]])
            )
        ]
        is_self_join = split is None
        left = candidates if is_self_join else candidates[candidates < split]
        right = candidates if is_self_join else candidates[candidates >= split]
        matches = [np.empty((2, 0), dtype=np.int64)]
        if len(left) and len(right):
            levels = [(self._leaves.at(left), self._leaves.at(right))]
            while max(len(level.hidden) for level in levels[-1]) > FAN_OUT:
                levels.append(tuple(level.parents() for level in levels[-1]))
            root = np.zeros(1, dtype=np.int64)
            for a, b in self._descend(levels, root, root, is_self_join):
                matches.append(self._verified(np.stack([left[a], right[b]])))
        return np.concatenate(matches, axis=1)

    def _descend(
        self,
        levels: list[tuple[TreeLevel, TreeLevel]],
        a: np.ndarray,
        b: np.ndarray,
        is_self_join: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaf pairs under the node pairs ``a`` and ``b`` that remain after pruning."""
        *lower_levels, (left, right) = levels
        child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = (a[:, None] * FAN_OUT + child_a).ravel()
        b = (b[:, None] * FAN_OUT + child_b).ravel()
        is_valid = (a < len(left.hidden)) & (b < len(right.hidden))
        if is_self_join:
            is_valid &= a <= b if lower_levels else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = self._may_link(left.at(a), right.at(b))
        a, b = a[is_candidate], b[is_candidate]
        if not lower_levels:
            yield a, b
            return
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            yield from self._descend(lower_levels, a[chunk], b[chunk], is_self_join)

    def _may_link(self, a: TreeLevel, b: TreeLevel) -> np.ndarray:
        overlap = _count_set_bits(a.bitmaps & b.bitmaps) + np.minimum(
            a.hidden, b.hidden
        )
        overlap = np.minimum(overlap, np.minimum(a.largest, b.largest))
        union = (
            np.maximum(a.smallest, overlap) + np.maximum(b.smallest, overlap) - overlap
        )
        return self._reaches(overlap, union)

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _verified(self, pairs: np.ndarray) -> np.ndarray:
        if self._vocabulary <= SIGNATURE_BITS:
            return pairs
        overlaps = np.zeros(pairs.shape[1], dtype=np.int64)
        for left_id in np.unique(pairs[0]):
            in_left_set = np.zeros(self._vocabulary, dtype=bool)
            in_left_set[
                self._tokens[self._bounds[left_id] : self._bounds[left_id + 1]]
            ] = True
            pair_indices = np.flatnonzero(pairs[0] == left_id)
            right_ids = pairs[1, pair_indices]
            group_ids, offsets = enumerate_groups(self._shared[right_ids])
            in_both = in_left_set[
                self._tokens[self._bounds[right_ids][group_ids] + offsets]
            ]
            overlaps[pair_indices] = np.bincount(
                group_ids[in_both], minlength=len(pair_indices)
            )
        return pairs[
            :, self._reaches(overlaps, self._sizes[pairs].sum(axis=0) - overlaps)
        ]
