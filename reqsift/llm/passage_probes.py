"""Exact prefix filtering for passages: select the shingles to index and the ones to probe.

Similar passages share most of their shingles, so any match must contain at least one of a
passage's rarest shingles (its prefix). Shingles absent from all earlier documents rank as the
rarest and need no lookup. A common phrase alone therefore produces no candidate pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reqsift.llm.compact_windows import PASSAGE_BATCH_SIZE, PassageSimilarity
from reqsift.llm.signature_trees import exact_fraction
from reqsift.llm.words import Words, counts_to_bounds, run_starts, stable_argsort


class ShingleOccurrences(NamedTuple):
    """Shingle occurrences located by word index. Nearby repeats are merged into one occurrence.

    ``first_seen`` and ``last_seen`` are the start positions of the first and last repeat. The
    passages containing the shingle start between ``first_passage`` and ``last_passage``.
    """

    keys: np.ndarray
    sizes: np.ndarray
    first_seen: np.ndarray
    last_seen: np.ndarray
    first_passage: np.ndarray
    last_passage: np.ndarray


class ChosenPassages:
    """Passages that start at a word flagged in ``is_candidate``.

    Any candidate can be the source of a duplicate. Only open passages, those with at least one
    word not flagged in ``is_removed``, probe for a source. ``keys`` and ``rows`` hold the hash
    and the row index of every shingle in the texts.
    """

    def __init__(
        self,
        words: Words,
        is_candidate: np.ndarray,
        is_removed: np.ndarray,
        similarity: PassageSimilarity,
    ) -> None:
        self._similarity = similarity
        self._firsts, shingles = words.ngrams(similarity.shingle_words)
        self.keys, self.rows = shingles.view(np.int64), words.rows[self._firsts]
        starts = similarity.passage_starts(self.rows)
        first_words = self._firsts[starts]
        remaining_cumsum = counts_to_bounds(~is_removed)
        self._starts = starts[is_candidate[first_words]]
        self._open = (
            remaining_cumsum[first_words + similarity.words]
            > remaining_cumsum[first_words]
        )[is_candidate[first_words]]
        self._has_word_left = (
            remaining_cumsum[self._firsts + similarity.shingle_words]
            > remaining_cumsum[self._firsts]
        )
        self._sizes = similarity.set_sizes(shingles)[self._starts]
        self._open_before = counts_to_bounds(
            np.bincount(self._firsts[self._starts[self._open]])
        )

    def held(self) -> ShingleOccurrences:
        """Return all candidate shingles, each with the size of the smallest set containing it."""
        width = self._similarity.width
        sizes_by_last_shingle = np.full(
            len(self.keys) + width, width + 1, dtype=np.int32
        )
        sizes_by_last_shingle[self._starts + width - 1] = self._sizes
        min_sizes = _sliding_minimum(sizes_by_last_shingle, width)
        positions = np.flatnonzero(min_sizes <= width)
        return self._occurrences(self._starts, positions, min_sizes, np.minimum)

    def in_open(self, occurrences: ShingleOccurrences) -> np.ndarray:
        """Return a mask of the occurrences that fall within an open passage."""
        n_open_before = self._open_before.take(occurrences.first_passage, mode="clip")
        return (
            self._open_before.take(occurrences.last_passage + 1, mode="clip")
            > n_open_before
        )

    def probes(self, frequencies: np.ndarray) -> ShingleOccurrences:
        """Return the open passages' prefix shingles, each with the largest set size that can match.

        ``frequencies`` is 0 for shingles absent from all earlier documents. The more shingles
        precede the first shared one, the smaller the other set must be. A passage is skipped if
        all the shingles it shares with earlier documents have already been removed.
        """
        width = self._similarity.width
        numerator, denominator = exact_fraction(
            self._similarity.threshold
        ).as_integer_ratio()
        shared_cumsum = counts_to_bounds(frequencies > 0)
        n_shared = shared_cumsum[self._starts + width] - shared_cumsum[self._starts]
        remaining_cumsum = counts_to_bounds((frequencies > 0) & self._has_word_left)
        has_remaining = (
            remaining_cumsum[self._starts + width] > remaining_cumsum[self._starts]
        )
        eligible = np.flatnonzero(
            has_remaining & (n_shared * denominator >= self._sizes * numerator)
        )
        max_sizes = np.zeros(len(self.keys), dtype=np.int64)
        for offset in range(0, len(eligible), PASSAGE_BATCH_SIZE):
            batch = eligible[offset : offset + PASSAGE_BATCH_SIZE, None]
            positions = self._starts[batch] + np.arange(width)
            sizes = self._sizes[batch]
            positions = self._starts[batch] + np.lexsort(
                (self.keys[positions], frequencies[positions])
            )
            keys = self.keys[positions]
            max_overlaps = sizes - np.cumsum(
                np.diff(keys, prepend=keys[:, :1]) != 0, axis=1
            )
            in_prefix = max_overlaps * denominator >= sizes * numerator
            size_bounds = max_overlaps * (denominator + numerator) // numerator - sizes
            np.maximum.at(max_sizes, positions[in_prefix], size_bounds[in_prefix])
        positions = np.flatnonzero(max_sizes * frequencies)
        return self._occurrences(
            self._starts[self._open], positions, max_sizes, np.maximum
        )

    def _occurrences(
        self,
        starts: np.ndarray,
        positions: np.ndarray,
        sizes: np.ndarray,
        reducer: np.ufunc,
    ) -> ShingleOccurrences:
        width = self._similarity.width
        positions = positions[stable_argsort(self.keys[positions])]
        is_run_start = run_starts(self.keys[positions], self.rows[positions])
        is_run_start[1:] |= np.diff(positions) >= width
        first = positions[is_run_start]
        last = positions[np.roll(is_run_start, -1)]
        n_starts_before = counts_to_bounds(
            np.bincount(starts, minlength=len(self.keys))
        )
        first_passage = starts[n_starts_before.take(first - width + 1, mode="clip")]
        last_passage = starts[n_starts_before[last + 1] - 1]
        merged_sizes = sizes[first]
        repeats = np.flatnonzero(~is_run_start)
        reducer.at(
            merged_sizes,
            repeats - np.arange(len(repeats)) - 1,
            sizes[positions[repeats]],
        )
        word_indices = (
            self._firsts[indices]
            for indices in (first, last, first_passage, last_passage)
        )
        return ShingleOccurrences(self.keys[first], merged_sizes, *word_indices)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeated doubling."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length = length + step
    return values
