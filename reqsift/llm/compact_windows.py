"""MinHash compact windows and exact Jaccard verification for fixed-length passages."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reqsift.llm.signature_trees import exact_fraction
from reqsift.llm.words import (
    LOWERCASE_TABLE,
    Words,
    counts_to_bounds,
    combine_hashes,
    enumerate_groups,
    run_starts,
    stable_argsort,
)

# Break hash ties by hashed position to keep the Cartesian tree shallow on repetitive text.
# The multiplier's inverse modulo 2 ** 32 recovers the position.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))
PASSAGE_BATCH_SIZE = 1 << 12
# Texts are scanned in blocks of this many shingles, stopping at the first match.
_SEARCH_BLOCK = 1 << 10
# Passages starting in the same bucket of this many shingles share one scan of their source.
_NEIGHBOURS = 1 << 7


class _RepeatedShingles:
    """Positions of duplicate shingles (``later``) and of their previous and first occurrences."""

    def __init__(self, shingles: np.ndarray) -> None:
        order = stable_argsort(shingles)
        dup_idx = np.flatnonzero(~run_starts(shingles[order]))
        is_run_start = run_starts(dup_idx - np.arange(len(dup_idx)))
        self.size = len(shingles)
        self.later = order[dup_idx]
        self.previous = order[dup_idx - 1]
        self.first = self.previous[is_run_start][np.cumsum(is_run_start) - 1]

    def originals(self) -> np.ndarray:
        """Return the position of each shingle's first occurrence."""
        first_pos = np.arange(self.size)
        first_pos[self.later] = self.first
        return first_pos

    def per_passage(self, width: int, mask: np.ndarray | bool = True) -> np.ndarray:
        """Count the within-passage duplicates selected by ``mask`` for each start position."""
        in_window = (self.later - self.previous < width) & mask
        opened = np.bincount(
            np.maximum(self.later[in_window] - width + 1, 0), minlength=self.size
        )
        closed = np.bincount(self.previous[in_window] + 1, minlength=self.size)
        return np.cumsum(opened - closed)


@dataclass(frozen=True)
class PassageSimilarity:
    """Match passages of ``words`` words whose shingle sets meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. Two passages form a candidate pair
    if ``agreeing`` of their ``hashes`` MinHash values are equal. With the defaults, recall is
    100% for exact duplicates and 99.8% for pairs at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.words and 0 < self.agreeing <= self.hashes
        ):
            raise ValueError(
                "A shingle must fit into a passage, and agreeing into hashes"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be in (0, 1]")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def windows(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each compact window's hash function index, MinHash, and first and last start word.

        Each node of the Cartesian tree over a text's shingle hashes is a range minimum, and
        therefore the MinHash of every passage in that range that contains it. The trees of all
        texts are built level by level until the ranges are shorter than a passage. This yields
        about two windows per passage length, which together cover every passage exactly once.
        """
        word_idx, shingles = words.ngrams(self.shingle_words)
        bounds = np.searchsorted(word_idx, words.bounds)
        tiebreakers = np.arange(len(shingles) + 1, dtype=np.uint32) * _HASH_MULTIPLIER
        nodes = [np.empty((4, 0), dtype=np.int64)]
        for hash_idx in range(self.hashes):
            hashes = np.append(combine_hashes(shingles, hash_idx), np.uint64(0))
            ranks = hashes << 32 | tiebreakers
            ranges = np.column_stack([bounds[:-1], bounds[1:]])
            while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= self.width]):
                min_ranks = np.minimum.reduceat(
                    ranks[: ranges[-1, 1] + 1], ranges.ravel()
                )[::2]
                pivots = (
                    min_ranks.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
                ).astype(np.int64)
                left, right = ranges.T
                first = word_idx[np.maximum(left, pivots - self.width + 1)]
                last = word_idx[np.minimum(pivots, right - self.width)]
                keys = hashes[pivots].view(np.int64)
                nodes.append(
                    np.stack([np.full(len(keys), hash_idx), keys, first, last])
                )
                ranges = np.column_stack([left, pivots, pivots + 1, right]).reshape(
                    -1, 2
                )
        return tuple(np.concatenate(nodes, axis=1))

    def passage_starts(self, rows: np.ndarray) -> np.ndarray:
        """Return the shingle positions that start a full passage, given each shingle's row."""
        return np.flatnonzero(
            rows[: max(len(rows) - self.width + 1, 0)] == rows[self.width - 1 :]
        )

    def set_sizes(self, shingles: np.ndarray) -> np.ndarray:
        """Count the distinct shingles in the passage starting at each position."""
        return self.width - _RepeatedShingles(shingles).per_passage(self.width)

    def repeated_words(
        self, words: Words, sources: pa.Array, exhaustive: bool = False
    ) -> np.ndarray:
        """Return a mask of words in passages similar to a passage in the same row's source text.

        Each passage is compared with a source passage that has identical shingles, if any, and
        with those aligned on its first and last shared shingle. Words outside that range are not
        flagged. If ``exhaustive``, unmatched passages are also compared at all other alignments.
        """
        src_words = Words(sources, LOWERCASE_TABLE)
        word_idx, shingles = words.ngrams(self.shingle_words)
        src_word_idx, src_shingles = src_words.ngrams(self.shingle_words)
        rows = words.rows[word_idx]
        src_rows = src_words.rows[src_word_idx]
        shingles = combine_hashes(shingles, rows)
        src_shingles = combine_hashes(src_shingles, src_rows)
        repeats = _RepeatedShingles(np.concatenate([src_shingles, shingles]))
        first_pos = repeats.originals()
        sizes = self.width - repeats.per_passage(self.width)
        match_pos = first_pos[len(src_shingles) :]
        shared_idx = np.flatnonzero(match_pos < len(src_shingles))
        cum_shared = counts_to_bounds(match_pos < len(src_shingles))

        starts = self.passage_starts(rows)
        cum_missing = counts_to_bounds(
            match_pos == np.arange(len(src_shingles), len(first_pos))
        )
        n_shared, n_missing = (
            sums[starts + self.width] - sums[starts]
            for sums in (cum_shared, cum_missing)
        )
        is_candidate = (n_shared > 0) & self._reaches(n_shared, n_shared + n_missing)
        starts, n_shared = starts[is_candidate], n_shared[is_candidate]
        anchors = shared_idx[
            np.stack([cum_shared[starts], cum_shared[starts + self.width] - 1])
        ]
        src_fingerprints = self._sums(src_shingles, self.passage_starts(src_rows))
        is_match = pd.Index(self._sums(shingles, starts)).isin(src_fingerprints)

        src_bounds = np.searchsorted(src_word_idx, src_words.bounds)
        unmatched = np.flatnonzero(
            ~is_match & (np.diff(src_bounds) >= self.width)[rows[starts]]
        )
        query_starts = starts[unmatched] + len(src_shingles)
        query_rows = rows[starts[unmatched]]
        min_starts = src_bounds[query_rows]
        max_starts = src_bounds[query_rows + 1] - self.width
        max_overlap = (
            n_shared[unmatched]
            - repeats.per_passage(self.width, repeats.first < len(src_shingles))[
                query_starts
            ]
        )
        aligned = np.clip(
            match_pos[anchors[:, unmatched]]
            - (anchors[:, unmatched] - starts[unmatched]),
            min_starts,
            max_starts,
        )
        is_match[unmatched] = self._alike_aligned(
            first_pos, sizes, query_starts, aligned, max_overlap
        )
        if exhaustive:
            min_sizes = np.full(len(sources), self.width)
            np.minimum.at(min_sizes, src_rows, sizes[: len(src_shingles)])
            min_src_only = np.maximum(min_sizes[query_rows] - max_overlap, 0)
            pending = np.flatnonzero(
                ~is_match[unmatched]
                & self._reaches(max_overlap, sizes[query_starts] + min_src_only)
            )
            batch_starts = np.flatnonzero(
                run_starts(query_rows[pending], query_starts[pending] // _NEIGHBOURS)
            )
            for batch in np.split(pending, batch_starts)[1:]:
                candidates = range(min_starts[batch[0]], max_starts[batch[0]] + 1)
                is_match[unmatched[batch]] = self._alike_anywhere(
                    first_pos, sizes, query_starts[batch], candidates
                )

        return self._words_between(words, *word_idx[anchors[:, is_match]])

    def repeated_within(self, words: Words) -> np.ndarray:
        """Return a mask of words in passages similar to an earlier passage in the same text.

        The two passages must not overlap. Every such passage is found, but only the words from
        its first through its last repeated shingle are flagged.
        """
        word_idx, shingles = words.ngrams(self.shingle_words)
        rows = words.rows[word_idx]
        row_shingles = combine_hashes(shingles, rows)
        repeats = _RepeatedShingles(row_shingles)
        first_pos = repeats.originals()
        is_repeat = first_pos < np.arange(len(row_shingles))
        repeat_idx = np.flatnonzero(is_repeat)
        cum_repeats = counts_to_bounds(is_repeat)

        n_repeats = cum_repeats[self.width :] - cum_repeats[: -self.width]
        starts = np.flatnonzero(self._reaches(n_repeats, self.width))
        min_starts = np.searchsorted(word_idx, words.bounds)[rows[starts]]
        in_bounds = (starts - self.words >= min_starts) & (
            rows[starts] == rows[starts + self.width - 1]
        )
        starts = starts[in_bounds]
        min_starts = min_starts[in_bounds]
        anchors = repeat_idx[
            np.stack([cum_repeats[starts], cum_repeats[starts + self.width] - 1])
        ]
        sizes = self.width - repeats.per_passage(self.width)
        aligned = np.clip(
            first_pos[anchors] - (anchors - starts), min_starts, starts - self.words
        )
        fingerprints = self._sums(row_shingles, np.vstack([starts, aligned]))
        is_match = (fingerprints[1:] == fingerprints[0]).any(axis=0)
        query_starts = starts[~is_match]
        is_match[~is_match] = self._alike_aligned(
            first_pos,
            sizes,
            query_starts,
            aligned[:, ~is_match],
            n_repeats[query_starts],
        )
        if len(unmatched := np.flatnonzero(~is_match)):
            is_match[unmatched] = self._alike_earlier(
                row_shingles, first_pos, starts[unmatched], min_starts[unmatched]
            )
        return self._words_between(words, *word_idx[anchors[:, is_match]])

    def _alike_earlier(
        self,
        shingles: np.ndarray,
        first_pos: np.ndarray,
        starts: np.ndarray,
        min_starts: np.ndarray,
    ) -> np.ndarray:
        """Check each passage for a match anywhere earlier, given each shingle's first occurrence.

        Passages with identical shingle sets, such as in a run of one word, share a single search.
        """
        is_candidate = np.zeros(len(starts), dtype=bool)
        set_hashes = np.zeros(len(starts), dtype=np.uint64)
        for offset in range(0, len(starts), PASSAGE_BATCH_SIZE):
            batch = slice(offset, offset + PASSAGE_BATCH_SIZE)
            shingle_ids = np.sort(
                sliding_window_view(first_pos, self.width)[starts[batch]]
            )
            distinct = np.diff(shingle_ids, prepend=-1) != 0
            seen_earlier = distinct & (
                shingle_ids <= starts[batch, None] - self.shingle_words
            )
            is_candidate[batch] = self._reaches(
                seen_earlier.sum(axis=1), distinct.sum(axis=1)
            )
            set_hashes[batch] = (shingles[shingle_ids] * distinct).sum(axis=1)
        group_ids = pd.factorize(set_hashes)[0]
        match_starts = np.full(len(starts), len(shingles))
        last_in_group = np.flatnonzero(
            is_candidate & ~pd.Index(group_ids).duplicated(keep="last")
        )
        index = np.sort(first_pos * len(shingles) + np.arange(len(shingles)))
        for i in last_in_group:
            match_starts[group_ids[i]] = self._first_partner(
                first_pos, index, starts[i], min_starts[i]
            )
        return match_starts[group_ids] <= starts - self.words

    def _first_partner(
        self, first_pos: np.ndarray, index: np.ndarray, start: int, min_start: int
    ) -> int:
        """Return the start of the first match that ends before this passage, or ``start`` if none.

        Only blocks where enough of the passage's shingles fall within one window are compared.
        """
        size = len(first_pos)
        end = start - self.shingle_words + 1
        shingle_ids = np.unique(first_pos[start : start + self.width])
        posting_starts, posting_ends = np.searchsorted(
            index, [shingle_ids * size, shingle_ids * size + end]
        )
        shingle_idx, offsets = enumerate_groups(posting_ends - posting_starts)
        positions = np.sort(index[posting_starts[shingle_idx] + offsets] % size)
        window_ends = positions[
            math.ceil(exact_fraction(self.threshold) * len(shingle_ids)) - 1 :
        ]
        candidate_ends = window_ends[
            window_ends - positions[: len(window_ends)] < self.width
        ]
        for block_start in np.unique(candidate_ends // _SEARCH_BLOCK) * _SEARCH_BLOCK:
            scan_start = max(min_start, block_start - self.width)
            source = first_pos[
                scan_start : min(end, block_start + _SEARCH_BLOCK + self.width)
            ]
            is_shared = (
                shingle_ids.take(np.searchsorted(shingle_ids, source), mode="clip")
                == source
            )
            cum_unshared = counts_to_bounds(~is_shared)
            has_unshared = cum_unshared[self.width :] > cum_unshared[: -self.width]
            # Map shingles absent from the passage to one sentinel, then exclude it from the count.
            overlap = (
                self.set_sizes(np.where(is_shared, source, -1))[: len(has_unshared)]
                - has_unshared
            )
            union = len(shingle_ids) + self.set_sizes(source)[: len(overlap)] - overlap
            if (is_match := self._reaches(overlap, union)).any():
                return scan_start + is_match.argmax()
        return start

    def _words_between(
        self, words: Words, first_starts: np.ndarray, last_starts: np.ndarray
    ) -> np.ndarray:
        size = len(words.hashes) + 1
        opened = np.bincount(first_starts, minlength=size)
        closed = np.bincount(last_starts + self.shingle_words, minlength=size)
        return np.cumsum(opened - closed)[:-1] > 0

    def _sums(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_sums = np.insert(np.cumsum(shingles), 0, 0)
        return prefix_sums[starts + self.width] - prefix_sums[starts]

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        threshold = exact_fraction(self.threshold)
        return overlap * threshold.denominator >= union * threshold.numerator

    def _alike_anywhere(
        self,
        first_pos: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        candidates: range,
    ) -> np.ndarray:
        """Compare nearby passages with all candidates, which must end before the passages start.

        With one column per potentially shared shingle, a matrix product gives all overlaps.
        """

        def build_incidence_matrix(first: int, last: int) -> np.ndarray:
            counts = np.zeros(
                (last - first + self.width + 1, len(shingle_ids)), dtype=np.int32
            )
            counts[1:] = first_pos[first : last + self.width, None] == shingle_ids
            np.cumsum(counts, axis=0, out=counts)
            return (counts[self.width :] > counts[: -self.width]).astype(np.float32)

        shingle_ids = np.sort(first_pos[starts[0] : starts[-1] + self.width])
        shingle_ids = shingle_ids[
            run_starts(shingle_ids) & (shingle_ids < candidates[-1] + self.width)
        ]
        query_matrix = build_incidence_matrix(starts[0], starts[-1])[starts - starts[0]]
        is_match = np.zeros(len(starts), dtype=bool)
        for first in candidates[::_SEARCH_BLOCK]:
            end = min(first + _SEARCH_BLOCK, candidates.stop)
            overlaps = (query_matrix @ build_incidence_matrix(first, end - 1).T).astype(
                np.int64
            )
            unions = sizes[starts, None] + sizes[first:end] - overlaps
            is_match |= self._reaches(overlaps, unions).any(axis=1)
            if is_match.all():
                break
        return is_match

    def _alike_aligned(
        self,
        first_pos: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        aligned: np.ndarray,
        max_overlap: np.ndarray,
    ) -> np.ndarray:
        """Compare each passage with two aligned candidates, pruning pairs by ``max_overlap``."""
        is_match = np.zeros(len(starts), dtype=bool)
        shingle_ids = first_pos.astype(np.uint32)
        for candidates, is_new in zip(aligned, (True, aligned[0] != aligned[1])):
            query_sizes = sizes[starts]
            candidate_sizes = sizes[candidates]
            overlap_bound = np.minimum(
                max_overlap, np.minimum(query_sizes, candidate_sizes)
            )
            total_sizes = query_sizes + candidate_sizes
            pending = np.flatnonzero(
                ~is_match
                & is_new
                & self._reaches(overlap_bound, total_sizes - overlap_bound)
            )
            for offset in range(0, len(pending), PASSAGE_BATCH_SIZE):
                batch = pending[offset : offset + PASSAGE_BATCH_SIZE]
                pairs = np.column_stack([starts[batch], candidates[batch]])
                pair_shingles = sliding_window_view(shingle_ids, self.width)[
                    pairs
                ].reshape(len(batch), -1)
                pair_shingles.sort()
                unions = 1 + np.count_nonzero(
                    pair_shingles[:, 1:] != pair_shingles[:, :-1], axis=1
                )
                is_match[batch] = self._reaches(total_sizes[batch] - unions, unions)
        return is_match
