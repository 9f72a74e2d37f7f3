"""The words and word n-grams of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_BYTE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """A table for ``bytes.translate`` that blanks separators and may lower-case A to Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Words between ASCII white space, as written or lower-cased.
CASE_PRESERVING_TABLE = _build_translation_table(string.whitespace, fold_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, fold_case=True)
# Lower-cased runs of digits, letters and anything beyond ASCII.
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """One hash for each tuple of a hash and further hashes or numbers; their order matters."""
    unsigned = (np.asarray(part).astype(np.uint64, copy=False) for part in parts)
    return mix64(reduce(lambda total, part: total * _GOLDEN_RATIO + part, unsigned))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of these sizes, the group of each item and its place in it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_bounds(counts)[groups]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in some column; the first one does."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return starts


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes and leaves equal ones as they stand.

    Sorting numbers is several times faster than sorting positions by them, so each position takes
    the place of its hash's lowest bits. A second sort settles the hashes that differ only there.
    """
    bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> bits << bits | np.arange(len(hashes), dtype=hashes.dtype)
    )
    order = (packed & ((1 << bits) - 1)).view(np.int64)
    ordered = hashes[order]
    is_sorted = (ordered[:-1] <= ordered[1:]).all()
    return order if is_sorted else order[np.argsort(ordered, kind="stable")]


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of each range of bytes, and its first eight bytes as a number."""
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    heads = eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    owners, steps = enumerate_groups((lengths[long] - 1) >> 3)
    owners, skipped = long[owners], 8 * steps + 8
    rest = (
        eights[starts[owners] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owners] - skipped, 8)]
    )
    np.add.at(hashes, owners, combine_hashes(skipped, rest))
    return hashes, heads


class Words:
    """The words of some texts, which lie end to end in ``data`` with a line break around each.

    Word ``i`` is ``data[starts[i]:ends[i]]``, belongs to text ``rows[i]``, begins with the bytes
    of ``heads[i]`` and is known by ``hashes[i]``. Text ``r`` begins at byte ``origins[r]`` and
    has the ``counts[r]`` words from ``bounds[r]`` on.
    """

    def __init__(self, texts: pa.Array, spelling: bytes) -> None:
        self.data = b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
        self.origins = counts_to_bounds(pc.binary_length(texts).to_numpy() + 1) + 1
        spelled = self.data.translate(spelling)
        in_word = np.frombuffer(spelled, dtype=np.uint8) != _SPACE_BYTE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.hashes, self.heads = hash_ranges(spelled, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``n`` words within one text."""
        count = max(len(self.hashes) - n + 1, 0)
        firsts = np.flatnonzero(self.rows[:count] == self.rows[n - 1 :])
        return (
            firsts,
            combine_hashes(*(self.hashes[i : i + count] for i in range(n)))[firsts],
        )

    def per_text(
        self, words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """How many of the chosen words each text has, or the sum of their weights."""
        return np.bincount(self.rows[words], weights, minlength=len(self.counts))

    def character_spans(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Where runs of words start and end in their original texts, in code points from 0."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, dtype=np.uint8) & 0xC0 == 0x80
        )
        offsets = np.stack(
            [self.origins[self.rows[firsts]], self.starts[firsts], self.ends[lasts]]
        )
        offsets -= np.searchsorted(continuations, offsets)
        return offsets[1:] - offsets[0]
