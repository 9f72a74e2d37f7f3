"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    ltrim,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reqsift.functions.batches import to_code_points
from reqsift.llm.components import find_component_roots, find_local_roots
from reqsift.llm.frames import (
    Steps,
    digest,
    document_key,
    whole_text,
    join_document_results,
)
from reqsift.llm.groups import build_candidate_groups, find_spanning_links
from reqsift.llm.postings import Postings, find_shared_postings
from reqsift.llm.signature_trees import SignatureJoin, exact_fraction
from reqsift.llm.words import counts_to_bounds, combine_hashes, mix64, run_starts
from reqsift.validation import require_columns

_WHITE_SPACE = " \t\n\v\f\r"
_EMPTY_SENTINEL = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Approximate number of characters and bins per signature batch, sized to fit in the CPU cache.
_CELL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``characters`` consecutive code points, after lowercasing A-Z and trimming ASCII
    whitespace. A shorter line is a single shingle. Lines are compared if their MinHash signatures
    agree in all ``rows`` of any of the LSH ``bands``. The defaults give over 99% recall for pairs
    at the threshold.
    """

    characters: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.characters, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold must be in (0, 1]"
            )

    def band_keys(self, batch: pa.RecordBatch) -> Postings:
        """Return one posting per LSH band for each line."""
        lines = self._normalized(batch["text"])
        n_bins = self.bands * self.rows
        # Densification: each empty bin copies the first non-empty bin in its own probe order.
        probe_order = np.argsort(
            combine_hashes(
                mix64(np.arange(n_bins, dtype=np.uint64))[:, None], range(n_bins)
            )
        )
        cumulative_cells = np.cumsum(pc.binary_length(lines).to_numpy() + n_bins)
        bounds = [
            *np.flatnonzero(run_starts(cumulative_cells // _CELL_BATCH_SIZE)),
            len(lines),
        ]
        keys = np.empty((len(lines), self.bands), dtype=np.uint64)
        for start, end in pairwise(bounds):
            signatures = self._signatures(lines[start:end], probe_order)
            keys[start:end] = combine_hashes(
                *np.hsplit(signatures, self.rows), range(self.bands)
            )
        return {
            "key": keys.ravel(),
            "tag": np.repeat(batch["tag"].to_numpy(), self.bands),
        }

    def may_link(self, lines: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Return a mask of lines that share enough shingles with their group to possibly match.

        In a large corpus most candidates in a group are false positives, which one sort prunes.
        Collisions in the truncated hashes only make shingles appear fewer or shared, so they
        cannot cause false negatives.
        """
        hashes, rows = self._shingles(self._normalized(lines))
        is_shingle = hashes != _EMPTY_SENTINEL
        hashes += mix64(groups.astype(np.uint64)).take(rows)
        entries = np.sort((hashes >> 32 << 32 | rows.view(np.uint64))[is_shingle])
        entries = entries[run_starts(entries)].view(np.int64)
        is_first = run_starts(entries >> 32)
        n_unshared = np.bincount(
            entries & 0xFFFFFFFF, is_first & np.roll(is_first, -1), len(lines)
        )
        n_shingles = np.bincount(rows, is_shingle, len(lines))
        numer, denom = exact_fraction(self.threshold).as_integer_ratio()
        return (n_shingles - n_unshared) * denom >= n_shingles * numer

    def connect(self, lines: pa.Array) -> np.ndarray:
        """Return the first index in each line's connected component, using exact similarity."""
        hashes, rows = self._shingles(self._normalized(lines))
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        entries = np.sort((rows << 32 | shingle_ids)[hashes != _EMPTY_SENTINEL])
        entries = entries[run_starts(entries)]
        join = SignatureJoin(
            entries & 0xFFFFFFFF, np.bincount(entries >> 32), self.threshold
        )
        return find_local_roots(len(lines), *join.pairs())

    def _normalized(self, lines: pa.Array) -> pa.Array:
        trimmed = pc.ascii_lower(pc.ascii_trim(lines, _WHITE_SPACE))
        return pc.utf8_rpad(trimmed, self.characters, "\n")

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash and line index at each character position.

        Shingles that would cross a line boundary are set to ``_EMPTY_SENTINEL``.
        """
        code_points, lengths = to_code_points(lines)
        count = len(code_points) - self.characters + 1
        hashes = np.zeros(count, dtype=np.uint64)
        for offset in range(self.characters):
            hashes += code_points[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
        hashes = mix64(hashes)
        hashes[
            counts_to_bounds(lengths)[1:-1, None] - np.arange(1, self.characters)
        ] = _EMPTY_SENTINEL
        return hashes, np.repeat(np.arange(len(lines)), lengths)[:count]

    def _signatures(self, lines: pa.Array, probe_order: np.ndarray) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into one bin."""
        n_bins = len(probe_order)
        hashes, rows = self._shingles(lines)
        cells = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(
            np.int64
        ) + rows * n_bins
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_SENTINEL, dtype=np.uint64)
        np.minimum.at(min_hashes, cells, hashes)

        signatures = min_hashes.copy()
        empty_cells = np.flatnonzero(min_hashes == _EMPTY_SENTINEL)
        bin_indices = empty_cells % n_bins
        for offsets in (probe_order - np.arange(n_bins)[:, None]).T:
            if not len(empty_cells):
                break
            signatures[empty_cells] = fill_values = min_hashes[
                empty_cells + offsets[bin_indices]
            ]
            still_empty = np.flatnonzero(fill_values == _EMPTY_SENTINEL)
            empty_cells = empty_cells[still_empty]
            bin_indices = bin_indices[still_empty]
        return signatures.reshape(len(lines), n_bins)


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep only the earliest line in each near-duplicate cluster, within and across documents.

    Text is split on line feeds. Blank lines and null or empty texts are always preserved.
    ``text`` is rebuilt from the remaining lines, ``n_lines`` is the original line count (0 for
    null or empty text), and ``removed_lines`` lists the zero-based indices of the removed lines.

    Exact duplicates are always detected. Other candidates come from MinHash LSH and are merged
    only if their exact similarity is at or above the threshold.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    split_lines = split(whole_text(), "\n")
    keyed = documents.select(
        document_key().alias("document"), split_lines.alias("pieces")
    )
    lines = (
        keyed.select("document", posexplode_outer("pieces").alias("line", "text"))
        .filter(ltrim("text", lit(_WHITE_SPACE)) != "")
        .select(
            struct("document", "line").alias("id"),
            xxhash64("text").alias("tag"),
            "text",
        )
    )
    with Steps(documents.sparkSession) as steps:
        line_digests = steps.save(
            lines.select("id", digest(col("text")).alias("digest"))
        )
        expected_count = line_digests.count() * similarity.bands
        postings = find_shared_postings(
            lines.drop("id"), lambda: similarity.band_keys, expected_count
        )
        members = build_candidate_groups(lines, steps.save(postings), steps)
        links = find_spanning_links(
            members, similarity.connect, steps, similarity.may_link
        )
        # Keep a line's first occurrence only if it is a component root; always drop later copies.
        near_duplicates = find_component_roots(links, steps).select(
            col("node").alias("id")
        )
        first_ids = line_digests.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        exact_duplicates = line_digests.join(
            steps.save(first_ids.filter("n > 1")), "digest"
        ).filter("id != first")
        removals = steps.result(
            near_duplicates.union(exact_duplicates.select("id"))
            .groupBy(col("id.document").alias("document"))
            .agg(sort_array(collect_set("id.line")).alias("removed_lines"))
        )
    return _apply_line_removals(join_document_results(documents, removals))


def _apply_line_removals(documents: DataFrame) -> DataFrame:
    def join_remaining_lines(lines):
        indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    lines = split(whole_text(), "\n")
    # Bind the lines to a lambda argument so that each text is split only once.
    rewritten = transform(array(lines), join_remaining_lines)[0]
    return documents.withColumns(
        {
            "text": when(col("removed_lines").isNull(), col("text")).otherwise(
                rewritten
            ),
            "n_lines": when(whole_text() == "", 0).otherwise(size(lines)).cast("long"),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    )
