"""Tokenisation and n-gram counting for request text.

A text has about three times as many character n-grams as characters. Exploding them into rows
would dominate job runtime, so each task counts them as integer IDs per Arrow batch and decodes
only the distinct ones to strings. Spark then aggregates and joins the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

from reqsift.functions.batches import (
    CODE_POINT_BITS,
    to_code_points,
    count_per_row,
    code_points_to_strings,
)
from reqsift.functions.text import WHITE_SPACE, null_to_empty
from reqsift.settings import TextSettings

_WORD = r"[\p{L}\p{N}_]{2,}"


class TermCounts(NamedTuple):
    """Sparse document-term matrix in COO format.

    Text ``rows[i]`` contains ``counts[i]`` occurrences of ``terms[columns[i]]``.
    """

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def once_in_each(cls, term: str, num_texts: int) -> TermCounts:
        """Build a single-term matrix with a count of 1 for every text."""
        rows = np.arange(num_texts)
        return cls(pa.array([term]), rows, np.zeros_like(rows), np.ones_like(rows))


def preprocess_text(text: Column, settings: TextSettings) -> Column:
    """Lowercase and normalise text for ``count_terms`` according to the configured analyzer."""
    lowercase_text = lower(null_to_empty(text))
    if settings.analyzer == "char_wb":
        return lowercase_text
    if settings.analyzer == "char":
        return regexp_replace(lowercase_text, f"[{WHITE_SPACE}]{{2,}}", " ")
    return array_join(regexp_extract_all(lowercase_text, lit(_WORD), 0), " ")


def extract_stems(terms: pa.Array, settings: TextSettings) -> pa.Array:
    """Return the distinct stems, where a stem is a term's prefix of the minimum n-gram length."""
    return pc.unique(pc.utf8_slice_codeunits(terms, 0, settings.ngram_range[0]))


def count_terms(
    texts: pa.Array, settings: TextSettings, stems: pa.Array | None = None
) -> Iterator[TermCounts]:
    """Count terms in a batch of preprocessed texts, yielding matrices with disjoint vocabularies.

    If ``stems`` is given, only character n-grams that start with one of them are counted.
    """
    texts = texts.cast(pa.string())
    if settings.analyzer == "word":
        yield from _count_word_ngrams(*_split_words(texts), settings)
    elif settings.analyzer == "char":
        yield from _count_char_ngrams(texts, np.arange(len(texts)), settings, stems)
    else:
        words, rows = _split_words(texts)
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        is_too_short = pc.utf8_length(padded).to_numpy() < settings.ngram_range[0]
        yield count_whole_terms(padded.filter(is_too_short), rows[is_too_short])
        yield from _count_char_ngrams(padded, rows, settings, stems)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the non-empty words with their row indices."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _count_word_ngrams(
    words: pa.Array, rows: np.ndarray, settings: TextSettings
) -> Iterator[TermCounts]:
    min_n, max_n = settings.ngram_range
    for n in range(min_n, max_n + 1):
        end_rows = rows[n - 1 :]
        starts = np.flatnonzero(rows[: len(end_rows)] == end_rows)
        ngram_words = (words.take(starts + offset) for offset in range(n))
        yield count_whole_terms(
            pc.binary_join_element_wise(*ngram_words, " "), rows[starts]
        )


def count_whole_terms(terms: pa.Array, rows: np.ndarray) -> TermCounts:
    """Count occurrences per row, treating each input string as a single term."""
    encoded = terms.dictionary_encode()
    return TermCounts(
        encoded.dictionary, *count_per_row(rows, encoded.indices.to_numpy())
    )


def _count_char_ngrams(
    texts: pa.Array, rows: np.ndarray, settings: TextSettings, stems: pa.Array | None
) -> Iterator[TermCounts]:
    """Count character n-grams, deriving each n-gram's ID from its prefix ID and last character."""
    min_n, max_n = settings.ngram_range
    code_points, lengths = to_code_points(texts)
    row_by_position = np.repeat(rows.astype(np.int32), lengths)
    remaining_chars = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths)
    remaining_chars -= np.arange(len(code_points), dtype=np.int32)
    starts = np.flatnonzero(remaining_chars >= min_n)
    ngram_ids = np.zeros(len(starts), dtype=np.int64)
    for n in range(1, max_n + 1):
        ngram_ids <<= CODE_POINT_BITS
        ngram_ids |= code_points[n - 1 :][starts]
        if n >= min(min_n, 63 // CODE_POINT_BITS):
            ngram_ids = (
                pa.array(ngram_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        if n < min_n:
            continue
        start_by_id = np.empty(ngram_ids.max(initial=-1) + 1, dtype=np.int64)
        start_by_id[ngram_ids] = starts
        terms = code_points_to_strings(code_points[start_by_id[:, None] + np.arange(n)])
        if n == min_n and stems is not None:
            matches_stem = pc.is_in(terms, stems).to_numpy(zero_copy_only=False)[
                ngram_ids
            ]
            starts = starts[matches_stem]
            ngram_ids = ngram_ids[matches_stem]
        yield TermCounts(terms, *count_per_row(row_by_position[starts], ngram_ids))
        can_extend = remaining_chars[starts] > n
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]


def term_occurrences(text: Column, settings: TextSettings) -> Column:
    """Compute the total number of terms in a text, including duplicates, from lengths alone."""
    min_n, max_n = settings.ngram_range

    def count_ngrams(length: Column) -> Column:
        counts = (greatest(length - n + 1, lit(0)) for n in range(min_n, max_n + 1))
        return sum(counts, lit(0).cast("long"))

    if settings.analyzer == "word":
        return count_ngrams(regexp_count(lower(null_to_empty(text)), lit(_WORD)))
    preprocessed = preprocess_text(text, settings)
    if settings.analyzer == "char":
        return count_ngrams(F.length(preprocessed))
    return aggregate(
        regexp_extract_all(preprocessed, lit(r"[^\p{IsWhite_Space}\x1C-\x1F]+"), 0),
        lit(0).cast("long"),
        lambda acc, word: acc + greatest(count_ngrams(F.length(word) + 2), lit(1)),
    )
