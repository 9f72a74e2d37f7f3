"""Term frequency counting and vocabulary selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, log, map_from_arrays

from reqsift.functions.batches import iter_text_slices
from reqsift.functions.terms import TermCounts, preprocess_text, count_terms
from reqsift.modeling.folds import ALL_ROWS, sum_per_training_set, with_default_fold
from reqsift.operators.ordering import number_rows, top_rows
from reqsift.session import materialize, run_concurrently
from reqsift.settings import TextSettings

FREQUENCIES = ("document_frequency", "corpus_frequency")

# Sentinel term for the request count. Real terms are never empty, so it cannot collide.
REQUEST_COUNT_TERM = ""

# Maximum number of stems (n-gram prefixes) sent to each task to prune the terms it counts.
MAX_STEMS = 100_000


def partial_frequencies(
    requests: DataFrame,
    settings: TextSettings,
    stems: pa.Array | None = None,
    count_requests: bool = False,
) -> DataFrame:
    """Pre-aggregate document and corpus frequencies by ``fold`` and ``term`` within each batch.

    Requires no shuffle and supports streaming. ``stems`` is forwarded to ``count_terms``. If
    ``count_requests`` is set, the request count is emitted under ``REQUEST_COUNT_TERM``.
    """

    def iter_term_counts(texts: pa.Array) -> Iterator[TermCounts]:
        yield from count_terms(texts, settings, stems)
        if count_requests:
            yield TermCounts.once_in_each(REQUEST_COUNT_TERM, len(texts))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                folds, fold_idx = np.unique(
                    batch["fold"][chunk].to_numpy(), return_inverse=True
                )
                for term_counts in iter_term_counts(batch["text"][chunk]):
                    flat_idx = (
                        term_counts.columns * len(folds) + fold_idx[term_counts.rows]
                    )
                    doc_freq = np.bincount(flat_idx)
                    corpus_freq = np.bincount(flat_idx, term_counts.counts).astype(
                        np.int64
                    )
                    seen = np.flatnonzero(doc_freq)
                    terms = term_counts.terms.take(seen // len(folds))
                    yield pa.record_batch(
                        [
                            folds[seen % len(folds)],
                            terms,
                            doc_freq[seen],
                            corpus_freq[seen],
                        ],
                        names=["fold", "term", *FREQUENCIES],
                    )

    text = preprocess_text(col("raw_request"), settings).alias("text")
    schema = "fold int, term string, document_frequency long, corpus_frequency long"
    return (
        with_default_fold(requests)
        .select("fold", text)
        .mapInArrow(aggregate_batches, schema)
    )


def sum_frequencies(frequencies: DataFrame, *by: str) -> DataFrame:
    """Sum document and corpus frequencies per group."""
    return frequencies.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in FREQUENCIES)
    )


def term_frequencies(
    requests: DataFrame, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Compute the document frequency and corpus frequency of each term."""
    return sum_frequencies(partial_frequencies(requests.drop("fold"), settings), "term")


def select_top_terms(
    frequencies: DataFrame, by: Sequence[str], settings: TextSettings
) -> DataFrame:
    """Filter by minimum document frequency and keep each group's ``max_terms`` most frequent."""
    eligible = frequencies.filter(col("document_frequency") >= settings.min_requests)
    if settings.max_terms is None:
        return eligible
    order_by = [desc("corpus_frequency"), "term"]
    return top_rows(eligible, by, order_by, settings.max_terms).drop("place")


def inverse_document_frequency(num_requests: Column) -> Column:
    """Compute a term's smoothed IDF in a corpus of ``num_requests`` requests."""
    return (log((1 + num_requests) / (1 + col("document_frequency"))) + 1).alias("idf")


def fit_vocabularies(
    requests: DataFrame, settings: TextSettings, held_out: Sequence[int] = (ALL_ROWS,)
) -> DataFrame:
    """Fit a vocabulary per training set: ``held_out``, ``term``, both frequencies and ``idf``.

    A character n-gram never ranks above its stem (prefix), so a size-limited vocabulary can only
    contain n-grams whose stems also rank within the limit. Finding those stems first lets the
    second pass skip the long tail of rare terms without changing the result. The input should
    be materialised.
    """
    requests = with_default_fold(requests)

    def select_terms(settings: TextSettings, stems: pa.Array | None) -> DataFrame:
        per_fold = partial_frequencies(requests, settings, stems)
        frequencies = sum_per_training_set(per_fold, "term", FREQUENCIES, held_out)
        return select_top_terms(frequencies, ["held_out"], settings)

    def find_frequent_stems() -> pa.Array | None:
        min_n, max_n = settings.ngram_range
        bounded = (
            settings.max_terms is not None
            and settings.max_terms * len(held_out) <= MAX_STEMS
        )
        if settings.analyzer == "word" or min_n == max_n or not bounded:
            return None
        stems = select_terms(replace(settings, ngram_range=(min_n, min_n)), None)
        return stems.select("term").toArrow()["term"].unique()

    stems, fold_sizes = run_concurrently(
        requests.sparkSession,
        find_frequent_stems,
        requests.groupBy("fold").count().collect,
    )
    vocabularies = materialize(select_terms(settings, stems))
    if len(vocabularies.agg(collect_set("held_out")).first()[0]) < len(held_out):
        raise ValueError(
            f"No term occurs in at least {settings.min_requests} training requests"
        )
    train_sizes = [
        sum(n for fold, n in fold_sizes if fold != excluded) for excluded in held_out
    ]
    size_map = map_from_arrays(
        lit(list(held_out)), lit(train_sizes).cast("array<long>")
    )
    return vocabularies.select(
        "*", inverse_document_frequency(size_map[col("held_out")])
    )


def with_term_index(vocabularies: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index`` within each vocabulary, in code point order."""
    indexed = number_rows(vocabularies, ["held_out"], ["term"], "term_index", first=0)
    return indexed.select(
        "held_out", "term", col("term_index").cast("int"), *FREQUENCIES, "idf"
    )
