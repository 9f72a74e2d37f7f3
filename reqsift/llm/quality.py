"""Document quality filtering by the n-gram likelihood ratio of trusted text to the raw corpus."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from reqsift.functions.batches import iter_text_slices
from reqsift.llm.frames import add_text_batch_columns, whole_text
from reqsift.llm.words import (
    CASE_PRESERVING_TABLE,
    Words,
    combine_hashes,
    hash_ranges,
    run_starts,
)
from reqsift.validation import require_columns

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Maps each byte to its word shape class: one each for digits, uppercase and other letters.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
    ),
    dtype=np.uint8,
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. At 0 a text is equally likely under the raw and target
    models; the default tolerates clean text whose words are missing from the trusted sample.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 18,
    smoothing: float = 10.0,
    max_trusted: int = 200_000,
) -> np.ndarray:
    """Return each hash bucket's log probability ratio of trusted text to the whole corpus.

    ``trusted`` lists ``doc_id`` values. Up to ``max_trusted`` of them are sampled by hash and
    broadcast to fit the target model. The raw model counts every row. Both get the same uniform
    prior, equivalent to ``smoothing`` raw n-grams per bucket. All ratios are 0 if there are no
    trusted words. Fixed-size counts are aggregated in a single pass, without shuffling any text.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, dtype=np.int64)
        for batch in batches:
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            for chunk in iter_text_slices(batch["text"]):
                words = Words(batch["text"][chunk], CASE_PRESERVING_TABLE)
                ngram_starts, bucket_ids = _hash_ngrams(words, num_buckets)
                np.add.at(
                    counts,
                    bucket_ids
                    + num_buckets * is_trusted[chunk][words.rows[ngram_starts]],
                    1,
                )
        untrusted_counts, target_counts = counts.reshape(2, num_buckets)
        raw_counts = untrusted_counts + target_counts
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().orderBy(xxhash64("doc_id"))
    )
    trusted_flags = broadcast(
        trusted_ids.limit(max_trusted).withColumn("mark", lit(True))
    )
    totals = (
        documents.select("doc_id", whole_text().alias("text"))
        .join(trusted_flags, "doc_id", "left")
        .select("text", col("mark").isNotNull().alias("is_trusted"))
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(
            totals["bucket"].to_numpy(), totals[name].to_numpy(), minlength=num_buckets
        )
        for name in ("raw", "target")
    )
    if not target_counts.any():
        return np.zeros(num_buckets)
    return np.log(
        (target_counts * (raw_counts.sum() / target_counts.sum()) + smoothing)
        / (raw_counts + smoothing)
    )


def evaluate_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    Words are split on ASCII whitespace and are case-sensitive. ``word_chars`` counts their code
    points and ``n_symbols`` counts the characters in ``#*$%&|<>``. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    trigram. ``log_ratio`` is the mean over the n-grams. All metrics are 0 for a text without words.

    ``base_failed`` flags documents that are too short or too repetitive. Any other document is
    kept if its log ratio is at least the threshold.
    """
    require_columns(documents, ["text"], "the documents")
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words(texts, CASE_PRESERVING_TABLE)
        data = np.frombuffer(words.data, dtype=np.uint8)
        word_bytes = words.per_text(slice(None), words.ends - words.starts).astype(
            np.int64
        )
        ngram_starts, bucket_ids = _hash_ngrams(words, len(broadcast_ratios.value))
        ratio_sums = words.per_text(ngram_starts, broadcast_ratios.value[bucket_ids])
        return {
            "n_words": words.counts,
            "word_chars": word_bytes
            - _count_bytes_per_text(words, data & 0xC0 == 0x80),
            "n_symbols": _count_bytes_per_text(words, _IS_SYMBOL.take(data)),
            "n_dup_lines": _count_duplicate_lines(
                words, np.flatnonzero(data == ord("\n"))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "log_ratio": ratio_sums / np.maximum(words.per_text(ngram_starts), 1),
        }

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return add_text_batch_columns(
        documents, whole_text(), _METRICS_SCHEMA, lambda: compute_metrics
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= rules.min_log_ratio),
        }
    )


def _hash_ngrams(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and hash bucket of each unigram, bigram and word shape bigram.

    A word shape is the classes of its first and last byte. Shapes detect noise, such as random
    numbers, whose individual words are too rare to affect a shared bucket.
    """
    data = np.frombuffer(words.data, dtype=np.uint8)
    shapes = (
        _BYTE_CLASSES[data[words.starts]].astype(np.uint64) << 8
        | _BYTE_CLASSES[data[words.ends - 1]]
    )
    starts, bigram_hashes = words.ngrams(2)
    hashes = np.concatenate(
        [
            words.hashes,
            bigram_hashes,
            combine_hashes(shapes[starts], shapes[starts + 1]),
        ]
    )
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    return np.concatenate([np.arange(len(shapes)), starts, starts]), bucket_ids


def _count_bytes_per_text(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.origins))


def _count_duplicate_lines(words: Words, newline_offsets: np.ndarray) -> np.ndarray:
    line_bounds = np.searchsorted(words.starts, newline_offsets)
    nonblank_lines = np.flatnonzero(np.diff(line_bounds))
    hashes, _ = hash_ranges(
        words.data,
        newline_offsets[nonblank_lines] + 1,
        newline_offsets[nonblank_lines + 1],
    )
    first_words = line_bounds[nonblank_lines]
    unique_indices = np.unique(
        combine_hashes(hashes, words.rows[first_words]), return_index=True
    )[1]
    return words.per_text(first_words) - words.per_text(first_words[unique_indices])


def _count_repeated_words(words: Words) -> np.ndarray:
    trigram_starts, hashes = words.ngrams(3)
    keys = combine_hashes(hashes, words.rows[trigram_starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_starts(keys[order]))
    is_repeated = np.zeros(len(words.hashes), dtype=bool)
    is_repeated[
        trigram_starts[order[np.concatenate([duplicates - 1, duplicates])], None]
        + np.arange(3)
    ] = True
    return words.per_text(is_repeated)
