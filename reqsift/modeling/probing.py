"""Sampling-based top-k character n-gram vocabulary, built in one counting pass instead of two."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    xxhash64,
)

from reqsift.functions.terms import preprocess_text
from reqsift.functions.text import WHITE_SPACE
from reqsift.modeling.vocabulary import (
    sum_frequencies,
    select_top_terms,
    fit_vocabularies,
    partial_frequencies,
)
from reqsift.session import materialize
from reqsift.settings import TextSettings

# A term is missed only if its sample count is this many standard deviations below expectation.
_CONFIDENCE_SIGMAS = 5

# Close to the regex quantifier limit. No text is longer than this.
_MAX_BLOCK_SIZE = 2_000_000_000


def estimate_vocabulary(
    requests: DataFrame,
    settings: TextSettings = TextSettings(),
    sample_size: int = 200_000,
) -> DataFrame:
    """Find the most frequent terms with high probability and return their exact frequencies.

    Samples about ``sample_size`` text positions, regardless of corpus size, to select candidate
    stems, then counts only terms with those stems over the full corpus. Positions are sampled
    rather than requests because a few very long requests can make a term frequent. Falls back
    to the exact vocabulary if the sample is too sparse to meet the confidence bound.
    """
    if settings.analyzer == "word" or settings.max_terms is None:
        raise ValueError(
            "Only a limited vocabulary of character n-grams can be estimated"
        )
    row_count, char_count = requests.agg(
        count("*"), F.sum(length("raw_request"))
    ).first()
    stride = max(math.ceil((row_count + (char_count or 0)) / sample_size), 1)
    sample_counts = materialize(_sample_term_frequencies(requests, settings, stride))
    # The extra margin lets the check below pass even though the cutoff is itself an estimate.
    min_hits = _hits_lower_bound(
        _frequency_cutoff(select_top_terms(sample_counts, [], settings), settings),
        _CONFIDENCE_SIGMAS + 2,
    )
    if min_hits > 0:
        is_stem = length("term") == settings.ngram_range[0]
        candidates = sample_counts.filter(
            is_stem & (col("corpus_frequency") >= min_hits)
        )
        stems = candidates.select("term").toArrow()["term"].unique()
        exact_counts = sum_frequencies(
            partial_frequencies(requests, settings, stems), "term"
        )
        vocabulary = materialize(select_top_terms(exact_counts, [], settings))
        if (
            _hits_lower_bound(
                _frequency_cutoff(vocabulary, settings) / stride, _CONFIDENCE_SIGMAS
            )
            >= min_hits
        ):
            return vocabulary
    return fit_vocabularies(requests, settings).select(*sample_counts.columns)


def _frequency_cutoff(vocabulary: DataFrame, settings: TextSettings) -> int:
    """Return the vocabulary's minimum corpus frequency, or 0 if it is below ``max_terms`` in size."""
    term_count, min_frequency = vocabulary.agg(
        count("*"), F.min("corpus_frequency")
    ).first()
    return min_frequency if term_count == settings.max_terms else 0


def _hits_lower_bound(expected: float, sigmas: int) -> float:
    return expected - sigmas * math.sqrt(expected)


def _sample_term_frequencies(
    requests: DataFrame, settings: TextSettings, stride: int
) -> DataFrame:
    """Count the terms starting at one random position per ``stride`` characters.

    Each request is hashed into a 64-bit bitmap per term. The number of set bits is a lower bound
    on document frequency, which is enough to establish that a term qualifies.
    """
    min_n, max_n = settings.ngram_range
    within_words = settings.analyzer == "char_wb"
    text = preprocess_text(col("raw_request"), settings)
    padded = concat(lit(" "), text, lit(" ")) if within_words else text
    # Indexing into a long string is slow, so split it into overlapping blocks first.
    block_size = min(stride, _MAX_BLOCK_SIZE)
    pattern = f"(?s)(?=(.{{1,{block_size + max_n}}})).{{1,{block_size}}}"
    blocks = posexplode(regexp_extract_all("text", lit(pattern))).alias(
        "block_no", "block"
    )

    def sample_position(block_no: Column) -> Column:
        return (1 + pmod(xxhash64("row_id", block_no), lit(stride))).try_cast("int")

    snippet = substr("block", sample_position(col("block_no")), lit(max_n))
    if within_words:
        snippet = regexp_replace(snippet, f"[{WHITE_SPACE}]", " ")
        snippet = regexp_extract(snippet, r"\A ?(?:[^ ]+ ?)?", 0)
    request_bit = expr("shiftleft(1L, pmod(hash(row_id), 64))")
    return (
        requests.select("row_id", padded.alias("text"))
        .filter(sample_position(lit(0)) <= octet_length("text"))
        .select("row_id", blocks)
        .select("row_id", snippet.alias("snippet"))
        .withColumn("length", explode(sequence(lit(min_n), lit(max_n))))
        .filter(col("length") <= length("snippet"))
        .groupBy(left("snippet", "length").alias("term"))
        .agg(
            bit_count(bit_or(request_bit)).alias("document_frequency"),
            count("*").alias("corpus_frequency"),
        )
    )
