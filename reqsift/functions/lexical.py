"""Lexical request features: lengths, suspicious tokens, character distribution and entropy."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    when,
)

from reqsift.functions.batches import to_code_points, count_per_row, iter_text_slices
from reqsift.functions.text import null_to_empty

LEXICAL_FEATURES = (
    "url_length",
    "body_length",
    "request_length",
    "special_char_count",
    "special_char_ratio",
    "parameter_count",
    "unique_special_char_count",
    "digit_count",
    "digit_ratio",
    "uppercase_ratio",
    "suspicious_keyword_count",
    "entropy",
)

# Decimal digits in any script, plus superscript, circled and other characters with the
# Unicode property Numeric_Type=Digit.
_DIGITS = (
    r"\p{Nd}²³¹፩-፱᧚⁰⁴-⁹₀-₉"
    r"①-⑨⑴-⑼⒈-⒐⓪⓵-⓽⓿"
    r"❶-❾➀-➈➊-➒"
    r"\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}"
)

_REGEX_METACHARACTERS = re.compile(r"[\\.^$*+?()\[\]{}|]")


def total(counts: Iterable[Column]) -> Column:
    """Sum the count columns, returning 0 if there are none."""
    return sum(counts, lit(0))


def count_literal(text: Column, literal: str) -> Column:
    """Count non-overlapping occurrences of a literal string."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(literal)))
    # Check contains() first: it is several times faster than replace(), and most rows do not match.
    return when(
        text.contains(literal), removed_bytes / len(literal.encode())
    ).otherwise(0.0)


def keep_characters(text: Column, characters: Iterable[str]) -> Column:
    """Remove all characters except those in ``characters``."""
    char_class = "".join(
        rf"\x{{{ord(character):X}}}" for character in sorted(set(characters))
    )
    return regexp_replace(text, f"[^{char_class}]+", "") if char_class else lit("")


def count_keyword(lowercase_text: Column, keyword: str) -> Column:
    """Count non-overlapping matches of a keyword pattern in lowercase text."""
    pattern = keyword.lower()
    if not _REGEX_METACHARACTERS.search(pattern):
        return count_literal(lowercase_text, pattern)
    # (?Ud) makes classes such as \w and \s Unicode-aware and treats only \n as a line terminator.
    return regexp_count(lowercase_text, lit(f"(?Ud){pattern}")).cast("double")


def count_digits(text: Column) -> Column:
    """Count digits in any script, including superscript and circled digits."""
    return _count_character_class(text, "0-9", _DIGITS)


def count_uppercase(text: Column) -> Column:
    """Count characters with the Unicode Uppercase property."""
    return _count_character_class(text, "A-Z", r"\p{IsUppercase}")


def _count_character_class(
    text: Column, ascii_class: str, unicode_class: str
) -> Column:
    # Fast path: Unicode character classes are slow to match, and most requests are plain ASCII.
    is_ascii = length(text) == octet_length(text)
    ascii_chars, unicode_chars = (
        regexp_replace(text, f"[^{c}]+", "") for c in (ascii_class, unicode_class)
    )
    return length(when(is_ascii, ascii_chars).otherwise(unicode_chars))


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's code points in bits (0 for empty or null text).

    Counting characters per row in native Spark requires interpreted array functions or a
    shuffle, both of which are several times more expensive than this vectorised UDF.
    """
    return arrow_udf(_batch_entropy, "double")(null_to_empty(text))


def _batch_entropy(texts: pa.Array) -> pa.Array:
    entropies = np.zeros(len(texts))
    for row_slice in iter_text_slices(texts):
        code_points, lengths = to_code_points(texts[row_slice])
        rows, _, counts = count_per_row(
            np.repeat(np.arange(len(lengths)), lengths), code_points
        )
        probs = counts / lengths[rows]
        entropies[row_slice] = np.bincount(rows, -probs * np.log2(probs), len(lengths))
    return pa.array(entropies)
