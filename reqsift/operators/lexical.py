"""Extract and scale the twelve lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct, substring, when

from reqsift.functions.lexical import (
    LEXICAL_FEATURES,
    count_uppercase,
    count_digits,
    count_keyword,
    count_literal,
    entropy,
    keep_characters,
    total,
)
from reqsift.functions.metrics import ratio
from reqsift.functions.text import null_to_empty, request_text
from reqsift.session import store
from reqsift.settings import LexicalSettings
from reqsift.validation import require_columns


def extract_lexical(
    requests: DataFrame,
    keep_cols: Sequence[str],
    settings: LexicalSettings = LexicalSettings(),
) -> DataFrame:
    """Return ``keep_cols`` followed by the lexical features of ``url`` and ``body``.

    Features are computed per row, so this needs no shuffle and works on streaming DataFrames.
    """
    require_columns(requests, ("url", "body"), "the input of the lexical features")
    if (stored_col := stored_lexical_column(settings)) in requests.columns:
        return requests.select(*keep_cols, f"{stored_col}.*")
    url, body, text, lower_text, symbols = map(
        F.col, ("url", "body", "_text", "_lowered", "_marks")
    )
    # Filter the text once so that single-character searches scan a much shorter string.
    searches = [
        (symbols if len(token) == 1 else text, token)
        for token in settings.special_strings
    ]
    symbol_chars = [
        "=",
        "&",
        *(token for token in settings.special_strings if len(token) == 1),
    ]
    base_features = {
        "url_length": F.length(null_to_empty(url)),
        "body_length": F.length(null_to_empty(body)),
        "request_length": F.length(text),
        "special_char_count": total(
            count_literal(col, token) for col, token in searches
        ),
        "parameter_count": count_literal(symbols, "=") + count_literal(symbols, "&"),
        "unique_special_char_count": total(
            col.contains(t).cast("int") for col, t in searches
        ),
        "digit_count": count_digits(text),
        "_capitals": count_uppercase(text),
        "suspicious_keyword_count": total(
            count_keyword(lower_text, k) for k in settings.keywords
        ),
        "entropy": entropy(substring(text, 1, settings.entropy_window)),
    }
    length = F.col("request_length")
    ratio_features = {
        "special_char_ratio": ratio(F.col("special_char_count"), length),
        "digit_ratio": ratio(F.col("digit_count"), length),
        "uppercase_ratio": ratio(F.col("_capitals"), length),
    }
    return (
        requests.withColumn("_text", request_text(url, body))
        .withColumns(
            {"_lowered": lower(text), "_marks": keep_characters(text, symbol_chars)}
        )
        .withColumns(base_features)
        .withColumns(ratio_features)
        .select(*keep_cols, *(F.col(name).cast("double") for name in LEXICAL_FEATURES))
    )


def stored_lexical_column(settings: LexicalSettings) -> str:
    """Return the name of the column that ``with_stored_lexical`` adds for these settings."""
    return f"_lexical_{sha256(repr(settings).encode()).hexdigest()[:16]}"


def with_stored_lexical(requests: DataFrame, settings: LexicalSettings) -> DataFrame:
    """Store requests with precomputed lexical features for ``extract_lexical`` to reuse."""
    stored_col = stored_lexical_column(settings)
    if stored_col in requests.columns:
        return requests
    features = extract_lexical(
        requests.withColumn("_row", struct("*")), ["_row"], settings
    )
    return store(features.select("_row.*", struct(*LEXICAL_FEATURES).alias(stored_col)))


def safe_divisor(max_abs: Column) -> Column:
    """Return a feature's maximum absolute value, or 1 if it is 0 or null."""
    return when(max_abs > 0, max_abs).otherwise(1.0)


def fit_scales(features: DataFrame) -> dict[str, float]:
    """Compute the max-abs divisor that scales each lexical feature of these rows to [0, 1]."""
    scales = (safe_divisor(F.max(F.abs(name))).alias(name) for name in LEXICAL_FEATURES)
    return features.agg(*scales).first().asDict()


def apply_scales(features: DataFrame, scales: dict[str, float]) -> DataFrame:
    """Divide features by their scales, without centring or clipping."""
    return features.withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )


def unpivot_features(
    features: DataFrame,
    keep_cols: Sequence[str],
    feature_cols: Sequence[str] = LEXICAL_FEATURES,
) -> DataFrame:
    """Unpivot feature columns into rows of ``feature`` and ``value``."""
    return features.unpivot(list(keep_cols), list(feature_cols), "feature", "value")
