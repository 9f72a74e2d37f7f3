"""Column expressions for normalising request fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    substring_index,
    upper,
)

# Unicode whitespace plus the separators U+001C to U+001F. Spark's trim only removes spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

UNKNOWN_METHOD = "UNKNOWN"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_method(method: Column) -> Column:
    """Uppercase and strip the HTTP method. Null becomes ``UNKNOWN``; blank becomes empty."""
    return coalesce(strip(upper(method)), lit(UNKNOWN_METHOD))


def request_text(url: Column, body: Column) -> Column:
    """Join the URL and body with a space and strip the result for feature extraction."""
    return strip(concat_ws(" ", url, body))


def request_size(url: Column, body: Column) -> Column:
    """Count the code points in the raw URL and body, including whitespace but no separator."""
    return length(null_to_empty(url)) + length(null_to_empty(body))


def url_path(url: Column) -> Column:
    """Return the part of the URL before the first question mark."""
    return substring_index(url, "?", 1)
