"""Schema checks that fail a job with a clear message before any data is read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` if ``df`` lacks a required column; ``description`` names the input."""
    actual_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(required_columns) if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Missing columns in {description}: {', '.join(missing_columns)}"
        )
