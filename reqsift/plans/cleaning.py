"""Jobs that clean labelled requests and live traffic, and report on dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators.cleaning import (
    REQUEST_FIELDS,
    reconcile_row_counts,
    deduplicate_by_key,
    find_label_conflicts,
    count_label_variants,
    remove_duplicates,
)
from reqsift.plans.inputs import load_live_traffic
from reqsift.plans.reports import write_clean_requests, write_rejected_labels
from reqsift.session import resolve_output_dir
from reqsift.settings import CleaningSettings
from reqsift.sources.tables import read_table


def clean_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Write the clean table for downstream stages and quarantine rows with invalid labels.

    Deduplication keeps the row with the smallest ``row_id`` for each key. Its label is parsed
    into the integer ``true_label``, and its method, URL and body are normalised.
    With ``strict_labels``, any rejected row fails the job before the clean table is overwritten.
    """
    raw = read_table(spark, data_dir, "http_requests")
    return write_clean_requests(raw, resolve_output_dir(spark, output_dir), settings)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record and occurrence count for each raw URL, content and label.

    String comparison is exact and null-safe: null matches null but not the empty string. The
    method is not part of the key, so the same request sent as GET and POST is a duplicate.
    """
    dedup_key = CleaningSettings().duplicate_key
    deduplicated = deduplicate_by_key(
        read_table(spark, data_dir, "http_requests"), dedup_key
    )
    return deduplicated.select("row_id", "method", *dedup_key, "copies")


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label variant with its normalised value and row count.

    Counts all raw rows, including duplicates, and shows which variants cleaning would reject.
    """
    return count_label_variants(read_table(spark, data_dir, "http_requests"))


def rejected_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Quarantine deduplicated requests with invalid labels for annotators to correct.

    The ``reason`` is ``missing``, ``out_of_range`` or ``unknown_text``. These rows and the
    clean table together make up exactly the deduplicated input.
    """
    deduplicated = remove_duplicates(
        read_table(spark, data_dir, "http_requests"), settings
    )
    projected = deduplicated.select("row_id", "url", "content", settings.label_column)
    return write_rejected_labels(
        projected, resolve_output_dir(spark, output_dir), settings
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with conflicting labels. Deduplication keeps both labels.

    Returns one row per URL and body labelled both benign and attack, with its first ``row_id``
    and the raw row count for each class. No classifier can predict all of these rows correctly.
    """
    return find_label_conflicts(read_table(spark, data_dir, "http_requests"))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per host that were duplicates, rejected, or kept in each class.

    Duplicates are detected across hosts, but each row is counted under its own host. The five
    counts sum to ``raw_rows``, so every input row is accounted for.
    """
    return reconcile_row_counts(read_table(spark, data_dir, "http_requests"), by="host")


def normalize_live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live traffic and normalise it to the detector input format.

    The method is upper-cased and trimmed, or ``UNKNOWN`` if null. URL and body are kept as sent,
    and ``raw_request`` concatenates them with a space. No output field is null.
    """
    return load_live_traffic(spark, data_dir).select("request_id", *REQUEST_FIELDS)
