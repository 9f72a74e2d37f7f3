"""Request cleaning: deduplication, label parsing and field normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reqsift.functions.labels import (
    ATTACK,
    BENIGN,
    is_binary,
    classify_label_format,
    parse_label,
    rejection_reason,
)
from reqsift.functions.text import clean_method, null_to_empty, request_text
from reqsift.settings import CleaningSettings
from reqsift.validation import require_columns

REQUEST_FIELDS = ("method", "url", "body", "raw_request")
CLEAN_COLUMNS = ("row_id", *REQUEST_FIELDS, "true_label")


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = ("row_id",),
    weight: Column | None = None,
    is_digest: bool = False,
) -> DataFrame:
    """Keep the first row per key by ``order_cols``, with the key's row count in ``copies``.

    Null keys compare equal. Partial aggregation collapses duplicates within each partition
    before the shuffle, so hot keys do not cause skew. ``weight`` is the number of rows each
    input row already represents. If ``is_digest`` is set, rows are partitioned by the key
    alone, so a downstream join on it needs no extra shuffle.
    """
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    first_values = [
        (F.min(name) if name == order_cols[0] else min_by(name, sort_key)).alias(name)
        for name in df.columns
        if name not in (*key_cols, "copies")
    ]
    row_count = F.count("*") if weight is None else F.sum(weight)
    # Spark uses sort-based aggregation for strings. URLs share long prefixes, so a leading
    # hash column short-circuits nearly every key comparison.
    hash_cols = [] if is_digest else [xxhash64(*key_cols).alias("_hash")]
    grouped = df.groupBy(*hash_cols, *key_cols)
    return grouped.agg(*first_values, row_count.alias("copies")).drop("_hash")


def remove_duplicates(
    raw: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Validate required columns and keep the earliest row for each deduplication key."""
    required_cols = (
        "row_id",
        "method",
        "url",
        settings.label_column,
        *settings.duplicate_key,
    )
    require_columns(raw, required_cols, "the raw requests")
    if not settings.duplicate_key:
        return raw
    return deduplicate_by_key(raw, settings.duplicate_key).select(*raw.columns)


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Add normalised, non-null ``method``, ``url``, ``body`` and ``raw_request`` columns.

    The body comes from ``content`` and is empty if that column is missing.
    """
    require_columns(raw, ("method", "url"), "the raw requests")
    url = null_to_empty(col("url"))
    body = null_to_empty(col("content")) if "content" in raw.columns else lit("")
    fields = {
        "method": clean_method(col("method")),
        "url": url,
        "body": body,
        "raw_request": request_text(url, body),
    }
    return raw.withColumns(fields)


def get_accepted_rows(
    df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the rows with a valid label, normalised and with ``true_label`` added."""
    labelled = df.withColumn("true_label", parse_label(_raw_label(settings)))
    return normalize_requests(labelled.filter(isnotnull("true_label")))


def get_rejected_rows(
    df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the rows with an invalid label, unchanged except for a rejection ``reason``."""
    label = _raw_label(settings)
    return df.filter(parse_label(label).isNull()).withColumn(
        "reason", rejection_reason(label)
    )


def _raw_label(settings: CleaningSettings) -> Column:
    return col(settings.label_column).cast("string")


def enforce_strict_labels(rejected: DataFrame, settings: CleaningSettings) -> None:
    """Raise ``ValueError`` if ``strict_labels`` is enabled and any row was rejected."""
    if settings.strict_labels and (count := rejected.count()):
        raise ValueError(f"{count} requests have an unusable {settings.label_column}")


def clean_requests(
    raw: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Deduplicate and normalise raw requests, dropping those with an invalid label."""
    return get_accepted_rows(remove_duplicates(raw, settings), settings).select(
        *CLEAN_COLUMNS
    )


def filter_binary_labels(requests: DataFrame) -> DataFrame:
    """Keep only the cleaned requests labelled benign or attack."""
    return requests.filter(is_binary(col("true_label")))


def deduplicate_traffic(traffic: DataFrame) -> DataFrame:
    """Deduplicate live traffic by ``request_id`` and normalise it."""
    return normalize_requests(traffic.dropDuplicates(["request_id"]))


def count_label_variants(
    raw: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Count rows per raw label value, along with its detected format and parsed label."""
    label = _raw_label(settings)
    label_counts = raw.groupBy(settings.label_column).agg(
        F.count("*").alias("requests")
    )
    return label_counts.select(
        settings.label_column,
        classify_label_format(label).alias("read_as"),
        parse_label(label).alias("true_label"),
        "requests",
    )


def find_label_conflicts(
    raw: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Find (url, body) pairs labelled both benign and attack, with row counts per label."""
    label = col("true_label")
    return (
        filter_binary_labels(get_accepted_rows(raw, settings))
        .groupBy("url", "body")
        .agg(
            F.min("row_id").alias("first_row_id"),
            count_if(label == BENIGN).alias("benign_rows"),
            count_if(label == ATTACK).alias("attack_rows"),
        )
        .filter(least("benign_rows", "attack_rows") > 0)
    )


def reconcile_row_counts(
    raw: DataFrame, by: str, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Break down the raw row count per ``by`` value into duplicate, rejected and accepted rows.

    Duplicates are counted as raw minus deduplicated rows, which avoids a join.
    """
    deduped_rows = remove_duplicates(raw, settings).select(
        by,
        lit(True).alias("survived"),
        parse_label(_raw_label(settings)).alias("true_label"),
    )
    raw_rows = raw.select(by, lit(False).alias("survived"))
    is_deduped = col("survived")
    label = col("true_label")
    return (
        deduped_rows.unionByName(raw_rows, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            count_if(~is_deduped).alias("raw_rows"),
            (count_if(~is_deduped) - count_if(is_deduped)).alias("duplicate_rows"),
            count_if(is_deduped & label.isNull()).alias("rejected_rows"),
            count_if(label == BENIGN).alias("benign_rows"),
            count_if(label == ATTACK).alias("attack_rows"),
            count_if(~is_binary(label)).alias("other_label_rows"),
        )
    )
