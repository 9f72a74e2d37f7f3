"""Report writers shared by standalone jobs and full experiments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reqsift.functions.metrics import has_outcome, outcome
from reqsift.modeling.search import SearchResult
from reqsift.operators.cleaning import (
    CLEAN_COLUMNS,
    get_accepted_rows,
    enforce_strict_labels,
    get_rejected_rows,
    remove_duplicates,
)
from reqsift.operators.coefficients import EXPORT_SCHEMA
from reqsift.operators.evaluation import build_evaluation_records
from reqsift.operators.sampling import sample
from reqsift.operators.searches import pivot_search_results
from reqsift.session import materialize, run_concurrently
from reqsift.settings import CleaningSettings
from reqsift.sources.outputs import read_csv, write_csv, write_json, write_table
from reqsift.sources.uploads import to_upload_layout


def write_clean_requests(
    raw: DataFrame,
    output_dir: str,
    settings: CleaningSettings,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Quarantine invalid labels, then write and return the clean table, keeping ``extra_cols``."""
    deduped = remove_duplicates(raw, settings)
    required_cols = {
        "row_id",
        "method",
        "url",
        "content",
        settings.label_column,
        *extra_cols,
    }
    deduped = deduped.select(*(name for name in raw.columns if name in required_cols))
    # If the label is part of the deduplication key, its filter is pushed down to the scan, so
    # each row is shuffled once across both outputs. Otherwise, materialize to reuse the shuffle.
    if settings.duplicate_key and settings.label_column not in settings.duplicate_key:
        deduped = materialize(deduped)
    write_rejected_labels(deduped, output_dir, settings)
    requests = get_accepted_rows(deduped, settings).select(
        *dict.fromkeys([*CLEAN_COLUMNS, *extra_cols])
    )
    return write_table(requests, f"{output_dir}/clean_requests")


def write_rejected_labels(
    rows: DataFrame, output_dir: str, settings: CleaningSettings
) -> DataFrame:
    """Quarantine and return rows with invalid labels. With ``strict_labels``, fail if any exist."""
    rejected = write_table(
        get_rejected_rows(rows, settings), f"{output_dir}/quarantine/labels"
    )
    enforce_strict_labels(rejected, settings)
    return rejected


def write_raw_sample(
    raw: DataFrame, output_dir: str, size: int, seed: int
) -> DataFrame:
    """Write a reproducible sample of raw rows as a single CSV file and return it."""
    sampled = materialize(
        sample(raw, size, seed).repartition(1).sortWithinPartitions("row_id")
    )
    is_from_uploads = "other_columns" in sampled.columns
    write_csv(
        to_upload_layout(sampled) if is_from_uploads else sampled,
        f"{output_dir}/raw_sample",
    )
    return sampled


def write_search(result: SearchResult, output_dir: str, metrics: Sequence[str]) -> None:
    """Write a hyperparameter search's scores, fit log, best parameters and best model."""
    spark = result.summary.sparkSession
    scores = pivot_search_results(result.summary, metrics).drop("search_id")
    scores = scores.coalesce(1).sortWithinPartitions("c_value")
    fits = result.fits(metrics).coalesce(1).sortWithinPartitions("c_value", "fold")
    best_params = spark.range(1, numPartitions=1).select(
        lit(result.best_c).alias("c_value")
    )
    run_concurrently(
        spark,
        partial(write_csv, scores, f"{output_dir}/search_results"),
        partial(write_csv, fits, f"{output_dir}/search_fits"),
        partial(write_json, best_params, f"{output_dir}/best_parameters"),
        partial(result.detector.save, f"{output_dir}/model"),
    )


def write_evaluation(
    evaluation: DataFrame, predictions: DataFrame, output_dir: str
) -> None:
    """Write each run's JSON report. Misclassified IDs grow with the data, so they go in a table."""
    write_json(build_evaluation_records(evaluation), f"{output_dir}/evaluation")
    errors = predictions.filter(has_outcome("fp") | has_outcome("fn"))
    misclassified_ids = errors.select("run_id", "row_id", outcome().alias("outcome"))
    write_table(misclassified_ids, f"{output_dir}/misclassified_ids")


def write_misclassified(errors: DataFrame, output_dir: str) -> None:
    """Write errors as CSV partitioned by run and error kind. Empty partitions get no directory."""
    partition_cols = ["run_id", "kind"]
    write_csv(
        errors.hint("rebalance", *partition_cols),
        f"{output_dir}/misclassified",
        partition_cols,
    )


def write_coefficients(coefficients: DataFrame, output_dir: str) -> None:
    """Write the top coefficients as one CSV file per model."""
    ordered = coefficients.repartition("model_id").sortWithinPartitions(
        "model_id", "direction", "place"
    )
    columns = (
        "model_id",
        "feature",
        "coefficient",
        "abs_coefficient",
        "direction",
        "place",
    )
    write_csv(ordered.select(*columns), f"{output_dir}/top_coefficients", ["model_id"])


def write_and_reload_coefficients(
    coefficients: DataFrame, output_dir: str
) -> DataFrame:
    """Write the top coefficients as CSV and return them as read back from the files."""
    write_coefficients(coefficients, output_dir)
    return read_csv(
        coefficients.sparkSession, f"{output_dir}/top_coefficients", EXPORT_SCHEMA
    )
