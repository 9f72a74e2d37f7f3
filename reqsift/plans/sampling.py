"""Jobs for seeded, reproducible sampling and splitting of the labelled requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqsift.modeling.folds import class_sizes
from reqsift.operators.cleaning import clean_requests
from reqsift.operators.sampling import (
    assign_folds,
    sample,
    split,
    stable_split,
    summarize_split,
)
from reqsift.plans.inputs import FOLDS, load_labelled_ids, labelled_requests
from reqsift.plans.reports import write_raw_sample
from reqsift.session import materialize, resolve_output_dir, store
from reqsift.settings import ReportSettings, SamplingSettings
from reqsift.sources.outputs import write_json, write_table
from reqsift.sources.tables import read_table

_SEED = SamplingSettings().seed
_SPLIT_COLUMNS = ("row_id", "true_label", "subset")


def export_raw_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = ReportSettings().raw_sample_size,
) -> DataFrame:
    """Write a uniform sample of the raw table, including duplicates, as CSV for sharing.

    The sample is deterministic and has exactly ``size`` rows, or all rows if the table is
    smaller.
    """
    raw = read_table(spark, data_dir, "http_requests")
    return write_raw_sample(raw, resolve_output_dir(spark, output_dir), size, _SEED)


def downsample_stratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 5000
) -> DataFrame:
    """Write an exact-size stratified sample, preserving the original row order.

    Intended for quick experiments. If there are at most ``size`` labelled requests, all are
    kept.
    """
    requests = store(labelled_requests(spark, data_dir))
    sampled = sample(requests, size, _SEED, stratify=True).orderBy("row_id")
    return write_table(
        sampled, f"{resolve_output_dir(spark, output_dir)}/sampled_requests"
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Write a train/test split with exact class quotas and return each row's assignment.

    The test set size is rounded up, and both subsets are stratified by class.
    Fails if a class has a single request or a subset is too small to contain every class.
    """
    split_rows = split(store(labelled_requests(spark, data_dir)), settings)
    stored = write_table(
        split_rows, f"{resolve_output_dir(spark, output_dir)}/split", ["subset"]
    )
    return stored.select(*_SPLIT_COLUMNS)


def split_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Write the size and attack rate of the train and test sets as one JSON object.

    Uses the same split as ``split_train_test``; ``random_state`` records the seed.
    """
    split_rows = split(load_labelled_ids(spark, data_dir), settings)
    summary = materialize(summarize_split(split_rows, settings.seed))
    write_json(summary, f"{resolve_output_dir(spark, output_dir)}/split_summary")
    return summary


def split_unstratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all clean requests into exact-size train and test sets without stratification.

    Includes labels other than 0 and 1. Fails if the train set would be empty.
    """
    ids = clean_requests(read_table(spark, data_dir, "http_requests")).select(
        "row_id", "true_label"
    )
    return split(materialize(ids), SamplingSettings(stratify=False))


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 80/20, keeping existing assignments stable as new data arrives.

    The subset depends only on ``row_id``. The trade-off is that subset sizes and class
    proportions are approximate.
    """
    return stable_split(labelled_requests(spark, data_dir)).select(*_SPLIT_COLUMNS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the requests to five stratified folds without randomizing their order.

    Each class fills fold 0 first, in ``row_id`` order. Fold sizes differ by at most one,
    overall and within a class. Fails if every class has fewer than five requests.
    """
    return assign_folds(load_labelled_ids(spark, data_dir), len(FOLDS))


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training class counts and balanced class weights for each held-out fold.

    Balancing gives both classes the same total weight.
    """
    sizes = class_sizes(stratified_folds(spark, data_dir), FOLDS)
    return sizes.withColumnRenamed("held_out", "fold")
