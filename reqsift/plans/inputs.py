"""Loaders for the preprocessed inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqsift.modeling.detectors import Detectors
from reqsift.operators.cleaning import (
    filter_binary_labels,
    clean_requests,
    deduplicate_traffic,
)
from reqsift.operators.evaluation import filter_valid_predictions
from reqsift.operators.sampling import assign_folds
from reqsift.session import materialize, store
from reqsift.settings import SearchSettings
from reqsift.sources.tables import read_table

FOLDS = range(SearchSettings().folds)


def labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean ``http_requests``, keeping rows labelled benign or attack."""
    return filter_binary_labels(
        clean_requests(read_table(spark, data_dir, "http_requests"))
    )


def load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialise only the row ID and label of each labelled request."""
    return materialize(
        labelled_requests(spark, data_dir).select("row_id", "true_label")
    )


def load_training_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled requests and persist the columns needed for text and method features."""
    return store(labelled_requests(spark, data_dir).drop("url", "body"))


def load_requests_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training requests and assign each a cross-validation ``fold``."""
    return assign_folds(load_training_requests(spark, data_dir), len(FOLDS))


def load_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and normalise ``live_requests``."""
    return deduplicate_traffic(read_table(spark, data_dir, "live_requests"))


def load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``scored_requests`` rows that have a true label, a predicted label and a valid score."""
    return filter_valid_predictions(read_table(spark, data_dir, "scored_requests"))


def load_stored_detectors(spark: SparkSession, data_dir: str) -> Detectors:
    """Load all models from the registry."""
    return Detectors.from_tables(*_read_registry_tables(spark, data_dir))


def load_latest_detector(spark: SparkSession, data_dir: str) -> Detectors:
    """Load the latest model from the registry."""
    return Detectors.newest_from_tables(*_read_registry_tables(spark, data_dir))


def _read_registry_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("stored_models", "model_features")
    ]
