"""Jobs that summarize the hyperparameter searches logged in ``fold_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators.searches import (
    select_best_params,
    summarize_search,
    pivot_search_results,
)
from reqsift.session import materialize, resolve_output_dir
from reqsift.settings import SearchSettings
from reqsift.sources.outputs import write_csv, write_json
from reqsift.sources.tables import read_table


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and test rank for each logged candidate and metric.

    A candidate with any failed fit has a null mean and ranks last. Ties share the better rank.
    """
    return summarize_search(read_table(spark, data_dir, "fold_scores"))


def export_cv_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Write one CSV row per logged candidate, with fold scores pivoted into columns.

    Each metric and subset has a column per fold, followed by the ``cv_summary`` statistics.
    """
    summary = summarize_search(
        read_table(spark, data_dir, "fold_scores"), settings.folds
    )
    results = materialize(pivot_search_results(summary, settings.metrics))
    write_csv(results, f"{resolve_output_dir(spark, output_dir)}/search_results")
    return results


def best_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Write the best regularization parameter of each logged search as JSON.

    Selects the highest mean test score, breaking ties by the smallest ``c_value``.
    """
    fold_scores = read_table(spark, data_dir, "fold_scores")
    best_params = materialize(select_best_params(fold_scores, settings.select_by))
    write_json(best_params, f"{resolve_output_dir(spark, output_dir)}/best_parameters")
    return best_params
