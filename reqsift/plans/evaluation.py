"""Jobs that evaluate the test runs in ``scored_requests``.

All jobs exclude rows that have a missing label or whose scoring failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators.errors import (
    error_rates_by_method,
    feature_means_by_outcome,
    get_misclassified,
    compute_run_agreement,
    join_requests,
)
from reqsift.operators.evaluation import (
    compute_calibration,
    build_classification_report,
    unpivot_confusion_matrix,
    confusion_counts,
    evaluate,
    rank_metrics,
)
from reqsift.operators.histograms import score_histograms
from reqsift.operators.roc import (
    find_best_thresholds,
    precision_recall_curves,
    roc_curves,
    sweep_thresholds,
)
from reqsift.operators.sketches import estimate_roc_auc, estimate_roc_curve
from reqsift.plans.inputs import load_valid_predictions
from reqsift.plans.reports import write_evaluation, write_misclassified
from reqsift.session import materialize, resolve_output_dir, ensure_min_partitions
from reqsift.settings import ReportSettings
from reqsift.sources.tables import read_table


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's confusion counts, exact metrics and misclassified row IDs as JSON.

    Attack is the positive class. Metrics with a zero denominator are 0, but ROC AUC is null
    for single-class runs.
    """
    predictions = load_valid_predictions(spark, data_dir)
    evaluation = materialize(evaluate(predictions))
    write_evaluation(evaluation, predictions, resolve_output_dir(spark, output_dir))
    return evaluation


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as counts and as proportions of the true class.

    There are always four rows per run. Proportions are null for a class with no samples.
    """
    return unpivot_confusion_matrix(
        confusion_counts(load_valid_predictions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-class precision, recall, F1 and support, plus accuracy and averages.

    ``macro avg`` weights the classes equally and ``weighted avg`` weights them by support.
    """
    return build_classification_report(
        confusion_counts(load_valid_predictions(spark, data_dir))
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's five main metrics in ascending order.

    The values match ``evaluation_report``. An undefined ROC AUC is ranked last.
    """
    return rank_metrics(evaluate(load_valid_predictions(spark, data_dir)))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each run's exact ROC curve.

    Every distinct score is a threshold. Intermediate points that repeat the previous step are
    dropped, which affects neither the curve nor its AUC. Point 0 is the origin.
    """
    return roc_curves(load_valid_predictions(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact precision-recall curve.

    This is more informative than ROC when attacks are rare. There is one row per threshold that
    increases recall; scores at or above the threshold are classified as attacks.
    """
    return precision_recall_curves(load_valid_predictions(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Measure each run's probability calibration, which class weights distort.

    Returns one row per run and non-empty score bin. In a calibrated run, ``attack_share`` is
    close to ``mean_score``.
    """
    return compute_calibration(load_valid_predictions(spark, data_dir), bands)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.002 in a single pass, without sorting the scores.

    Class counts are exact. The estimate is null for single-class runs.
    """
    return estimate_roc_auc(load_valid_predictions(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per run, small enough to plot regardless of input size.

    Each point is accurate to within 0.005 on both axes. Single-class runs are omitted.
    """
    return estimate_roc_curve(load_valid_predictions(spark, data_dir))


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = ReportSettings().score_bins
) -> DataFrame:
    """Compute each run's score histograms for benign requests and attacks.

    Both classes use the same bins, spanning the run's minimum to maximum score.
    """
    return score_histograms(load_valid_predictions(spark, data_dir), bins)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at decision thresholds from 0 to 1 in steps of 0.01.

    Scores strictly above the threshold count as attacks; the run's predicted labels are ignored.
    """
    return sweep_thresholds(load_valid_predictions(spark, data_dir))


def recall_at_false_alarm_budget(
    spark: SparkSession, data_dir: str, budgets_per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Find the threshold that maximises recall for each run and false positive budget.

    Budgets are in false positives per 1,000 benign requests. The threshold is null if even the
    highest score would exceed the budget.
    """
    return find_best_thresholds(
        load_valid_predictions(spark, data_dir), budgets_per_mille
    )


def export_misclassified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's false positives and false negatives, with their request text, as CSV.

    There is one directory per non-empty combination of run and error type. Errors with no
    matching request are kept, with null request fields.
    """
    raw = read_table(spark, data_dir, "http_requests")
    misclassified = materialize(
        get_misclassified(join_requests(load_valid_predictions(spark, data_dir), raw))
    )
    write_misclassified(misclassified, resolve_output_dir(spark, output_dir))
    return misclassified


def errors_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's false positives and false negatives per HTTP method.

    A rate is null if the method has no requests in the relevant class.
    """
    raw = read_table(spark, data_dir, "http_requests")
    return error_rates_by_method(load_valid_predictions(spark, data_dir), raw)


def error_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexical features between each run's incorrect and correct predictions.

    Returns one row per run, confusion matrix cell and feature, with the feature's mean.
    """
    raw = ensure_min_partitions(read_table(spark, data_dir, "http_requests"), "row_id")
    return feature_means_by_outcome(load_valid_predictions(spark, data_dir), raw)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction correctness for each pair of runs on the requests both scored.

    Unlike per-run metrics, this is a paired comparison on the same requests.
    ``mean_score_gap`` measures how much their scores differ.
    """
    return compute_run_agreement(load_valid_predictions(spark, data_dir))
