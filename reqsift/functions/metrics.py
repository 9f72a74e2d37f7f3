"""Confusion matrix counts and derived metrics. Attack is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from reqsift.functions.labels import ATTACK, BENIGN

# Maps each confusion matrix cell to its (true label, predicted label) pair.
OUTCOMES = {
    "tn": (BENIGN, BENIGN),
    "fp": (BENIGN, ATTACK),
    "fn": (ATTACK, BENIGN),
    "tp": (ATTACK, ATTACK),
}


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places so floating-point error cannot break a tie.

    Spark's ``round`` converts each double to a decimal, which is too slow to run per request.
    """
    return rint(value * 1e9) / 1e9


def has_outcome(name: str) -> Column:
    """Check whether ``y_true`` and ``y_pred`` match the named confusion matrix cell."""
    true_label, predicted_label = OUTCOMES[name]
    return (col("y_true") == true_label) & (col("y_pred") == predicted_label)


def outcome() -> Column:
    """Return the name of the confusion matrix cell for ``y_true`` and ``y_pred``."""
    return coalesce(*(when(has_outcome(name), name) for name in OUTCOMES))


def count_where(condition: Column, weight_col: str | None = None) -> Column:
    """Count rows matching a condition, optionally weighted by ``weight_col``."""
    return (
        F.sum(when(condition, col(weight_col)).otherwise(0))
        if weight_col
        else count_if(condition)
    )


def outcome_counts(weight_col: str | None = None) -> list[Column]:
    """Build aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [count_where(has_outcome(name), weight_col).alias(name) for name in OUTCOMES]


def total_request_count() -> Column:
    """Sum the confusion matrix counts to get the total number of requests."""
    return col("tn") + col("fp") + col("fn") + col("tp")


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class."""
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def count_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion matrix counts."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    return {
        "accuracy": ratio(tp + tn, total_request_count()),
        **class_metrics(tp, fp, fn),
    }


def two_class_metrics() -> dict[str, Column]:
    """Compute macro F1, weighted F1 and Matthews correlation from the confusion matrix counts."""
    tn, fp, fn, tp = (col(name).cast("double") for name in OUTCOMES)
    f1_benign = class_metrics(tn, fn, fp)["f1"]
    f1_attack = class_metrics(tp, fp, fn)["f1"]
    num_classes = (tn + fp + fn > 0).cast("int") + (tp + fp + fn > 0).cast("int")
    mcc_denominator = sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return {
        "f1_macro": ratio(f1_benign + f1_attack, num_classes),
        "f1_weighted": ratio(
            (tn + fp) * f1_benign + (tp + fn) * f1_attack, total_request_count()
        ),
        "matthews_corrcoef": ratio(tp * tn - fp * fn, mcc_denominator),
    }


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def prediction_columns(margin: Column) -> list[Column]:
    """Derive the ``predicted_score`` and ``predicted_label`` columns from log-odds."""
    label = (margin > 0).cast("int")
    return [sigmoid(margin).alias("predicted_score"), label.alias("predicted_label")]
