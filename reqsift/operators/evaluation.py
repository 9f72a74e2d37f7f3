"""Evaluation of predictions with columns ``run_id``, ``y_true``, ``y_pred`` and ``y_score``."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from reqsift.functions.labels import is_binary
from reqsift.functions.metrics import (
    OUTCOMES,
    class_metrics,
    count_metrics,
    total_request_count,
    outcome_counts,
    two_class_metrics,
)
from reqsift.operators.ordering import OrderedGroups
from reqsift.operators.roc import average_precision, aggregate_by_score, roc_auc

HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# Metrics that require scores. All others are derived from the confusion counts.
SCORE_METRICS = frozenset({"roc_auc", "average_precision", "neg_log_loss"})


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with binary true and predicted labels and a score in [0, 1]."""
    has_binary_labels = is_binary(col("y_true")) & is_binary(col("y_pred"))
    return predictions.filter(has_binary_labels & col("y_score").between(0, 1))


def as_predictions(scored: DataFrame) -> DataFrame:
    """Rename the label and score columns of scored requests to match the prediction schema."""
    renames = {
        "true_label": "y_true",
        "predicted_label": "y_pred",
        "predicted_score": "y_score",
    }
    return scored.withColumnsRenamed(renames)


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Supports streaming DataFrames."""
    return predictions.groupBy(*by).agg(*outcome_counts())


def evaluate(
    predictions: DataFrame,
    by: Sequence[str] = ("run_id",),
    metrics: Sequence[str] = HEADLINE_METRICS,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the exact request count, confusion counts and selected metrics per group.

    ``weight_col``, if given, holds the number of requests each prediction represents.
    """
    if SCORE_METRICS.isdisjoint(metrics):
        return with_metrics(
            predictions.groupBy(*by).agg(*outcome_counts(weight_col)), by, metrics
        )
    return evaluate_scores(count_by_score(predictions, by, weight_col), metrics)


def count_by_score(
    predictions: DataFrame,
    by: Sequence[str] = ("run_id",),
    weight_col: str | None = None,
) -> OrderedGroups:
    """Count classes and outcomes per distinct score, ordered by score.

    The result can be reused for both metrics and ROC curves.
    """
    return aggregate_by_score(
        predictions, by, *outcome_counts(weight_col), copies=weight_col
    )


def evaluate_scores(
    scores: OrderedGroups, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute the same result as ``evaluate`` from the output of ``count_by_score``."""
    by = scores.groups
    totals = (
        scores.with_running_totals("benign", "attacks")
        .rows.groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in OUTCOMES),
            roc_auc().alias("roc_auc"),
            average_precision().alias("average_precision"),
            _mean_log_likelihood().alias("neg_log_loss"),
        )
    )
    return with_metrics(totals, by, metrics)


def with_metrics(
    totals: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Build the ``evaluate`` output from confusion counts and any selected ``SCORE_METRICS``."""
    derived_cols = {
        "requests": total_request_count(),
        "balanced_accuracy": _balanced_accuracy(),
    }
    evaluation = totals.withColumns(
        derived_cols | count_metrics() | two_class_metrics()
    )
    return evaluation.select(*by, "requests", *OUTCOMES, *metrics)


def _mean_log_likelihood() -> Column:
    """Aggregate per-score counts into the mean log-probability of the true class."""
    score = col("y_score")
    epsilon = lit(sys.float_info.epsilon)
    attack_log_prob = col("attacks") * log(greatest(score, epsilon))
    benign_log_prob = col("benign") * log(greatest(1 - score, epsilon))
    return F.sum(attack_log_prob + benign_log_prob) / F.sum(
        col("attacks") + col("benign")
    )


def _balanced_accuracy() -> Column:
    """Compute the mean recall over the classes present in the true labels."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    benign_recall = try_divide(tn, tn + fp)
    attack_recall = try_divide(tp, tp + fn)
    return coalesce((benign_recall + attack_recall) / 2, benign_recall, attack_recall)


def compute_calibration(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Compute the mean score and attack rate per run and non-empty score bin over [0, 1]."""
    bin_no = least(floor(col("y_score") * num_bins), lit(num_bins - 1)).cast("int")
    return predictions.groupBy("run_id", bin_no.alias("band_no")).agg(
        count("*").alias("requests"),
        avg("y_score").alias("mean_score"),
        avg("y_true").alias("attack_share"),
    )


def unpivot_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot to four rows per run, each with a cell's count and its share of the true class."""

    def build_cell(name: str) -> Column:
        true_label, predicted_label = OUTCOMES[name]
        class_total = sum(
            col(other) for other in OUTCOMES if OUTCOMES[other][0] == true_label
        )
        return struct(
            lit(true_label).alias("true_label"),
            lit(predicted_label).alias("predicted_label"),
            col(name).alias("requests"),
            try_divide(name, class_total).alias("share"),
        )

    return counts.select("run_id", inline(array(*map(build_cell, OUTCOMES))))


def _classification_report_rows() -> Column:
    """Build report rows from confusion counts: each observed class, accuracy and both averages."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    total = total_request_count()
    benign = class_metrics(tn, fn, fp)
    attack = class_metrics(tp, fp, fn)
    has_benign, has_attack = tp < total, tn < total
    num_classes = has_benign.cast("int") + has_attack.cast("int")

    def build_row(name: str, metrics: Mapping[str, Column], support: Column) -> Column:
        metric_cols = (value.alias(metric) for metric, value in metrics.items())
        return struct(lit(name).alias("line"), *metric_cols, support.alias("support"))

    macro = {m: (benign[m] + attack[m]) / num_classes for m in attack}
    weighted = {
        m: (benign[m] * (tn + fp) + attack[m] * (tp + fn)) / total for m in attack
    }
    return array_compact(
        array(
            when(has_benign, build_row("0", benign, tn + fp)),
            when(has_attack, build_row("1", attack, tp + fn)),
            build_row("accuracy", dict.fromkeys(attack, (tp + tn) / total), total),
            build_row("macro avg", macro, total),
            build_row("weighted avg", weighted, total),
        )
    )


def build_classification_report(counts: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per run and class, plus accuracy and averages."""
    return counts.select("run_id", inline(_classification_report_rows()))


def build_evaluation_records(evaluation: DataFrame) -> DataFrame:
    """Build one nested record per run with its metrics, confusion matrix and per-class report."""
    entries = transform(
        _classification_report_rows(), lambda x: struct(x["line"], x.dropFields("line"))
    )
    return evaluation.select(
        "run_id",
        struct(*HEADLINE_METRICS).alias("metrics"),
        array(array("tn", "fp"), array("fn", "tp")).alias("confusion_matrix"),
        map_from_entries(entries).alias("classification_report"),
    )


def rank_metrics(evaluation: DataFrame) -> DataFrame:
    """Rank each run's headline metrics in ascending order, nulls last."""

    def build_sort_key(metric: str) -> Column:
        return struct(
            isnull(metric).alias("undefined"),
            F.round(metric, 12).alias("compared"),
            lit(metric.upper()).alias("metric"),
            col(metric).alias("score"),
        )

    ranked = sort_array(array(*map(build_sort_key, HEADLINE_METRICS)))
    return evaluation.select(
        "run_id", posexplode(ranked).alias("position", "entry")
    ).select(
        "run_id", "entry.metric", "entry.score", (col("position") + 1).alias("place")
    )
