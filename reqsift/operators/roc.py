"""Exact ROC curves and other rank-based metrics.

Predictions are first aggregated per distinct score, so tied scores cause no skew. Running
totals are then computed over range-partitioned slices, which distributes a run across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnull,
    lit,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.functions.metrics import OUTCOMES, class_metrics, count_where, ratio
from reqsift.operators.histograms import count_in_bins
from reqsift.operators.ordering import OrderedGroups


def _class_conditions() -> dict[str, Column]:
    return {"benign": col("y_true") == BENIGN, "attacks": col("y_true") == ATTACK}


def aggregate_by_score(
    predictions: DataFrame,
    group_cols: Sequence[str],
    *aggs: Column,
    copies: str | None = None,
) -> OrderedGroups:
    """Compute class counts and any extra ``aggs`` per group and score, highest score first."""
    counts = (
        count_where(cond, copies).alias(name)
        for name, cond in _class_conditions().items()
    )
    score_counts = predictions.groupBy(*group_cols, "y_score").agg(*counts, *aggs)
    return OrderedGroups.of(score_counts, group_cols, [desc("y_score")])


def compute_threshold_counts(
    predictions: DataFrame,
    group_cols: Sequence[str],
    *aggs: Column,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``y_score``, with counts and any extra ``aggs``.

    ``benign`` and ``attacks`` count the rows at that score, ``running_benign`` and
    ``running_attacks`` those at or above it, and ``total_benign`` and ``total_attacks``
    all rows in the group.
    """
    score_counts = aggregate_by_score(predictions, group_cols, *aggs, copies=copies)
    return score_counts.with_running_totals(*_class_conditions()).rows


def roc_auc() -> Column:
    """Aggregate the output of ``compute_threshold_counts`` into ROC AUC.

    This is the fraction of correctly ranked (attack, benign) pairs, counting ties as one half.
    The result is null if either class is absent.
    """
    attacks_above = col("running_attacks") - col("attacks") / 2
    total_pairs = F.sum("benign").cast("double") * F.sum("attacks")
    return try_divide(F.sum(col("benign") * attacks_above), total_pairs)


def average_precision() -> Column:
    """Aggregate ``compute_threshold_counts`` output into the mean precision at attack scores."""
    precision = col("running_attacks") / (
        col("running_attacks") + col("running_benign")
    )
    return ratio(F.sum(col("attacks") * precision), F.sum("attacks"))


def roc_curves(predictions: DataFrame) -> DataFrame:
    """Compute each run's ROC curve from the origin, dropping points between identical steps."""
    return roc_curves_from_counts(aggregate_by_score(predictions, ["run_id"]))


def roc_curves_from_counts(score_counts: OrderedGroups) -> DataFrame:
    """Compute ``roc_curves`` from the output of ``aggregate_by_score``."""
    step = col("step")
    is_corner = isnull("previous_step") | ~step.eqNullSafe(col("next_step"))
    corners = (
        score_counts.with_column("step", struct("benign", "attacks"))
        .with_neighbours("step")
        .with_column("corner", is_corner.cast("int"))
        .with_running_totals("benign", "attacks", "corner")
        .rows.filter(col("corner") == 1)
    )
    fields = {
        "point_no": col("running_corner"),
        "threshold": col("y_score"),
        "fp": col("running_benign"),
        "tp": col("running_attacks"),
    }
    point = struct(*(value.alias(name) for name, value in fields.items()))
    origin = struct(
        *(lit(None if name == "threshold" else 0).alias(name) for name in fields)
    )
    points = when(fields["point_no"] == 1, array(origin, point)).otherwise(array(point))
    return corners.select(
        "run_id", "total_benign", "total_attacks", inline(points)
    ).select(
        "run_id",
        *fields,
        try_divide("fp", "total_benign").alias("fpr"),
        try_divide("tp", "total_attacks").alias("tpr"),
    )


def precision_recall_curves(predictions: DataFrame) -> DataFrame:
    """Compute each run's precision and recall at every threshold where recall increases."""
    fp = col("running_benign")
    tp = col("running_attacks")
    recall_steps = compute_threshold_counts(predictions, ["run_id"]).filter(
        col("attacks") > 0
    )
    return recall_steps.select(
        "run_id",
        col("y_score").alias("threshold"),
        fp.alias("fp"),
        tp.alias("tp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / col("total_attacks")).alias("recall"),
    )


def find_best_thresholds(
    predictions: DataFrame, budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find each run's lowest threshold within each false positive rate budget."""

    def find_cutoff(budget: int) -> Column:
        within_budget = 1000 * col("running_benign") <= budget * col("total_benign")
        tp = zeroifnull(F.max(when(within_budget, col("running_attacks"))))
        return struct(
            lit(budget).alias("budget_per_mille"),
            F.min(when(within_budget, col("y_score"))).alias("threshold"),
            zeroifnull(F.max(when(within_budget, col("running_benign")))).alias("fp"),
            tp.alias("tp"),
            ratio(tp, F.sum("attacks")).alias("recall"),
        )

    cutoffs = array(*map(find_cutoff, budgets_per_mille)).alias("cutoffs")
    per_run = (
        compute_threshold_counts(predictions, ["run_id"]).groupBy("run_id").agg(cutoffs)
    )
    return per_run.select("run_id", inline("cutoffs"))


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute each run's confusion counts and metrics, flagging scores above 0, 0.01, ..., 1."""
    score = col("y_score")
    score_pct = rint(score * 100).cast("int")
    # Bin each row by the lowest threshold at which it is predicted benign.
    binned = predictions.withColumn(
        "bin_no", score_pct + (score > score_pct / 100).cast("int")
    )
    bins = count_in_bins(binned, ["run_id"], lit(101), _class_conditions())
    window = Window.partitionBy("run_id")
    cumulative = {
        name: F.sum(name).over(window.orderBy("bin_no")) for name in _class_conditions()
    }
    counts = bins.select(
        "run_id",
        col("bin_no").alias("threshold_pct"),
        cumulative["benign"].alias("tn"),
        (F.sum("benign").over(window) - cumulative["benign"]).alias("fp"),
        cumulative["attacks"].alias("fn"),
        (F.sum("attacks").over(window) - cumulative["attacks"]).alias("tp"),
    )
    _, fp, fn, tp = map(col, OUTCOMES)
    return counts.withColumns(class_metrics(tp, fp, fn))
