"""Summaries of cross-validation logs.

A log has one ``score`` per ``search_id``, ``c_value``, ``fold``, ``subset`` and ``metric``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from reqsift.operators.sampling import TEST, TRAIN

# Compare means to this many decimals so that floating-point summation order cannot break ties.
COMPARED_DECIMALS = 9

_CANDIDATE_KEY = ("search_id", "c_value")
SUMMARY_COLUMNS = (
    *_CANDIDATE_KEY,
    "subset",
    "metric",
    "folds",
    "mean_score",
    "std_score",
    "rank_score",
)


def _aggregate_folds(cv_log: DataFrame, n_split_cols: int = 0) -> DataFrame:
    """Compute mean and stddev per candidate, subset and metric; both are null if any fit failed."""
    score = when(F.abs("score") < math.inf, col("score"))
    all_succeeded = count(score) == count("*")
    stddev = when(F.min(score) == F.max(score), 0.0).otherwise(stddev_pop(score))
    return cv_log.groupBy(*_CANDIDATE_KEY, "subset", "metric").agg(
        count("*").cast("int").alias("folds"),
        when(all_succeeded, avg(score)).alias("mean_score"),
        when(all_succeeded, stddev).alias("std_score"),
        *(
            F.max(when(col("fold") == k, score)).alias(f"split{k}")
            for k in range(n_split_cols)
        ),
    )


def _rounded_mean_score() -> Column:
    return coalesce(F.round("mean_score", COMPARED_DECIMALS), lit(-math.inf))


def summarize_search(cv_log: DataFrame, n_split_cols: int = 0) -> DataFrame:
    """Compute mean, stddev and test rank per candidate, subset and metric.

    Ties share the minimum rank. The scores of the first ``n_split_cols`` folds are appended
    as ``split0``, ``split1`` and so on.
    """
    # Each window partition has one row per c_value, so it always fits in a single task.
    window = Window.partitionBy("search_id", "subset", "metric").orderBy(
        _rounded_mean_score().desc()
    )
    rank = when(col("subset") == TEST, F.rank().over(window))
    split_cols = (f"split{fold}" for fold in range(n_split_cols))
    ranked = _aggregate_folds(cv_log, n_split_cols).withColumn("rank_score", rank)
    return ranked.select(*SUMMARY_COLUMNS, *split_cols)


def pivot_search_results(summary: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per candidate, with fold scores and statistics per subset and metric."""
    source_cols = {
        name: name for name in summary.columns if name not in SUMMARY_COLUMNS
    }
    source_cols |= {"mean": "mean_score", "std": "std_score", "rank": "rank_score"}
    pivot_cols = []
    for metric, subset in product(metrics, (TEST, TRAIN)):
        matches = (col("subset") == subset) & (col("metric") == metric)
        pivot_cols += [
            F.max(when(matches, col(source_col))).alias(
                f"{statistic}_{subset}_{metric}"
            )
            for statistic, source_col in source_cols.items()
            if (statistic, subset) != ("rank", TRAIN)
        ]
    return summary.groupBy(*_CANDIDATE_KEY).agg(*pivot_cols)


def select_best_params(cv_log: DataFrame, metric: str) -> DataFrame:
    """Select the ``c_value`` with the best mean test score per search; the smallest wins ties."""
    means = _aggregate_folds(
        cv_log.filter((col("subset") == TEST) & (col("metric") == metric))
    )
    best = F.min(struct(-_rounded_mean_score(), "c_value", "mean_score"))
    return means.groupBy("search_id").agg(
        best["c_value"].alias("best_c"),
        best["mean_score"].alias(f"mean_{metric}"),
        count("*").cast("int").alias("candidates"),
    )
