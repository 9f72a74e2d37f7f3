"""Aggregation over training sets: all requests, or all but one cross-validation fold.

A training set is identified by its held-out fold. Counts for every training set are derived
from per-fold counts, so any number of folds needs only one pass over the requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

# Sentinel for the training set with no held-out fold.
ALL_ROWS = -1


def with_default_fold(requests: DataFrame) -> DataFrame:
    """Assign all requests to fold 0 if there is no ``fold`` column."""
    return (
        requests if "fold" in requests.columns else requests.withColumn("fold", lit(0))
    )


def explode_training_sets(df: DataFrame, held_out_folds: Sequence[int]) -> DataFrame:
    """Replicate each row for every training set (``held_out``) that includes its ``fold``."""
    exploded = df.withColumn("held_out", explode(lit(list(held_out_folds))))
    return exploded.filter(col("held_out") != col("fold"))


def sum_per_training_set(
    df: DataFrame, key: str, value_cols: Sequence[str], held_out_folds: Sequence[int]
) -> DataFrame:
    """Sum positive values per ``held_out`` and key, in a single shuffle with one row per key."""

    def sum_excluding_fold(fold: int) -> Column:
        is_training = col("fold") != fold
        totals = (
            F.sum(when(is_training, col(name))).alias(name) for name in value_cols
        )
        return struct(lit(fold).alias("held_out"), key, *totals)

    aggregated = df.groupBy(key).agg(
        array(*map(sum_excluding_fold, held_out_folds)).alias("training_sets")
    )
    return aggregated.select(inline("training_sets")).filter(isnotnull(value_cols[0]))


def class_sizes(requests: DataFrame, held_out_folds: Sequence[int]) -> DataFrame:
    """Return the ``training_rows`` count and balanced ``weight`` per training set and class."""
    unit_counts = with_default_fold(requests).withColumn("training_rows", lit(1))
    sizes = sum_per_training_set(
        unit_counts, "true_label", ["training_rows"], held_out_folds
    )
    mean_size = avg("training_rows").over(Window.partitionBy("held_out"))
    return sizes.withColumn("weight", mean_size / col("training_rows"))
