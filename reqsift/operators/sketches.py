"""Single-pass approximations using mergeable sketches, for data too large to sort or deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.operators.lexical import unpivot_features
from reqsift.operators.roc import roc_auc

# A KLL sketch of this size has a normalised rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8000

# Number of evenly spaced quantiles used to approximate each class's score distribution.
_SCORE_QUANTILES = 2000

# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
_DISTINCT_PRECISION = 14

_MERGE_TASKS = 1024


def _build_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_agg: Column,
    merge_agg: Column,
    size: Column | None = None,
) -> DataFrame:
    """Return the exact ``size`` and a merged ``sketch`` for each group.

    Each input partition produces one sketch per group. A two-stage aggregation keeps any
    single task from having to merge a very large number of them.
    """
    merge_bucket = (spark_partition_id() % _MERGE_TASKS).alias("_merger")
    return (
        df.select("*", merge_bucket)
        .groupBy(*group_cols, "_merger")
        .agg(
            (count("*") if size is None else size).alias("size"),
            sketch_agg.alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(zeroifnull(F.sum("size")).alias("size"), merge_agg.alias("sketch"))
    )


def _approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return each group's exact ``size`` and approximate ``quantiles`` (always observed values)."""
    sketch_agg = kll_sketch_agg_double(value_col, _QUANTILE_SKETCH_SIZE)
    merge_agg = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    ranks = split(lit(",".join(map(repr, probabilities))), ",").cast("array<double>")
    quantiles = kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles")
    return _build_sketches(df, group_cols, sketch_agg, merge_agg).select(
        *group_cols, "size", quantiles
    )


def _quantile_thresholds(predictions: DataFrame) -> DataFrame:
    """Approximate ``roc.compute_threshold_counts`` using a fixed number of quantiles per class.

    Quantiles are observed scores, so ties between classes are preserved and resolution is
    highest where the scores are densest.
    """
    probabilities = [(i + 0.5) / _SCORE_QUANTILES for i in range(_SCORE_QUANTILES)]
    class_quantiles = _approx_quantiles(
        predictions, ["run_id", "y_true"], "y_score", probabilities
    )
    points = class_quantiles.repartition("run_id").withColumn(
        "y_score", explode("quantiles")
    )
    class_filters = {
        "benign": col("y_true") == BENIGN,
        "attacks": col("y_true") == ATTACK,
    }
    score_counts = points.groupBy("run_id", "y_score").agg(
        *(count_if(condition).alias(name) for name, condition in class_filters.items()),
        *(
            F.max(when(class_filters[name], col("size"))).alias(f"real_{name}")
            for name in class_filters
        ),
    )
    score_window = Window.partitionBy("run_id").orderBy(desc("y_score"))
    return score_counts.withColumns(
        {f"running_{name}": F.sum(name).over(score_window) for name in class_filters}
    )


def estimate_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return each run's exact class counts and its ROC AUC, accurate to within 0.002."""
    by_run = _quantile_thresholds(predictions).groupBy("run_id")
    class_sizes = (
        zeroifnull(F.max(f"real_{name}")).alias(name) for name in ("attacks", "benign")
    )
    return by_run.agg(*class_sizes, roc_auc().alias("roc_auc"))


def estimate_roc_curve(predictions: DataFrame) -> DataFrame:
    """Estimate the TPR at each FPR from 0% to 100% for every run that has both classes."""
    fpr_pct = ceil(100 * col("running_benign") / _SCORE_QUANTILES).alias("cost")
    curves = (
        _quantile_thresholds(predictions)
        .groupBy("run_id", fpr_pct)
        .agg(F.max("running_attacks").alias("caught"))
        .groupBy("run_id")
        .agg(
            collect_list(struct("cost", "caught")).alias("points"),
            ((F.max("cost") > 0) & (F.max("caught") > 0)).alias("has_both_classes"),
        )
        .filter("has_both_classes")
        .withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    )
    points_within_fpr = F.filter(
        "points", lambda point: point["cost"] <= col("fpr_pct")
    )
    true_positives = zeroifnull(array_max(points_within_fpr["caught"]))
    return curves.select(
        "run_id", "fpr_pct", (true_positives / _SCORE_QUANTILES).alias("tpr")
    )


def estimate_quantiles(features: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles per lexical feature and class. Each estimate is an observed value."""
    group_cols = ["feature", "true_label"]
    values = unpivot_features(features, ["true_label"])
    estimates = _approx_quantiles(
        values, group_cols, "value", [percent / 100 for percent in percents]
    )
    percentile_cols = inline(arrays_zip(lit(list(percents)), "quantiles")).alias(
        "pct", "estimate"
    )
    return estimates.select("*", percentile_cols).select(
        *group_cols, "pct", col("size").alias("requests"), "estimate"
    )


def estimate_distinct(
    raw: DataFrame, group_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Count rows and estimate distinct keys per group (scope ``group_col``) and overall (``all``)."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    key_hash = xxhash64(*key_cols, *map(isnull, key_cols))
    merge_agg = hll_union_agg("sketch")
    group_sketches = _build_sketches(
        raw, [group_col], hll_sketch_agg(key_hash, _DISTINCT_PRECISION), merge_agg
    )
    overall_sketch = _build_sketches(
        group_sketches, [], merge_agg, merge_agg, size=F.sum("size")
    )
    sketches = group_sketches.withColumn("scope", lit(group_col)).unionByName(
        overall_sketch.withColumn("scope", lit("all")), allowMissingColumns=True
    )
    estimate = least(hll_sketch_estimate("sketch"), "size").alias("distinct_requests")
    return sketches.select("scope", group_col, col("size").alias("raw_rows"), estimate)
