"""Lexical feature drift between live traffic and the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reqsift.functions.metrics import round_for_comparison
from reqsift.operators.lexical import unpivot_features
from reqsift.operators.ordering import OrderedGroups


def compute_feature_drift(
    live: DataFrame, baseline: DataFrame, period: str
) -> DataFrame:
    """Compute live and baseline means and the Kolmogorov-Smirnov distance per period and feature.

    Both inputs are first aggregated to counts per distinct value. The largest gap between the
    CDFs occurs at or just below a value observed in the period, so the baseline's cumulative
    counts are computed once rather than replicated per period.
    """
    combined = live.unionByName(baseline, allowMissingColumns=True)
    is_live = col(period).isNotNull()
    value_counts = (
        unpivot_features(combined, [period])
        .groupBy(period, "feature", round_for_comparison(col("value")).alias("level"))
        .agg(count("*").alias("rows"), F.sum("value").alias("sum"))
        .groupBy("feature", "level")
        .agg(
            F.sum(when(~is_live, col("rows")).otherwise(0)).alias("base"),
            F.sum(when(~is_live, col("sum")).otherwise(0)).alias("base_sum"),
            collect_list(when(is_live, struct(period, "rows", "sum"))).alias("periods"),
        )
    )
    ordered = OrderedGroups.of(value_counts, ["feature"], ["level"])
    value_counts = ordered.with_running_totals("base", "base_sum").rows
    stats = value_counts.select("*", inline("periods")).drop("periods")
    stats = (
        OrderedGroups.of(stats, [period, "feature"], ["level"])
        .with_running_totals("rows")
        .rows
    )

    def ecdf(count_col: str, excluded_count: Column) -> Column:
        return try_divide(
            col(f"running_{count_col}") - excluded_count, f"total_{count_col}"
        )

    gap_at_value = ecdf("rows", lit(0)) - ecdf("base", lit(0))
    gap_below_value = ecdf("base", col("base")) - ecdf("rows", col("rows"))
    return stats.groupBy(period, "feature").agg(
        F.sum("rows").alias("requests"),
        (F.sum("sum") / F.sum("rows")).alias("live_mean"),
        F.max(try_divide("total_base_sum", "total_base")).alias("labelled_mean"),
        F.max(greatest(gap_at_value, gap_below_value)).alias("distance"),
    )
