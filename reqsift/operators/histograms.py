"""Equal-width histograms whose counts are exactly consistent with the reported bin edges."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.operators.lookups import join_lookup

logger = logging.getLogger(__name__)

_FEATURE_HISTOGRAM_SCHEMA = "feature string, true_label int, bin_no int, bin_start double, bin_end double, requests bigint"


def count_in_bins(
    binned: DataFrame,
    group_cols: Sequence[str],
    num_bins: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the rows matching each condition per group and ``bin_no``, including empty bins."""
    counts = struct(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    bin_maps = (
        binned.groupBy(*group_cols, "bin_no")
        .agg(counts.alias("tally"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bin_no", "tally"))).alias("filled"))
    )
    bin_counts = try_element_at("filled", col("bin_no"))
    return bin_maps.withColumn(
        "bin_no", explode(sequence(lit(0), num_bins - 1))
    ).select(
        *group_cols,
        "bin_no",
        *(zeroifnull(bin_counts[name]).alias(name) for name in conditions),
    )


def _compute_histograms(
    values: DataFrame,
    group_cols: Sequence[str],
    max_bins: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Bin ``value`` over each group's range, taking the bin count from the ``bins`` column."""
    low, high, num_bins, bin_no = map(col, ("low", "high", "bins", "bin_no"))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*group_cols).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )

    def bin_edge(index: Column) -> Column:
        return low + index * ((high - low) / num_bins)

    # Dividing by the bin width can round a value into the wrong bin, so binary search
    # the same edges that are reported in the output.
    binned = join_lookup(values, ranges, group_cols, "row_id").withColumn(
        "bin_no", lit(0)
    )
    for power in reversed(range((max_bins - 1).bit_length())):
        candidate = bin_no + 2**power
        can_advance = (candidate < num_bins) & (bin_edge(candidate) <= col("value"))
        binned = binned.withColumn(
            "bin_no", when(can_advance, candidate).otherwise(bin_no)
        )
    return count_in_bins(
        binned, [*group_cols, "low", "high", "bins"], num_bins, conditions
    ).select(
        *group_cols,
        "bin_no",
        bin_edge(bin_no).alias("bin_start"),
        when(bin_no + 1 < num_bins, bin_edge(bin_no + 1))
        .otherwise(high)
        .alias("bin_end"),
        *conditions,
    )


def class_histograms(
    features: DataFrame, bin_specs: Iterable[tuple[str, int]]
) -> DataFrame:
    """Compute per-class histograms for each (feature, bin count) pair, skipping missing columns."""
    feature_bins = {}
    for name, num_bins in bin_specs:
        if name in features.columns:
            feature_bins[name] = num_bins
        else:
            logger.warning("No histogram for %s: there is no such feature", name)
    if not feature_bins:
        return features.sparkSession.createDataFrame([], _FEATURE_HISTOGRAM_SCHEMA)
    entries = (
        struct(lit(name), lit(num_bins), col(name).cast("double").alias("value"))
        for name, num_bins in feature_bins.items()
    )
    values = features.select(
        "row_id",
        "true_label",
        inline(array(*entries)).alias("feature", "bins", "value"),
    )
    group_cols = ["feature", "true_label"]
    return _compute_histograms(
        values, group_cols, max(feature_bins.values()), {"requests": lit(True)}
    )


def score_histograms(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Compute score histograms per run, using the same bins for both classes."""
    values = predictions.withColumns({"value": col("y_score"), "bins": lit(num_bins)})
    class_conditions = {
        str(label): col("y_true") == label for label in (BENIGN, ATTACK)
    }
    bin_cols = ["bin_no", "bin_start", "bin_end"]
    return (
        _compute_histograms(values, ["run_id"], num_bins, class_conditions)
        .unpivot(
            ["run_id", *bin_cols], list(class_conditions), "true_label", "requests"
        )
        .select("run_id", col("true_label").cast("int"), *bin_cols, "requests")
    )
