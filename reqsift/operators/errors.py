"""Error analysis: misclassified requests, error rates and agreement between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reqsift.functions.metrics import OUTCOMES, has_outcome, outcome
from reqsift.functions.text import clean_method
from reqsift.operators.cleaning import REQUEST_FIELDS, normalize_requests
from reqsift.operators.evaluation import confusion_counts
from reqsift.operators.lexical import extract_lexical
from reqsift.operators.profiling import summarize_features


def get_misclassified(
    predictions: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Return false positives and false negatives from predictions that include request fields.

    ``lineage_cols`` lists additional columns that identify the source of each request.
    """
    error_type = when(has_outcome("fp"), "false_positive").otherwise("false_negative")
    return predictions.filter(has_outcome("fp") | has_outcome("fn")).select(
        "run_id",
        *dict.fromkeys(["row_id", *lineage_cols]),
        error_type.alias("kind"),
        *REQUEST_FIELDS,
        col("y_true").alias("true_label"),
        col("y_pred").alias("predicted_label"),
        col("y_score").alias("predicted_score"),
    )


def join_requests(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Left join normalised request fields onto predictions; they are null for unmatched rows."""
    requests = raw.select(
        "row_id", "method", "url", "content", lit(True).alias("found")
    )
    joined = normalize_requests(predictions.join(requests, "row_id", "left"))
    fields = (when(col("found"), col(name)).alias(name) for name in REQUEST_FIELDS)
    return joined.select(*predictions.columns, *fields)


def error_rates_by_method(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute confusion counts and error rates per run and HTTP method.

    Predictions without a matching request are treated as having no method.
    """
    with_method = predictions.join(raw.select("row_id", "method"), "row_id", "left")
    cleaned = with_method.withColumn("method", clean_method(col("method")))
    tn, fp, fn, tp = map(col, OUTCOMES)
    return confusion_counts(cleaned, ["run_id", "method"]).withColumns(
        {
            "false_alarm_rate": try_divide(fp, fp + tn),
            "miss_rate": try_divide(fn, fn + tp),
        }
    )


def _group_predictions_by_request(predictions: DataFrame, *fields: Column) -> DataFrame:
    """Collect predictions into a ``verdicts`` array per ``row_id``; assumes at most one per run."""
    run_predictions = collect_list(struct("run_id", *fields)).alias("verdicts")
    return predictions.groupBy("row_id").agg(run_predictions)


def feature_means_by_outcome(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the mean of each lexical feature per run and confusion matrix cell."""
    texts = raw.select("row_id", "url", col("content").alias("body"))
    request_outcomes = _group_predictions_by_request(
        predictions, outcome().alias("outcome")
    )
    # Compute features once per request, regardless of how many runs scored it.
    features = extract_lexical(texts.join(request_outcomes, "row_id"), ["verdicts"])
    group_cols = ["run_id", "outcome"]
    summary = summarize_features(features.select("*", inline("verdicts")), group_cols)
    return summary.select(*group_cols, "feature", "requests", "mean_value")


def compute_run_agreement(predictions: DataFrame) -> DataFrame:
    """Compare prediction correctness for each pair of runs on the requests both scored.

    Predictions are grouped into one row per request, with at most one entry per run. Pairs are
    generated and partially aggregated within each partition, so they are never shuffled.
    """
    is_correct = (col("y_pred") == col("y_true")).alias("right")
    a_correct = col("a_right")
    b_correct = col("b_right")
    return (
        _group_predictions_by_request(predictions, is_correct, col("y_score"))
        .select("verdicts", inline("verdicts").alias("run_a", "a_right", "a_score"))
        .select("*", inline("verdicts").alias("run_b", "b_right", "b_score"))
        .filter(col("run_a") < col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(
            count("*").alias("shared"),
            count_if(a_correct & b_correct).alias("both_right"),
            count_if(a_correct & ~b_correct).alias("only_a_right"),
            count_if(~a_correct & b_correct).alias("only_b_right"),
            count_if(~a_correct & ~b_correct).alias("both_wrong"),
            avg(F.abs(col("a_score") - col("b_score"))).alias("mean_score_gap"),
        )
    )
