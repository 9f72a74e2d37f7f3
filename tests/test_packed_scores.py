"""Metrics computed from packed scores match those computed from sorted rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from reqsift.operators import packed_scores
from reqsift.operators.evaluation import evaluate
from reqsift.settings import SEARCH_METRICS


def test_metrics_match_across_slices_with_ties_and_missing_classes(
    spark, configured, monkeypatch
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    monkeypatch.setattr(packed_scores, "_SCORES_IN_HAND", 100)
    monkeypatch.setattr(packed_scores, "_SCORES_PER_MARK", 4)
    run_id = col("id") % 4
    random_score = pmod(F.hash("id"), lit(301)) / 300
    score = when(run_id == 0, 0.5).otherwise(random_score)
    predictions_df = spark.range(3000, numPartitions=3).select(
        run_id.alias("run_id"),
        ((run_id != 1) & (random_score > col("id") % 7 / 7))
        .cast("int")
        .alias("y_true"),
        (score > 0.5).cast("int").alias("y_pred"),
        score.alias("y_score"),
        (col("id") % 3 + 1).alias("copies"),
    )
    actual_df = packed_scores.evaluate_large_runs(predictions_df, SEARCH_METRICS)
    expected_df = evaluate(predictions_df, ["run_id"], SEARCH_METRICS, "copies")
    assert actual_df.dtypes == expected_df.dtypes
    for actual, expected in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert list(actual) == [
            value and pytest.approx(value, rel=1e-12) for value in expected
        ]
