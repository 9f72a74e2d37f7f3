"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit, when

from reqsift.functions.lexical import LEXICAL_FEATURES
from reqsift.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    estimate_roc_auc,
    estimate_roc_curve,
)
from reqsift.plans import evaluation, profiling
from reqsift.sql import build_statement
from tests.comparison import collect_rows, run_sql

SIZE = 100_000


@pytest.fixture(scope="module")
def runs() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return labels and scores per run: distinct, tied, near 0, near 1 and constant scores."""
    rng = np.random.default_rng(1)
    labels = (rng.random(SIZE) < 0.3).astype(np.int32)
    scores = 1 / (1 + np.exp(-rng.normal(labels - 0.5)))
    distributions = (
        scores,
        scores.round(1),
        scores**40,
        1 - (1 - scores) * 1e-9,
        np.full(SIZE, 0.5),
    )
    return {
        run_id: (labels, run_scores) for run_id, run_scores in enumerate(distributions)
    }


@pytest.fixture(scope="module")
def predictions(spark, runs):
    tables = (
        pa.table({"run_id": np.full(SIZE, run_id), "y_true": labels, "y_score": scores})
        for run_id, (labels, scores) in runs.items()
    )
    return spark.createDataFrame(pa.concat_tables(tables)).repartition(5).checkpoint()


def max_recall_at_fpr(labels: np.ndarray, scores: np.ndarray, max_fpr: float) -> float:
    """Return the highest recall achievable with a false positive rate of at most `max_fpr`."""
    benign = np.sort(scores[labels == 0])[::-1]
    if max_fpr < 0 or max_fpr >= 1:
        return float(max_fpr >= 1)
    return np.mean(scores[labels == 1] > benign[int(max_fpr * len(benign))])


def assert_curve_is_close(
    points: list[dict], labels: np.ndarray, scores: np.ndarray
) -> None:
    tprs = [
        point["tpr"] for point in sorted(points, key=lambda point: point["fpr_pct"])
    ]
    assert len(tprs) == 101 and tprs == sorted(tprs) and tprs[-1] == 1
    for fpr_pct, tpr in enumerate(tprs):
        low, high = (
            max_recall_at_fpr(labels, scores, fpr_pct / 100 + offset)
            for offset in (-0.005, 0.005)
        )
        assert low - 0.005 <= tpr <= high + 0.005


def assert_quantile_is_close(row: dict, values: np.ndarray) -> None:
    quantile = row["pct"] / 100
    diffs = values - row["estimate"]
    assert row["requests"] == len(values) and np.abs(diffs).min() <= 1e-9
    assert np.sum(diffs < -1e-9) <= (quantile + 0.002) * len(values) + 1
    assert np.sum(diffs <= 1e-9) >= (quantile - 0.002) * len(values) - 1


def test_roc_auc_of_large_runs(predictions, runs):
    estimates = {
        row["run_id"]: row for row in collect_rows(estimate_roc_auc(predictions))
    }
    for run_id, (labels, scores) in runs.items():
        benign, attacks = np.sort(scores[labels == 0]), scores[labels == 1]
        midranks = (
            sum(np.searchsorted(benign, attacks, side) for side in ("left", "right"))
            / 2
        )
        actual = estimates[run_id]
        assert (actual["benign"], actual["attacks"]) == (len(benign), len(attacks))
        assert actual["roc_auc"] == pytest.approx(
            midranks.mean() / len(benign), abs=0.002
        )
    assert estimates[4]["roc_auc"] == 0.5


def test_roc_curve_of_large_runs(predictions, runs):
    points = collect_rows(estimate_roc_curve(predictions))
    for run_id, run in runs.items():
        assert_curve_is_close(
            [point for point in points if point["run_id"] == run_id], *run
        )


def test_quantiles_of_large_classes(predictions, runs):
    columns = (col("y_score").alias(name) for name in LEXICAL_FEATURES)
    features = predictions.where("run_id = 0").select(
        col("y_true").alias("true_label"), *columns
    )
    labels, scores = runs[0]
    for row in collect_rows(estimate_quantiles(features, (25, 50, 99))):
        assert_quantile_is_close(row, scores[labels == row["true_label"]])


def test_distinct_counts_distinguish_null_positions(spark):
    text = (col("id") % 20_000).cast("string")
    column_index = floor(col("id") / 20_000) % 2
    raw_df = spark.range(SIZE).withColumns(
        {
            "host": lit("h"),
            "a": when(column_index == 0, text),
            "b": when(column_index == 1, text),
        }
    )
    for row in collect_rows(estimate_distinct(raw_df, "host", ["a", "b"])):
        assert row["distinct_requests"] == pytest.approx(40_000, rel=0.05)


def test_approx_roc_auc(spark, data_dir):
    exact = run_sql(build_statement("evaluation_report"), data_dir).to_pylist()
    actual = {
        r["run_id"]: r["roc_auc"]
        for r in collect_rows(evaluation.approx_roc_auc(spark, data_dir))
    }
    assert actual == pytest.approx(
        {row["run_id"]: row["roc_auc"] for row in exact}, abs=0.002
    )


def test_approx_roc_curve(spark, data_dir):
    points = collect_rows(evaluation.approx_roc_curve(spark, data_dir))
    valid_predictions = run_sql(
        build_statement("judged_predictions"), data_dir
    ).to_pandas()
    for run_id, run in valid_predictions.groupby("run_id"):
        curve = [point for point in points if point["run_id"] == run_id]
        if run["y_true"].nunique() == 2:
            assert_curve_is_close(
                curve, run["y_true"].to_numpy(), run["y_score"].to_numpy()
            )
        else:
            assert not curve


def test_approx_feature_quantiles(spark, data_dir):
    values = run_sql(build_statement("labelled_lexical_values"), data_dir).to_pandas()
    groups = values.groupby(["feature", "true_label"])["value"]
    estimates = collect_rows(profiling.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 12 * 2 * 5
    for row in estimates:
        assert_quantile_is_close(
            row, groups.get_group((row["feature"], row["true_label"])).values
        )


def test_approx_distinct_requests(spark, data_dir):
    sql = """
        SELECT if(grouping(host) = 1, 'all', 'host'), host,
            count(*), count(DISTINCT (url, content, classification))
        FROM http_requests GROUP BY ROLLUP (host)
    """
    exact = {
        row[:2]: row[2:] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }
    estimates = profiling.approx_distinct_requests(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in estimates}
    assert actual.keys() == exact.keys()
    for scope, (row_count, distinct_count) in exact.items():
        assert actual[scope] == (
            row_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_empty_table_has_no_distinct_requests(spark, empty_dir):
    assert profiling.approx_distinct_requests(spark, empty_dir).collect() == [
        ("all", None, 0, 0)
    ]
