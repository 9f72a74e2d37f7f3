"""Tests for column pruning, predicate pushdown, shuffle counts and shared intermediate storage."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from reqsift.functions.lexical import entropy
from reqsift.jobs import table_jobs
from reqsift.operators.cleaning import normalize_requests
from reqsift.operators.evaluation import evaluate
from reqsift.operators.lexical import extract_lexical, with_stored_lexical
from reqsift.plans.inputs import load_valid_predictions, load_stored_detectors
from reqsift.session import (
    CHECKPOINT_SETTING,
    materialize,
    removing_stored_tables,
    get_shared_dir,
    store,
)
from reqsift.settings import LexicalSettings
from reqsift.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("normalize_labels", {"classification"}, 1),
        ("class_distribution", {"url", "content", "classification"}, 2),
        (
            "dedup_keep_first",
            {"row_id", "method", "url", "content", "classification"},
            1,
        ),
        ("approx_stable_split", {"row_id", "url", "content", "classification"}, 1),
        ("custom_lexical_features", {"request_id", "url", "content"}, 1),
        ("confusion_matrix", {"run_id", "y_true", "y_pred", "y_score"}, 1),
    ],
)
def test_columns_are_pruned_and_rows_aggregated_before_shuffles(
    spark, data_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(table_jobs()[name](spark, data_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    shuffle_inputs = re.findall(r"Exchange .*\n\W*(\w+)", plan)
    assert len(shuffle_inputs) == shuffles
    assert all(operator.endswith("Aggregate") for operator in shuffle_inputs)


def test_label_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(table_jobs()["classification_report"](spark, data_dir))
    assert re.search(r"PushedFilters: .*In\(y_true", plan)


def test_features_and_scores_need_no_shuffle(spark, data_dir, plan_of):
    requests = normalize_requests(read_table(spark, data_dir, "live_requests"))
    scores = load_stored_detectors(spark, data_dir).score(requests, ["request_id"])
    for plan in (plan_of(scores), plan_of(extract_lexical(requests, ["request_id"]))):
        assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("keep", [materialize, store])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(spark.range(3))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert materialized_df.count() == 3


def test_job_removes_only_its_own_stored_tables(spark):
    existing_df = store(spark.range(3))
    with removing_stored_tables(spark):
        files = [
            Path(uri.removeprefix("file:"))
            for uri in store(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_lexical_features_are_not_recomputed(spark, data_dir, plan_of):
    requests = normalize_requests(read_table(spark, data_dir, "http_requests"))
    stored = with_stored_lexical(requests, LexicalSettings())
    assert "regexp" not in plan_of(extract_lexical(stored, ["row_id"]))
    for settings in (LexicalSettings(), LexicalSettings(("/",))):
        actual, expected = (
            extract_lexical(df, ["row_id"], settings) for df in (stored, requests)
        )
        assert sorted(actual.collect()) == sorted(expected.collect())


def test_count_based_metrics_do_not_sort_scores(spark, data_dir, plan_of):
    predictions = load_valid_predictions(spark, data_dir)
    metric_names = ["f1_macro", "matthews_corrcoef"]
    actual = evaluate(predictions, metrics=metric_names)
    assert "Window" not in plan_of(actual)
    expected = evaluate(predictions, metrics=[*metric_names, "roc_auc"]).drop("roc_auc")
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_experiment_computes_lexical_features_once(spark, data_dir, tmp_path):
    with patch("reqsift.operators.lexical.entropy", wraps=entropy) as entropy_spy:
        table_jobs()["run_configured_experiment"](spark, data_dir, str(tmp_path))
    assert entropy_spy.call_count == 1
    assert not any(
        "lexical" in name for name in spark.read.parquet(f"{tmp_path}/scores").columns
    )
