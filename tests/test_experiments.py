"""End-to-end tests for experiments on file and table inputs, and for the CLI."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from reqsift.cli import main
from reqsift.jobs import table_jobs
from reqsift.plans.experiments import (
    SPARSE_WORD_MODEL,
    run_configured_experiment,
    train_detector,
)
from reqsift.plans.ingestion import CleanRequestStore
from reqsift.settings import ClassifierSettings, ExperimentSettings, override
from reqsift.sql import build_statement
from tests.brute_force import ReferenceModel, metrics, sigmoid
from tests.comparison import (
    assert_same_rows,
    read_csv_files,
    read_json_files,
    collect_rows,
    run_sql,
)

CHARTS = {
    "class_distribution",
    "method_distribution",
    "feature_histograms",
    "feature_means",
    "confusion_matrix",
    "metric_summary",
    "roc_curve",
    "score_histogram",
    "top_coefficients",
}


@pytest.fixture(scope="module")
def uploads(data_dir, tmp_path_factory):
    upload_dir = tmp_path_factory.mktemp("uploads")
    for file in run_sql("FROM request_files", data_dir).to_pylist():
        (upload_dir / f"{file['file_id']:06d}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    return upload_dir


@pytest.fixture(scope="module")
def output(spark, uploads, tmp_path_factory):
    """Return the output directory of a default-settings run that overwrote a custom run."""
    output_dir = tmp_path_factory.mktemp("run")
    settings_path = tmp_path_factory.mktemp("own") / "own.json"
    custom_settings = {
        "cleaning": {"duplicate_key": ["URL", "Host"]},
        "sampling": {"sample_size": 100, "stratify": False},
        "features": {"text": {"max_terms": 10, "min_requests": 2}},
        "search": {"c_values": [2], "folds": 2},
    }
    settings_path.write_text(json.dumps(custom_settings))
    main(["train", str(uploads), str(output_dir), "--settings", str(settings_path)])
    assert pq.read_table(output_dir / "scores")["c_value"].to_pylist() == [2.0] * 100
    main(["train", str(uploads), str(output_dir)])
    return output_dir


@pytest.fixture(scope="module")
def scored(output) -> list[dict]:
    return pq.read_table(output / "scores").sort_by("row_id").to_pylist()


@pytest.fixture(scope="module")
def best_model(scored) -> ReferenceModel:
    [c_value] = {row["c_value"] for row in scored}
    train_rows = [row for row in scored if row["subset"] == "train"]
    return ReferenceModel(train_rows, classifier=ClassifierSettings(c_value))


def test_deduplication_keeps_earliest_record_per_request(data_dir, scored):
    columns = ("record_no", "method", "url", "body", "true_label")
    sql = f"""
        SELECT {", ".join(columns)} FROM ({build_statement("stream_clean_files")})
        WHERE true_label IN (0, 1) ORDER BY file_id, record_no
    """
    assert [{c: row[c] for c in columns} for row in scored] == run_sql(
        sql, data_dir
    ).to_pylist()


def test_model_is_optimal_on_training_set(output, scored, best_model):
    scores = [row["predicted_score"] for row in scored]
    assert scores == pytest.approx(best_model.best_scores(scored), rel=0.003)
    results = read_csv_files(output / "search_results")
    best_c = min(
        float(row["c_value"]) for row in results if row["rank_test_roc_auc"] == "1"
    )
    assert read_json_files(output / "best_parameters") == [{"c_value": best_c}]
    assert scored[0]["c_value"] == best_c


def test_reports_cover_expected_rows(data_dir, output, scored):
    test_rows = [row for row in scored if row["subset"] == "test"]
    expected = metrics(
        test_rows, np.array([row["predicted_score"] for row in test_rows])
    )
    [evaluation] = read_json_files(output / "evaluation")
    assert evaluation["metrics"] == pytest.approx(
        {n: expected[n] for n in evaluation["metrics"]}
    )
    assert (
        np.sum(evaluation["confusion_matrix"]) == len(test_rows) == -(-len(scored) // 5)
    )
    assert read_json_files(output / "split_summary")[0]["test_size"] == len(test_rows)
    assert read_json_files(output / "statistics")[0]["total_requests"] == len(scored)
    misclassified_ids = {
        row["row_id"]
        for row in test_rows
        if row["true_label"] != row["predicted_label"]
    }
    assert {
        int(row["row_id"]) for row in read_csv_files(output / "misclassified")
    } == misclassified_ids
    record_count = run_sql(build_statement("upload_records"), data_dir).num_rows
    assert len(read_csv_files(output / "raw_sample")) == record_count
    assert len(read_csv_files(output / "top_coefficients")) == 50
    assert {chart.name for chart in (output / "charts").iterdir()} == CHARTS
    assert all(pq.read_table(output / "charts" / name).num_rows for name in CHARTS)


def test_raw_sample_can_be_reingested(output, tmp_path):
    main(["ingest", f"{output}/raw_sample", str(tmp_path)])
    fields = ["label", "method", "url", "content", "classification"]
    raw_table_paths = (
        root / "uploads/table=raw_requests" for root in (tmp_path, output)
    )
    tables = (pq.read_table(path, columns=fields) for path in raw_table_paths)
    assert_same_rows(*tables)
    [edge_case_row] = (
        row
        for row in read_csv_files(output / "raw_sample")
        if row["URL"] == "/odd-names"
    )
    assert [edge_case_row[name] for name in ("_", "host_", "a.b `c`", "Label_")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_saved_model_scores_live_requests(data_dir, output, best_model, tmp_path):
    main(
        ["score", f"{output}/model", f"{data_dir}/live_requests.parquet", str(tmp_path)]
    )
    requests = run_sql(build_statement("normalize_live_requests"), data_dir).sort_by(
        "request_id"
    )
    scores = pq.read_table(tmp_path / "scores").sort_by("request_id")["predicted_score"]
    expected = best_model.best_scores(requests.to_pylist())
    assert scores.to_numpy() == pytest.approx(expected, rel=0.003)


def test_unknown_deduplication_key_quarantines_files(spark, uploads, tmp_path):
    settings = override(
        ExperimentSettings(), {"cleaning": {"duplicate_key": ["URL", "Hots"]}}
    )
    with pytest.raises(ValueError, match="No usable records"):
        train_detector(spark, str(uploads), str(tmp_path), settings)
    assert "Hots" in pq.read_table(tmp_path / "quarantine/files")["missing"].to_pylist()


def test_run_configured_experiment(spark, data_dir, tmp_path):
    result = collect_rows(run_configured_experiment(spark, data_dir, str(tmp_path)))
    distinct_sql = "SELECT DISTINCT method, url, content, label FROM http_requests WHERE label <> ''"
    assert len(result) == run_sql(distinct_sql, data_dir).num_rows
    stored = pq.read_table(tmp_path / "scores").to_pylist()
    train_rows, test_rows = (
        [row for row in stored if row["subset"] == subset]
        for subset in ("train", "test")
    )
    assert len(test_rows) == -(-len(result) // 4)
    classifier = override(
        SPARSE_WORD_MODEL.classifier, {"c_value": result[0]["c_value"]}
    )
    model = ReferenceModel(train_rows, SPARSE_WORD_MODEL.features, classifier)
    saved_model = pq.read_table(tmp_path / "model").sort_by("feature")
    assert saved_model["feature"].to_pylist() == model.names
    coefficients = saved_model["coefficient"].to_numpy()
    assert model.objective(coefficients) == pytest.approx(
        model.l1_lower_bound(coefficients), rel=1e-3
    )
    scores = np.array([row["predicted_score"] for row in test_rows])
    assert scores == pytest.approx(sigmoid(model.encode(test_rows) @ coefficients))
    assert metrics(test_rows, scores)["roc_auc"] > 0.85


def test_cli_merges_requests(spark, data_dir, tmp_path):
    input_path = f"{data_dir}/http_requests.parquet"
    main(["merge", input_path, str(tmp_path), "--conf", "spark.reqsift.note=a=b"])
    merged = CleanRequestStore(spark, str(tmp_path)).read().select("row_id").toArrow()
    assert_same_rows(
        merged, run_sql(build_statement("clean_requests"), data_dir).select(["row_id"])
    )
    assert spark.conf.get("spark.reqsift.note") == "a=b"


def test_cli_rejects_unsupported_job_options(capsys):
    with pytest.raises(SystemExit):
        main(["run", "cv_summary", "in", "out", "--interval", "1 minute"])
    assert "takes no pace" in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert listed_jobs.keys() == table_jobs().keys()
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", job_docs, re.MULTILINE))
        == listed_jobs
    )


def test_cli_prints_valid_default_settings(capsys):
    main(["defaults"])
    defaults = json.loads(capsys.readouterr().out)
    assert override(SPARSE_WORD_MODEL, defaults) == ExperimentSettings()


@pytest.mark.parametrize(
    "changes",
    [
        {"colour": "red"},
        {"cleaning": {"duplicate_key": "url"}},
        {"cleaning": {"strict_labels": "no"}},
        {"sampling": 5},
        {"sampling": {"test_share": "half"}},
        {"reports": {"score_bins": 0}},
        {"sampling": {"test_share": 1}},
        {"features": {"text": {"ngram_range": [4, 2]}}},
        {"classifier": {"penalty": "l3"}},
        {"classifier": {"class_weight": [1, 0]}},
        {"search": {"select_by": "recall"}},
        {"search": {"c_values": [1, 1]}},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        override(ExperimentSettings(), changes)
