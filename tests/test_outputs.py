"""Job output files match the returned DataFrames when read outside Spark."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from reqsift.operators.cleaning import clean_requests
from reqsift.operators.coefficients import EXPORT_SCHEMA
from reqsift.plans import cleaning, evaluation, profiling, sampling, scoring, searches
from reqsift.plans.reports import write_misclassified
from reqsift.settings import CleaningSettings
from reqsift.sources.outputs import read_csv, write_csv
from reqsift.sql import build_statement
from tests.comparison import (
    assert_same_rows,
    read_csv_files,
    read_json_files,
    collect_rows,
    run_sql,
)


def to_sorted_string_rows(rows: list[dict], columns) -> list[list[str]]:
    return sorted(
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in rows
    )


@pytest.mark.parametrize("job", [cleaning.clean_requests, cleaning.rejected_labels])
def test_strict_labels_raise_after_writing_quarantine(spark, data_dir, tmp_path, job):
    with pytest.raises(ValueError, match="unusable classification"):
        job(spark, data_dir, str(tmp_path), CleaningSettings(strict_labels=True))
    expected = run_sql(build_statement("rejected_labels"), data_dir)
    quarantine = pq.read_table(
        tmp_path / "quarantine/labels", columns=expected.column_names
    )
    assert_same_rows(quarantine, expected)
    assert not (tmp_path / "clean_requests").exists()


def test_cleaning_validates_required_columns(spark):
    schema = "row_id long, method string, url string, y int"
    raw_df = spark.createDataFrame([(1, "get", "/a", 1)] * 2, schema)
    with pytest.raises(ValueError, match="classification, content"):
        clean_requests(raw_df)
    assert (
        clean_requests(raw_df, CleaningSettings("y", ())).collect()
        == [(1, "GET", "/a", "", "/a", 1)] * 2
    )


def test_statistics_json_matches_result(spark, data_dir, tmp_path):
    [returned] = collect_rows(
        profiling.basic_statistics(spark, data_dir, str(tmp_path))
    )
    [written] = read_json_files(tmp_path / "statistics")
    methods = run_sql(build_statement("method_distribution"), data_dir).to_pylist()
    assert written.pop("method_distribution") == {
        row["method"]: row["share"] for row in methods
    }
    assert written == returned


@pytest.mark.parametrize("job", [sampling.split_summary, searches.best_parameters])
def test_json_outputs(spark, data_dir, tmp_path, job):
    def count_numeric_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple((k, v if v is None else float(v)) for k, v in r.items()) for r in rows
        )

    returned = collect_rows(job(spark, data_dir, str(tmp_path)))
    assert count_numeric_rows(read_json_files(tmp_path)) == count_numeric_rows(returned)


@pytest.mark.parametrize("size", [300, 10_000])
def test_raw_sample_csv_round_trip(spark, data_dir, tmp_path, size):
    raw_by_id = {
        row["row_id"]: row
        for row in run_sql("FROM http_requests", data_dir).to_pylist()
    }
    sampled = collect_rows(
        sampling.export_raw_sample(spark, data_dir, str(tmp_path), size)
    )
    assert (
        len({row["row_id"] for row in sampled})
        == len(sampled)
        == min(size, len(raw_by_id))
    )
    assert all(row == raw_by_id[row["row_id"]] for row in sampled)
    assert to_sorted_string_rows(
        read_csv_files(tmp_path), sampled[0]
    ) == to_sorted_string_rows(sampled, sampled[0])


def test_evaluation_report_writes_metrics_and_misclassified_ids(
    spark, data_dir, tmp_path
):
    runs = collect_rows(evaluation.evaluation_report(spark, data_dir, str(tmp_path)))
    records = {
        record["run_id"]: record for record in read_json_files(tmp_path / "evaluation")
    }
    for run in runs:
        record = records[run["run_id"]]
        assert record["confusion_matrix"] == [
            [run["tn"], run["fp"]],
            [run["fn"], run["tp"]],
        ]
        assert record["metrics"].items() <= run.items()
    for row in run_sql(build_statement("classification_report"), data_dir).to_pylist():
        written = records[row.pop("run_id")]["classification_report"][row.pop("line")]
        assert written == pytest.approx(row)
    errors_sql = f"""
        SELECT run_id, row_id, outcome FROM ({build_statement("judged_predictions")})
        WHERE y_true <> y_pred
    """
    assert_same_rows(
        pq.read_table(tmp_path / "misclassified_ids"), run_sql(errors_sql, data_dir)
    )


def test_misclassified_export_writes_only_non_empty_partitions(
    spark, data_dir, tmp_path
):
    errors_df = evaluation.export_misclassified(spark, data_dir, str(tmp_path))
    rows_by_partition = {}
    for row in collect_rows(errors_df):
        path = tmp_path / f"misclassified/run_id={row['run_id']}/kind={row['kind']}"
        rows_by_partition.setdefault(path, []).append(row)
    assert set(tmp_path.glob("misclassified/*/*")) == set(rows_by_partition)
    columns = ("row_id", "method", "url", "body", "raw_request", "true_label")
    for path, rows in rows_by_partition.items():
        assert to_sorted_string_rows(
            read_csv_files(path), columns
        ) == to_sorted_string_rows(rows, columns)
    write_misclassified(errors_df.filter("kind = 'false_negative'"), str(tmp_path))
    assert not list(tmp_path.glob("misclassified/*/kind=false_positive"))


def test_search_results_csv_round_trip(spark, data_dir, tmp_path):
    results_df = searches.export_cv_results(spark, data_dir, str(tmp_path))
    written_df = read_csv(
        spark, f"{tmp_path}/search_results", results_df.schema.toDDL()
    )
    assert_same_rows(written_df.toArrow(), results_df.toArrow())


def test_export_top_coefficients(spark, data_dir, tmp_path):
    coefficients = collect_rows(
        scoring.export_top_coefficients(spark, data_dir, str(tmp_path))
    )
    columns = ("feature", "direction", "place")
    for model_id in {row["model_id"] for row in coefficients}:
        written = read_csv_files(tmp_path / f"top_coefficients/model_id={model_id}")
        expected = [row for row in coefficients if row["model_id"] == model_id]
        assert to_sorted_string_rows(written, columns) == to_sorted_string_rows(
            expected, columns
        )
    with pytest.raises(ValueError, match="log-odds of class 1"):
        scoring.export_top_coefficients(spark, data_dir, attack_label=0)


def test_read_csv_requires_all_schema_columns(spark, tmp_path):
    write_csv(spark.createDataFrame([("a",)], "feature string"), f"{tmp_path}/listed")
    with pytest.raises(ValueError, match="direction"):
        read_csv(spark, f"{tmp_path}/listed", EXPORT_SCHEMA)
