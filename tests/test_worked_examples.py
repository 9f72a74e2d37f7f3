"""Reports on small input tables match hand-computed results."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqsift.functions.batches import TextIndex
from reqsift.functions.labels import parse_label
from reqsift.jobs import table_jobs

TABLES = {
    # Run 1 has a tied score across classes and two invalid rows; run 2 has no attack rows.
    "scored_requests": (
        ("run_id", "row_id", "y_true", "y_pred", "y_score"),
        (1, 1, 1, 1, 1.0),
        (1, 2, 1, 1, 0.875),
        (1, 3, 1, 1, 0.75),
        (1, 4, 1, 0, 0.5),
        (1, 5, 0, 1, 0.5),
        (1, 6, 0, 0, 0.25),
        (1, 7, None, 0, 0.25),
        (1, 8, 1, 1, math.nan),
        (2, 3, 0, 1, 0.75),
        (2, 4, 0, 1, 0.75),
        (2, 5, 0, 0, 0.25),
        (2, 6, 0, 0, 0.25),
        (2, 7, 0, 0, 0.25),
    ),
    # In search 1, two candidates tie and the third has a failed fold; search 2 has no valid score.
    "fold_scores": (
        ("search_id", "c_value", "fold", "subset", "metric", "score"),
        (1, 0.1, 0, "test", "roc_auc", 1.0),
        (1, 0.1, 1, "test", "roc_auc", None),
        (1, 1.0, 0, "test", "roc_auc", 0.5),
        (1, 1.0, 1, "test", "roc_auc", 1.0),
        (1, 10.0, 0, "test", "roc_auc", 0.75),
        (1, 10.0, 1, "test", "roc_auc", 0.75),
        (1, 10.0, 0, "train", "roc_auc", 1.0),
        (2, 1.0, 0, "test", "roc_auc", math.inf),
    ),
    "http_requests": (
        ("row_id", "url", "content", "classification"),
        (1, "/a", None, "maybe"),
        (2, "/a", None, "0"),
        (3, "/a", "", "ATTACK"),
        (4, "/a", None, "normal"),
        (5, "/a", "x", "1"),
        (6, "/b", None, "0"),
        (7, "/b", None, "2"),
    ),
}

# Job name -> (filter on the result, columns to select, *expected rows).
REPORTS = {
    "roc_curve_points": (
        "true",
        "run_id point_no threshold fp tp fpr tpr",
        (1, 0, None, 0, 0, 0, 0),
        (1, 1, 1.0, 0, 1, 0, 0.25),
        (1, 2, 0.75, 0, 3, 0, 0.75),
        (1, 3, 0.5, 1, 4, 0.5, 1),
        (1, 4, 0.25, 2, 4, 1, 1),
        (2, 0, None, 0, 0, 0, None),
        (2, 1, 0.75, 2, 0, 0.4, None),
        (2, 2, 0.25, 5, 0, 1, None),
    ),
    "threshold_sweep": (
        "threshold_pct IN (49, 50, 100)",
        "run_id threshold_pct tn fp fn tp precision recall f1",
        (1, 49, 1, 1, 0, 4, 0.8, 1, 8 / 9),
        (1, 50, 2, 0, 1, 3, 1, 0.75, 6 / 7),
        (1, 100, 2, 0, 4, 0, 0, 0, 0),
        (2, 49, 3, 2, 0, 0, 0, 0, 0),
        (2, 50, 3, 2, 0, 0, 0, 0, 0),
        (2, 100, 5, 0, 0, 0, 0, 0, 0),
    ),
    "recall_at_false_alarm_budget": (
        "true",
        "run_id budget_per_mille threshold fp tp recall",
        *((1, budget, 0.75, 0, 3, 0.75) for budget in (1, 10, 50)),
        *((2, budget, None, 0, 0, 0) for budget in (1, 10, 50)),
    ),
    "compare_runs": (
        "true",
        "run_a run_b shared both_right only_a_right only_b_right both_wrong mean_score_gap",
        (1, 2, 4, 1, 1, 1, 1, 0.125),
    ),
    "precision_recall_points": (
        "true",
        "run_id threshold precision recall",
        (1, 0.5, 0.8, 1),
        (1, 0.75, 1, 0.75),
        (1, 0.875, 1, 0.5),
        (1, 1.0, 1, 0.25),
    ),
    "score_calibration": (
        "true",
        "run_id band_no requests mean_score attack_share",
        (1, 2, 1, 0.25, 0),
        (1, 5, 2, 0.5, 0.5),
        (1, 7, 1, 0.75, 1),
        (1, 8, 1, 0.875, 1),
        (1, 9, 1, 1.0, 1),
        (2, 2, 3, 0.25, 0),
        (2, 7, 2, 0.75, 0),
    ),
    "cv_summary": (
        "true",
        "search_id c_value subset folds mean_score std_score rank_score",
        (1, 0.1, "test", 2, None, None, 3),
        (1, 1.0, "test", 2, 0.75, 0.25, 1),
        (1, 10.0, "test", 2, 0.75, 0, 1),
        (1, 10.0, "train", 1, 1.0, 0, None),
        (2, 1.0, "test", 1, None, None, 1),
    ),
    "export_cv_results": (
        "search_id = 1",
        "c_value split0_test_roc_auc split1_test_roc_auc split2_test_roc_auc std_test_roc_auc "
        "rank_test_roc_auc mean_train_roc_auc rank_test_f1",
        (0.1, 1.0, None, None, None, 3, None, None),
        (1.0, 0.5, 1.0, None, 0.25, 1, None, None),
        (10.0, 0.75, 0.75, None, 0, 1, 1.0, None),
    ),
    "best_parameters": (
        "true",
        "search_id best_c mean_roc_auc candidates",
        (1, 1.0, 0.75, 3),
        (2, 1.0, None, 1),
    ),
    "conflicting_labels": (
        "true",
        "url body first_row_id benign_rows attack_rows",
        ("/a", "", 2, 2, 1),
    ),
}


@pytest.fixture(scope="module")
def small_dir(supplied_data, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, (columns, *rows) in TABLES.items():
        schema = pq.read_schema(supplied_data / "sf0.001" / f"{name}.parquet")
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, small_dir, side_by_side, name):
    def check_report(name: str) -> None:
        condition, columns, *expected = REPORTS[name]
        actual_df = (
            table_jobs()[name](spark, small_dir)
            .filter(condition)
            .select(columns.split())
        )
        assert actual_df.orderBy(actual_df.columns).collect() == expected

    side_by_side(check_report)


def test_parse_label_truncates_arbitrary_precision_decimals(spark):
    labels = {
        "0.99999999999999999": 0,
        "-0." + "9" * 60: 0,
        "2147483647.99999999": 2147483647,
        "2147483648.00000001": None,
        "0" * 30 + "1.00000000000000000001": 1,
        "0." + "0" * 29 + "19999999999999999999e30": 1,
        "99999999999999999999.9e-20": 0,
    }
    raw_df = spark.createDataFrame(pa.table({"raw": list(labels)}))
    assert dict(raw_df.select("raw", parse_label(raw_df["raw"])).collect()) == labels


def test_text_index_finds_only_exact_matches():
    index = TextIndex(pa.array(["ab", "ba", "", "é😀", "a", "aa"]))
    assert index.find(pa.array(["ba", "", "b", "é😀"])).tolist() == [1, 2, -1, 3]
