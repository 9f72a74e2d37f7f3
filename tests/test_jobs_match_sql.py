"""Test that every job with an equivalent SQL query matches the DuckDB result."""

from __future__ import annotations

from functools import partial

import pytest

from reqsift.jobs import table_jobs
from reqsift.sql import build_statement, list_statement_names
from tests.comparison import assert_same_rows, run_sql

JOBS = table_jobs()


def check(spark, folder: str, name: str) -> None:
    assert_same_rows(
        JOBS[name](spark, folder).toArrow(), run_sql(build_statement(name), folder)
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_jobs_match_sql_on_edge_case_tables(spark, data_dir, side_by_side, name):
    side_by_side(partial(check, spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "method_distribution",
        "score_live_requests",
        "explain_flagged_requests",
        "live_feature_coverage",
        "evaluation_report",
        "roc_curve_points",
        "score_histogram",
        "cv_summary",
        "live_feature_drift",
        "stream_score_requests",
    ],
)
def test_large_table_code_paths_match_sql(
    spark, data_dir, as_if_huge, side_by_side, name
):
    side_by_side(partial(check, spark, data_dir))


@pytest.mark.parametrize("name", ["live_feature_coverage", "stream_flagged_per_hour"])
def test_time_buckets_use_utc_regardless_of_session_timezone(
    spark, data_dir, configured, name
):
    configured({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    check(spark, data_dir, name)
