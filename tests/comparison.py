"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import csv
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "http_requests",
    "request_files",
    "live_requests",
    "scored_requests",
    "fold_scores",
    "stored_models",
    "model_features",
)

_NAN_SENTINEL = "not a number"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_files(directory: Path) -> list[dict]:
    """Read the records from all CSV files under a directory, without Spark."""
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records.extend(csv.DictReader(file))
    return records


def read_json_files(directory: Path) -> list[dict]:
    """Read the records from all JSON Lines files under a directory, without Spark."""
    files = sorted(directory.rglob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match in any row order, with a 1e-9 relative tolerance for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: "double" in str(field.type)
    )
    columns = [field.name for field in fields_doubles_last]
    for actual_row, expected_row in zip(
        _in_order(actual, columns), _in_order(expected, columns)
    ):
        assert _close(
            actual_row, expected_row
        ), f"{columns}: {actual_row!r:.600} != {expected_row!r:.600}"


def _in_order(table: pa.Table, columns: list[str]) -> list[list]:
    rows = (
        list(map(_normalize_value, row))
        for row in zip(*(table[name].to_pylist() for name in columns))
    )
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value is _NAN_SENTINEL, value) for value in row
        ],
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return _NAN_SENTINEL if isinstance(value, float) and math.isnan(value) else value


def _close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
