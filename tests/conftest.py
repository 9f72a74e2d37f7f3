"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqsift.operators.lookups import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from reqsift.session import CHECKPOINT_SETTING, build_session
from reqsift.sql import build_statement
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.comparison import TABLES, run_sql

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def supplied_data() -> Path:
    """Return the test data root, which has one directory of tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(supplied_data, tmp_path_factory) -> str:
    """Create a directory of the sf0.001 tables, each with an extra file of edge-case rows."""
    root_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        base_table = pq.read_table(supplied_data / "sf0.001" / f"{name}.parquet")
        table_dir = root_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(base_table, table_dir / "supplied.parquet")
        edge_case_table = pa.Table.from_pylist(EDGE_CASE_ROWS[name], base_table.schema)
        pq.write_table(edge_case_table, table_dir / "awkward.parquet")
    return str(root_dir)


@pytest.fixture(scope="session")
def empty_dir(supplied_data, tmp_path_factory) -> str:
    """Create a directory in which all tables except the model registry are empty."""
    root_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(supplied_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            table if "model" in name else table.slice(0, 0),
            root_dir / f"{name}.parquet",
        )
    return str(root_dir)


@pytest.fixture(scope="session")
def labelled(data_dir) -> list[dict]:
    """Return the labelled requests and their folds from DuckDB, ordered by ``row_id``."""
    sql = f"""
        SELECT * FROM ({build_statement("labelled_requests")})
        JOIN ({build_statement("stratified_folds")}) USING (row_id, true_label)
        ORDER BY row_id
    """
    return run_sql(sql, data_dir).to_pylist()


@pytest.fixture(scope="session")
def finished_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Return a function that runs a check with the current test case's parameters.

    Small Spark jobs spend most of their time waiting, so the first case runs all selected cases
    of the test concurrently. Each case then reports its own result.
    """

    def run_check(check) -> None:
        if request.node not in finished_cases:
            with ThreadPoolExecutor(6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case] = pool.submit(
                            check, **case.callspec.params
                        )
        finished_cases[request.node].result()

    return run_check


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configured):
    """Force large-table code paths: no broadcast, salted keys, many partitions and batches."""
    configured(
        {
            BROADCAST_LIMIT_SETTING: "0",
            ROWS_PER_SALT_SETTING: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        }
    )
