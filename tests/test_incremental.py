"""Test that streams and merges match batch results despite out-of-order data and failures."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from reqsift.operators.lookups import BROADCAST_LIMIT_SETTING
from reqsift.plans.ingestion import CleanRequestStore
from reqsift.sources import batch_tables, outputs
from reqsift.sources.tables import read_table
from reqsift.sql import build_statement
from reqsift.streaming import labelled, live
from reqsift.streaming.runner import Pace
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def stopping(monkeypatch) -> set[Path]:
    """Return a set of fault injection paths. A run fails after its next write to or under one."""
    failure_paths = set()

    def inject_failure(write):
        def failing_write(rows, path: str, *args):
            result = write(rows, path, *args)
            for failure_path in failure_paths.intersection(
                [Path(path), *Path(path).parents]
            ):
                failure_paths.remove(failure_path)
                raise InterruptedError("stopped by the test")
            return result

        return failing_write

    monkeypatch.setattr(
        batch_tables, "write_table", inject_failure(outputs.write_table)
    )
    for module in (batch_tables, outputs):
        monkeypatch.setattr(
            module, "replace_partitions", inject_failure(outputs.replace_partitions)
        )
    return failure_paths


# Maps each job that updates a stored table to that table's directory.
UPDATED_TABLES = {
    labelled.stream_clean_files: "requests",
    live.stream_flagged_per_hour: "hourly_traffic",
    live.stream_score_requests: "scores",
}


def read_parquet_without_spark(table_dir: Path, columns: list[str]) -> pa.Table:
    """Read the given columns of a partitioned Parquet table with DuckDB."""
    return run_sql(
        f"SELECT {', '.join(columns)} FROM '{table_dir}/*/*.parquet'",
        str(table_dir.parent),
    )


class IncrementalSource:
    """A source directory that receives a table as three files, with rows in random order."""

    def __init__(self, data_dir: str, table: str, source_dir: Path) -> None:
        self.folder = str(source_dir)
        self._target = source_dir / f"{table}.parquet"
        self._target.mkdir(parents=True)
        for name in ("stored_models.parquet", "model_features.parquet"):
            pq.write_table(pq.read_table(f"{data_dir}/{name}"), source_dir / name)
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        order = np.random.default_rng(3).permutation(rows.num_rows)
        self._waiting = [rows.take(indices) for indices in np.array_split(order, 3)]

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            pq.write_table(
                self._waiting.pop(), self._target / f"{len(self._waiting)}.parquet"
            )

    def register_newer_model(self) -> None:
        models = pq.read_table(f"{self.folder}/stored_models.parquet")
        new_model = pa.Table.from_pylist(
            [{"model_id": 10**6, "intercept": 5.0}], models.schema
        )
        pq.write_table(
            pa.concat_tables([models, new_model]),
            f"{self.folder}/stored_models.parquet",
        )


def check_resuming(
    spark, data_dir: str, root: Path, stopping: set[Path], job, table: str
) -> None:
    job_dir = root / job.__name__
    source = IncrementalSource(data_dir, table, job_dir / "in")
    output = job_dir / "out"

    def run():
        return job(spark, source.folder, str(output), Pace(files_per_batch=1))

    source.deliver(1)
    run()
    source.deliver(2)
    stopping.add(output / UPDATED_TABLES.get(job, ""))
    with pytest.raises(StreamingQueryException, match="by the test"):
        run()
    source.register_newer_model()
    result = run()
    expected = run_sql(build_statement(job.__name__), data_dir)
    assert_same_rows(result.toArrow(), expected)
    if job in UPDATED_TABLES:
        assert_same_rows(
            read_parquet_without_spark(output / UPDATED_TABLES[job], result.columns),
            expected,
        )
    if job is live.stream_score_requests:
        alerts = spark.read.parquet(f"{output}/alerts")
        flagged_df = result.filter("predicted_label = 1")
        assert_same_rows(alerts.select(*result.columns).toArrow(), flagged_df.toArrow())
        assert "raw_request" in alerts.columns
    if job is labelled.stream_clean_files:
        quarantined_df = spark.read.parquet(f"{output}/quarantine/files").select(
            "file_id"
        )
        sql = f"SELECT file_id FROM ({build_statement('check_request_files')}) WHERE status <> 'ok'"
        assert_same_rows(quarantined_df.toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (labelled.stream_clean_files, "request_files"),
        (labelled.stream_class_statistics, "http_requests"),
        (labelled.stream_run_metrics, "scored_requests"),
        (live.stream_lexical_features, "live_requests"),
        (live.stream_score_requests, "live_requests"),
        (live.stream_flagged_per_hour, "live_requests"),
        (live.stream_vocabulary, "live_requests"),
    ],
)
def test_streams_resume_after_failure(
    spark, data_dir, tmp_path, stopping, side_by_side, job, table
):
    side_by_side(partial(check_resuming, spark, data_dir, tmp_path, stopping))


def test_merge_handles_overlapping_replayed_and_interrupted_batches(
    spark, data_dir, tmp_path, stopping
):
    raw_df = read_table(spark, data_dir, "http_requests")
    batches = [raw_df.filter(pmod(F.hash("row_id"), lit(10)) == n) for n in range(10)]

    def merge(batch_df) -> None:
        CleanRequestStore(spark, str(tmp_path), rows_per_part=100).merge_delivery(
            batch_df
        )

    merge(batches[0].union(batches[0]))
    for step, batch_df in zip(
        ("quarantine", "requests_pending", "requests"), batches[1:]
    ):
        stopping.add(tmp_path / step)
        with pytest.raises(InterruptedError):
            merge(batch_df)
        merge(batches[0])
    for batch_df in (*batches[4:9], batches[9].union(batches[3])):
        merge(batch_df)
    expected_sql = f"""
        SELECT row_id, clean.method, clean.url, body, true_label, copies
        FROM ({build_statement("clean_requests")}) AS clean
        JOIN ({build_statement("dedup_keep_first")}) USING (row_id)
    """
    expected = run_sql(expected_sql, data_dir)
    assert_same_rows(CleanRequestStore(spark, str(tmp_path)).read().toArrow(), expected)
    assert_same_rows(
        read_parquet_without_spark(tmp_path / "requests", expected.column_names),
        expected,
    )
    invalid_labels_sql = f"""
        SELECT row_id FROM http_requests
        ANTI JOIN (FROM ({build_statement("normalize_labels")}) WHERE read_as <> 'unusable')
        USING (classification)
    """
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/labels").select(
        "row_id"
    )
    assert_same_rows(quarantined_df.toArrow(), run_sql(invalid_labels_sql, data_dir))


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    def merge(row_id: int, url: str) -> set[Path]:
        fields = f"{row_id} row_id, 'get' method, '{url}' url, '' content, '0' classification"
        CleanRequestStore(spark, str(tmp_path)).merge_delivery(
            spark.sql(f"SELECT {fields}")
        )
        return set(tmp_path.glob("requests/*/*.parquet"))

    first_files = merge(5, "/a")
    second_files = merge(6, "/b")
    third_files = merge(1, "/b")
    assert first_files < second_files
    assert second_files & third_files == first_files
    stored = read_parquet_without_spark(
        tmp_path / "requests", ["row_id", "method", "url", "copies"]
    )
    assert sorted(zip(*stored.to_pydict().values())) == [
        (1, "GET", "/b", 2),
        (5, "GET", "/a", 1),
    ]


def test_failed_write_preserves_published_table(spark, tmp_path):
    outputs.publish_table(spark.range(2), str(tmp_path))
    failing_col = when(col("id") < 900, col("id")).otherwise(
        raise_error("stopped by the test")
    )
    with pytest.raises(Exception, match="by the test"):
        outputs.publish_table(
            spark.range(1000).select(failing_col.alias("id")), str(tmp_path)
        )
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        0,
        1,
    ]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_merge_shuffles_only_when_changes_exceed_broadcast_limit(
    spark, tmp_path, configured, monkeypatch, capsys, limit
):
    def explain_and_write(rows, path: str, *args):
        if path.endswith("_pending"):
            rows.explain()
        return outputs.write_table(rows, path, *args)

    configured({BROADCAST_LIMIT_SETTING: str(limit)})
    fields = ["id row_id", "'m' || id method", "'/' || id % 4 url", "'' content"]
    raw_df = spark.range(7).selectExpr(*fields, "'0' classification")
    store = CleanRequestStore(spark, str(tmp_path))
    store.merge_delivery(raw_df.filter("row_id IN (1, 3, 4)"))
    monkeypatch.setattr(batch_tables, "write_table", explain_and_write)
    store.merge_delivery(raw_df.filter("row_id IN (0, 2, 5, 6)"))
    assert ("hashpartitioning" in capsys.readouterr().out) == (limit == 0)
    actual = sorted(store.read().select("row_id", "method", "copies").collect())
    assert actual == [(0, "M0", 2), (1, "M1", 2), (2, "M2", 2), (3, "M3", 1)]
