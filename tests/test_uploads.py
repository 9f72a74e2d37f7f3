"""CSV folder ingestion matches Python's csv module for both whole-file and split reads."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random
import zlib

import pytest

from reqsift.functions.csv_text import MISSING_VALUE_TOKENS
from reqsift.plans.ingestion import ingest_folder
from reqsift.sources.tables import read_table
from reqsift.sources.upload_folders import read_upload_folder
from reqsift.sources.uploads import RECORD_COLUMNS, other_column, with_row_ids
from reqsift.sql import build_statement
from tests.comparison import assert_same_rows, collect_rows, run_sql

FILE_ID_PATTERN = r"(\d+)\.csv$"


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    files = collect_rows(read_table(spark, data_dir, "request_files"))
    return {file["file_id"]: file["csv_text"] or "" for file in files}


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory) -> str:
    upload_dir = tmp_path_factory.mktemp("uploads")
    for file_id, text in texts.items():
        (upload_dir / f"día +50% {file_id}.csv").write_bytes(text.encode())
    return str(upload_dir)


@pytest.fixture(scope="module")
def ingested(spark, folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ingested")
    return (
        ingest_folder(spark, folder, str(output_dir), id_pattern=FILE_ID_PATTERN),
        output_dir,
    )


def test_raw_table_and_quarantine(spark, data_dir, ingested):
    raw_df, output_dir = ingested
    expected = run_sql(build_statement("upload_records"), data_dir)
    assert_same_rows(raw_df.select(*RECORD_COLUMNS).toArrow(), expected)
    rejected_files_sql = f"""
        SELECT file_id, 'día +50% ' || file_id || '.csv' AS file_name, status, missing
        FROM ({build_statement("check_request_files")}) WHERE status <> 'ok'
    """
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/files")
    assert_same_rows(quarantine_df.toArrow(), run_sql(rejected_files_sql, data_dir))


def test_preserves_all_non_missing_fields(texts, ingested):
    rows_by_file = {
        file_id: list(
            filter(None, csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")))
        )
        for file_id, text in texts.items()
    }
    for row in collect_rows(ingested[0]):
        fields = rows_by_file[row["file_id"]][row["record_no"]]
        actual = [row[name] for name in RECORD_COLUMNS[2:]]
        actual += [field["value"] for field in row["other_columns"]]
        expected = [field for field in fields if field not in MISSING_VALUE_TOKENS]
        assert sorted(filter(None, actual)) == sorted(expected)


def test_other_column_lookup_by_name(ingested):
    record_df = ingested[0].filter("url = '/one'")
    actual = record_df.select(*map(other_column, ("Host", "URL", "Absent"))).first()
    assert tuple(actual) == ("shop", "/two", None)


def test_row_ids_follow_upload_order(ingested):
    records = with_row_ids(ingested[0]).orderBy("file_id", "record_no").toArrow()
    assert records["row_id"].to_pylist() == list(range(1, records.num_rows + 1))


def test_split_read_matches_whole_file_read(spark, folder, configured, as_if_huge):
    whole_file_result = read_upload_folder(spark, folder)
    files = whole_file_result.files.toArrow()
    records = whole_file_result.records.toArrow()
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    split_result = read_upload_folder(spark, folder, whole_file_bytes=0)
    assert_same_rows(split_result.files.toArrow(), files)
    assert_same_rows(split_result.records.toArrow(), records)


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 7])
def test_fuzzed_csv_parsing_is_independent_of_chunk_boundaries(
    spark, tmp_path, configured, lines_per_chunk
):
    # Generate synthetic files from random sequences of quotes, commas and line endings.
    rng = random.Random(lines_per_chunk)
    for file_id in range(120):
        random_text = "".join(
            rng.choices(['"', '""', ",", "\n", "\r\n", "a", '",\n"'], k=25)
        )
        (tmp_path / f"{file_id}.csv").write_text(
            f",Method,URL,classification,,,\n{random_text}"
        )
    whole_file_result = read_upload_folder(spark, str(tmp_path))
    files = whole_file_result.files.toArrow()
    records = whole_file_result.records.toArrow()
    assert set(files["status"].to_pylist()) == {"ok", "malformed"}
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_chunk)})
    chunked_result = read_upload_folder(spark, str(tmp_path), whole_file_bytes=0)
    assert_same_rows(chunked_result.files.toArrow(), files)
    assert_same_rows(chunked_result.records.toArrow(), records)


def test_reads_compressed_files_and_large_fields(spark, tmp_path):
    body = 'a "quoted"\nline' * 50_000
    buffer = io.StringIO()
    records = [("", "GET", f"/{n}", body if n == 7 else "b", 0) for n in range(20_000)]
    csv.writer(buffer).writerows(
        [("", "Method", "URL", "content", "classification"), *records]
    )
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(buffer.getvalue().encode()))
    table = read_upload_folder(spark, str(tmp_path)).records.toArrow()
    sorted_table = table.sort_by([("file_id", "ascending"), ("record_no", "ascending")])
    assert sorted_table["url"].to_pylist() == [record[2] for record in records] * 2
    assert sorted_table["content"].to_pylist() == [record[3] for record in records] * 2


def test_accepts_single_file_path(spark, tmp_path):
    # The second record's body is deliberately invalid UTF-8.
    path = tmp_path / "requests.csv"
    path.write_bytes(
        b",Method,URL,content,classification\n,GET,/a,,0\n,GET,/b,\xff,1\n"
    )
    records_df = read_upload_folder(spark, str(path)).records.orderBy("record_no")
    assert records_df.select("file_id", "content").collect() == [
        (1, None),
        (1, "\ufffd"),
    ]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_ids = range(100 * parallelism)
    for file_id in file_ids:
        (tmp_path / f"{file_id}.csv").write_text(
            f",Method,URL,classification\n,GET,/{file_id},0\n"
        )
    records_df = read_upload_folder(
        spark, str(tmp_path), id_pattern=FILE_ID_PATTERN
    ).records
    assert sorted(records_df.select("file_id", "url").collect()) == [
        (n, f"/{n}") for n in file_ids
    ]
    assert len(records_df.inputFiles()) <= parallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_rejects_duplicate_file_ids(spark, folder):
    with pytest.raises(ValueError, match="different number"):
        read_upload_folder(spark, folder, id_pattern=r"(\d+)%")


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_file_status_is_independent_of_read_mode_and_extension(
    spark, tmp_path, whole_file_bytes
):
    csv_bytes = b",Method,URL,classification\n,GET,/a,0\n"
    files = {
        "a.csv.deflate": (zlib.compress(csv_bytes), "ok"),
        "b.csv.bz2": (bz2.compress(csv_bytes), "ok"),
        "c.export": (csv_bytes, "ok"),
        "deep/down/d": (csv_bytes, "ok"),
        "e.csv": (b"", "empty"),
        "_f.csv": (csv_bytes, "hidden"),
        "deep/down/.g h.csv": (csv_bytes, "hidden"),
        "_SUCCESS": (b"", None),
    }
    (tmp_path / "deep/down").mkdir(parents=True)
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    uploads = read_upload_folder(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    expected = {
        name.rpartition("/")[2]: status for name, (_, status) in files.items() if status
    }
    assert dict(uploads.files.select("file_name", "status").collect()) == expected
    assert uploads.records.count() == 4
