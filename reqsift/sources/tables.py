"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables that grow by appending files and can therefore be streamed.
STREAM_SCHEMAS = {
    "http_requests": (
        "row_id bigint, label string, method string, url string, content string, "
        "classification string, host string, user_agent string, cookie string, "
        "content_type string"
    ),
    "request_files": "file_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "live_requests": (
        "request_id bigint, received_at timestamp, logged_at timestamp, host string, "
        "method string, url string, content string"
    ),
    "scored_requests": "run_id bigint, row_id bigint, y_true int, y_pred int, y_score double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``<name>.parquet`` as a stream that processes each file once."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
