"""Writers for tables and reports. Each output is a directory written in overwrite mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reqsift.validation import require_columns

# RFC 4180 quoting, preserving leading and trailing whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Regardless of session config, overwrite all partitions, including those with no new rows,
# and write the ``_SUCCESS`` marker that ``is_finished`` checks for.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS)
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back so downstream steps do not recompute it."""
    _build_overwrite_writer(rows, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, committing once all are written."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def publish_table(rows: DataFrame, path: str) -> None:
    """Overwrite a table, keeping the previous version readable if the write is interrupted.

    The table has a single partition, ``state=current``. Empty input leaves it unchanged.
    """
    replace_partitions(rows.withColumn("state", lit("current")), path, "state")


def write_json(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one JSON object per row, including null fields."""
    _build_overwrite_writer(rows, partition_by).json(path, ignoreNullFields=False)


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header. Empty partitions get no directory."""
    _build_overwrite_writer(rows, partition_by).csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv``. Fail if a column in ``schema`` is missing."""
    expected = StructType.fromDDL(schema)
    rows = spark.read.csv(
        path, expected, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    if not rows.inputFiles():
        return rows
    actual = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)
    require_columns(actual, expected.names, path)
    read_schema = StructType(
        [
            expected[field.name] if field.name in expected.names else field
            for field in actual.schema
        ]
    )
    rows = spark.read.csv(
        path, read_schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return rows.select(*expected.names)
