"""Exactly-once appends and updates to plain Parquet tables, keyed by batch ID.

After an interruption, the last batch must be replayed with the same ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reqsift.sources.file_system import count_paths, is_finished
from reqsift.sources.outputs import replace_partitions, write_table


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write a batch to the table's ``batch=<id>`` partition."""
    write_table(rows, f"{path}/batch={batch}")


def count_committed_batches(spark: SparkSession, path: str) -> int:
    """Count the batches written by ``append_batch`` that have a ``_SUCCESS`` marker."""
    return count_paths(spark, f"{path}/batch=*/_SUCCESS")


def update_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    batch: int,
    update: Callable[[DataFrame], DataFrame],
    gather: bool = True,
) -> None:
    """Overwrite the partitions affected by a batch, in a table partitioned by its last column.

    ``update`` takes the existing table and returns all rows of the affected partitions. These
    are fully staged first, so a replayed batch resumes from staging and is never applied twice.
    ``gather`` rebalances rows by the partition column; disable it if they are already co-located.
    """
    existing = read_partitions(spark, path, schema)
    staging_path = f"{path}_pending"
    if not (
        is_finished(spark, staging_path)
        and count_paths(spark, f"{staging_path}/batch={batch}")
    ):
        updated = update(existing).select(*existing.columns)
        if gather:
            updated = updated.hint("rebalance", existing.columns[-1])
        write_table(updated.withColumn("batch", lit(batch)), staging_path, ["batch"])
    updated = spark.read.schema(schema).parquet(staging_path).select(*existing.columns)
    replace_partitions(updated, path, existing.columns[-1])


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table, or return an empty DataFrame if it has no partitions yet."""
    if count_paths(spark, f"{path}/*=*"):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)
