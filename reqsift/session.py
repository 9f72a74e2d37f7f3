"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reqsift.sources.outputs import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTING = "spark.reqsift.scratchName"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Text stages cost far more per byte than a plain scan, so small inputs should still
    # be spread over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("reqsift").config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reqsift-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/reqsift-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet, for wide tables that benefit from column pruning."""
    spark = rows.sparkSession
    scratch_name = spark.conf.get(_SCRATCH_SETTING, "reqsift-stored")
    return write_table(
        rows, f"{get_shared_dir(spark)}/{scratch_name}/{uuid.uuid4().hex}"
    )


@contextmanager
def removing_stored_tables(spark: SparkSession) -> Iterator[SparkSession]:
    """Delete this block's ``store`` tables on normal exit. Write all outputs before exiting."""
    scratch_name = f"reqsift-{uuid.uuid4().hex}"
    spark.conf.set(_SCRATCH_SETTING, scratch_name)
    try:
        yield spark
    finally:
        spark.conf.unset(_SCRATCH_SETTING)
    write_table(spark.range(0), f"{get_shared_dir(spark)}/{scratch_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of the block, keeping their lineage for recovery."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan or materialized table across all cores if it has too few partitions.

    A large table already has enough partitions and is returned unchanged. To avoid skew,
    ``key`` must have only a few rows per value.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
