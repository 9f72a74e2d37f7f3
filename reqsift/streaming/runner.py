"""Shared streaming utilities for query startup, checkpoint recovery and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reqsift.session import cached

# Duplicates can arrive arbitrarily late, so state never expires. Keep it on disk in RocksDB with
# changelog checkpointing; Spark's default state store would hold it all on the executor heaps.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents streams started from different threads from unsetting each other's state store config.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available input and stops; rerunning the job with the
    same output directory resumes from its checkpoint. With an ``interval`` such as
    ``"1 minute"`` it keeps running on a processing-time trigger instead.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@contextmanager
def _with_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store config keys while a stream starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, settings: Pace
) -> None:
    """Run a streaming query until it terminates, checkpointing under ``output_dir``."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with _STREAM_START_LOCK, _with_state_store_defaults(spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    writer: DataStreamWriter, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch, cached for reuse, and its 1-based batch number.

    After a restart the last batch may be replayed with the same number, so ``write_batch`` must
    be idempotent, overwriting any previous output for that number.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Consume the whole batch so that every partition commits its state.
            batch_df.count()
            write_batch(batch_df, batch_id + 1)

    return writer.foreachBatch(process_batch)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` with no watermark; the state store holds only the keys.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated
    before the shuffle to reduce skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
