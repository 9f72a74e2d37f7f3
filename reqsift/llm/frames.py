"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reqsift.functions.batches import iter_text_slices
from reqsift.llm.words import run_starts
from reqsift.session import resolve_output_dir
from reqsift.sources.outputs import write_table

NULL_ID_SENTINEL = 2**63 - 1

# While writing a step, optimise skewed joins even at the cost of an extra shuffle. Once the step
# is in shared storage, clean up its shuffle files so they do not accumulate across steps.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SETTINGS_LOCK = Lock()
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def whole_text(name: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Return the document join and sort key: ``doc_id`` (nulls last) and a hash of the text."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("doc_id"), xxhash64(whole_text()).alias("text_hash"))


def digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of a text, for use in equality comparisons."""
    return unhex(md5(text))


def drop_replaced_columns(
    df: DataFrame, source: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    """Drop from ``df`` the columns of ``source`` that ``result_cols`` replace."""
    return df.drop(
        *(source[name] for name in source.columns if name.lower() in result_cols)
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join documents to a materialised table with at most one row per ``document`` key."""
    join_key = f"key_{uuid.uuid4().hex}"
    result_cols = [name for name in results.columns if name != "document"]
    keyed = documents.withColumn(join_key, document_key()).drop(*result_cols)
    # Results grow with the corpus, so use a sort-merge join instead of a broadcast.
    results = results.withColumnRenamed("document", join_key).hint("merge")
    return keyed.join(results, join_key, "left").drop(join_key)


def broadcast_object(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object together with its class, and return a function that loads it.

    Executors do not need this package installed. Arrays are loaded zero-copy and are read-only.
    """
    buffers = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    broadcast = spark.sparkContext.broadcast([pickled, *map(bytes, buffers)])
    return lambda: cloudpickle.loads(broadcast.value[0], buffers=broadcast.value[1:])


def add_text_batch_columns(
    df: DataFrame,
    text: Column,
    schema: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], Mapping[str, Any]]],
) -> DataFrame:
    """Add the columns in ``schema``, computed from batches of texts without a shuffle.

    Each task calls ``make_batch_fn`` once to get a function that maps texts to columns by name.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for chunk in iter_text_slices(texts):
                results = batch_fn(texts[chunk])
                columns = [
                    pa.array(results[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    return drop_replaced_columns(
        df.select("*", inline(array(compute_columns(text)))), df, struct_type.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    schema: str,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Apply a function to sorted groups of bounded size, passing many complete groups per call.

    ``batch_fn`` receives a batch and its group boundary offsets. The keys must be numeric.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            starts = np.flatnonzero(
                run_starts(*(batch[key].to_numpy() for key in keys))
            )
            carryover = [batch.slice(start) for start in starts[-1:]]
            if len(starts) > 1:
                yield batch_fn(batch.slice(0, starts[-1]), starts)
        for batch in carryover:
            yield batch_fn(batch, np.array([0, batch.num_rows]))

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return partitioned.mapInArrow(process_partition, schema)


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the step settings, restoring the originals when the last concurrent step finishes."""
    with _SETTINGS_LOCK:
        _running_steps[spark] += 1
        _original_settings.setdefault(
            spark, {name: spark.conf.get(name) for name in _STEP_SETTINGS}
        )
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)


class Steps:
    """Checkpoint an operator's intermediate tables to a new directory in shared storage.

    Saved steps survive executor loss, and joins between them can use skew join optimisation.
    They are deleted when the context exits successfully; tables written with ``result`` are kept.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = resolve_output_dir(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            write_table(self._spark.range(0), self._folder)

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write a step and return the stored copy, overwriting any step with the same name."""
        return self._write(df, f"{self._folder}/{name or uuid.uuid4().hex}")

    def discard(self, *names: str) -> None:
        """Free the storage used by named steps that are no longer needed."""
        for name in names:
            self.save(self._spark.range(0), name)

    def result(self, df: DataFrame) -> DataFrame:
        """Write a table that the operator's returned DataFrame will read."""
        return self._write(df, resolve_output_dir(self._spark))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with _apply_step_settings(self._spark):
            return write_table(df, path)
