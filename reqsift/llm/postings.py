"""Find keys shared by multiple texts when most keys occur in only one."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reqsift.functions.batches import iter_text_slices
from reqsift.llm.words import combine_hashes, run_starts

# Number of postings a task buffers before packing, and the approximate size of an in-memory shard.
_POSTING_BATCH_SIZE = 1 << 18

Postings = Mapping[str, np.ndarray]


def find_shared_postings(
    texts: DataFrame,
    extractor_factory: Callable[[], Callable[[pa.RecordBatch], Postings]],
    estimated_postings: int,
    payload: Mapping[str, str] | None = None,
    prune: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return the postings (``key``, ``tag`` and payload) whose key occurs under multiple tags.

    ``texts`` has a ``text`` and a 64-bit ``tag`` that is identical for duplicate rows. Each task
    calls ``extractor_factory`` once to get a function that extracts postings from a batch.
    ``payload`` maps additional columns to ``int`` or ``long``, and ``estimated_postings`` is the
    approximate total posting count. The result may contain duplicates.

    Postings are shuffled as packed binary per shard, and only shared ones are unpacked into rows.
    If a key is already shared within a batch, one representative posting goes to the key's shard
    and the rest are salted to avoid skew from hot keys. All of these are marked ``shared``.
    ``prune`` takes a shard's records and returns those to keep; it sees every posting for a key
    unless one of them is marked ``shared``.
    """
    columns = {"key": "long", "tag": "long", **(payload or {})}
    fields = [
        (name, {"int": "<i4", "long": "<i8"}[sql_type])
        for name, sql_type in columns.items()
    ]
    record_dtype = np.dtype([*fields, ("shared", "?")])
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(4 * parallelism, estimated_postings // _POSTING_BATCH_SIZE)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_postings, buffer = extractor_factory(), []
        for batch in batches:
            is_first = np.zeros(batch.num_rows, dtype=bool)
            is_first[np.unique(batch["tag"].to_numpy(), return_index=True)[1]] = True
            for row_slice in iter_text_slices(batch["text"]):
                buffer.append(
                    _to_records(
                        extract_postings(batch[row_slice].filter(is_first[row_slice])),
                        record_dtype,
                    )
                )
                if sum(map(len, buffer)) >= _POSTING_BATCH_SIZE:
                    yield _pack_by_shard(np.concatenate(buffer), n_shards)
                    buffer = []
        if any(map(len, buffer)):
            yield _pack_by_shard(np.concatenate(buffer), n_shards)

    def filter_shared(shard: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(shard["records"].to_pylist()), record_dtype)
        records = _sort_and_mark_records(prune(records) if prune else records)
        return pa.table({name: records[name][records["shared"]] for name in columns})

    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
    packed = texts.mapInArrow(pack_postings, "shard long, records binary")
    return packed.groupBy("shard").applyInArrow(filter_shared, schema)


def _to_records(postings: Postings, record_dtype: np.dtype) -> np.ndarray:
    records = np.zeros(len(postings["key"]), record_dtype)
    for name, values in postings.items():
        records[name] = values
    return records


def _sort_and_mark_records(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(records["key"]))
    is_new_key = run_starts(records["key"])
    shared_flags = records["shared"] | (run_starts(records["tag"]) & ~is_new_key)
    is_shared = np.logical_or.reduceat(shared_flags, np.flatnonzero(is_new_key))
    records["shared"] = is_shared[np.cumsum(is_new_key) - 1]
    return records


def _pack_by_shard(records: np.ndarray, n_shards: int) -> pa.RecordBatch:
    records = _sort_and_mark_records(records)
    is_salted = records["shared"] & ~run_starts(records["key"])
    shard_ids = (
        combine_hashes(records["key"], records["tag"] * is_salted) % n_shards
    ).astype(np.int64)
    order = np.argsort(shard_ids)
    starts = np.flatnonzero(run_starts(shard_ids[order]))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order))]
    packed_records = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"shard": shard_ids[order[starts]], "records": packed_records}
    )
