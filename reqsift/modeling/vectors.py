"""Logistic regression training on a column of ``pyspark.ml`` vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, transform, unwrap_udt

from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.modeling.encoding.matrix import SparseRows
from reqsift.modeling.entries import build_output_schema
from reqsift.modeling.folds import ALL_ROWS, with_default_fold
from reqsift.modeling.solvers.lbfgs import LbfgsSearch
from reqsift.modeling.solvers.newton import NewtonSearch, is_narrow
from reqsift.modeling.solvers.passes import Examples, minimize
from reqsift.modeling.solvers.problem import Fit, Problem
from reqsift.session import store
from reqsift.settings import ClassifierSettings

_ENTRY = np.dtype([("index", "<i4"), ("value", "<f8")])


def fit_vectors(
    dataset: DataFrame, settings: ClassifierSettings
) -> tuple[Fit, np.ndarray]:
    """Fit ``true_label`` on dense or sparse ``features``. The last coefficient is the intercept."""
    vector = unwrap_udt("features")
    dense_indexes = transform(vector["values"], lambda _, i: i)
    df = dataset.select(
        "true_label",
        coalesce(vector["size"], F.size(vector["values"])).alias("size"),
        coalesce(vector["indices"], dense_indexes).alias("indexes"),
        vector["values"].alias("values"),
    )
    schema = build_output_schema(
        df, ["true_label", "size"], "one_hot_from int, amounts binary"
    )
    packed = store(df.mapInArrow(lambda batches: map(_pack, batches), schema))
    aggs = count("*"), F.max("one_hot_from"), F.min("size"), F.max("size")
    stats = {
        label: vals
        for label, *vals in packed.groupBy("true_label").agg(*aggs).collect()
    }
    if stats.keys() != {BENIGN, ATTACK}:
        raise ValueError(
            "Training needs both benign requests and attacks, and no other label"
        )
    counts, one_hot_starts, min_sizes, max_sizes = zip(stats[BENIGN], stats[ATTACK])
    if min(min_sizes) != (size := max(max_sizes)):
        raise ValueError("All feature vectors must have the same size")
    problem = Problem(
        0, ALL_ROWS, size + 1, size - max(one_hot_starts), counts, settings
    )
    weight = lit(1).cast("long").alias("copies")
    train_df = with_default_fold(
        packed.select(col("true_label").cast("int"), "amounts", weight)
    )
    solver = NewtonSearch(problem) if is_narrow(problem) else LbfgsSearch(problem)
    return minimize(Examples(train_df, lambda _: _unpack), [solver])[0]


def _pack(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise each vector to binary, appending an intercept entry.

    From index ``one_hot_from`` onwards, the features are all zero except for at most one 1.
    """
    row_ends = np.cumsum(batch["values"].value_lengths().to_numpy())
    indexes, values = (
        batch[name].flatten().to_numpy() for name in ("indexes", "values")
    )
    if not np.isfinite(values).all():
        raise ValueError("Feature values must be finite")
    entries = np.empty(len(values) + len(row_ends), _ENTRY)
    entries["index"] = np.insert(indexes, row_ends, batch["size"].to_numpy())
    entries["value"] = np.insert(values, row_ends, 1.0)
    indptr = np.append(0, row_ends + np.arange(1, len(row_ends) + 1))
    next_index = entries["index"] + 1
    last_pos = indptr[1:] - 2
    next_index[last_pos + 1] = next_index[last_pos[entries["value"][last_pos] == 1]] = 0
    byte_offsets = (indptr * _ENTRY.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(entries)]
    return (
        batch.select(["true_label", "size"])
        .append_column(
            "one_hot_from", pa.array(np.maximum.reduceat(next_index, indptr[:-1]))
        )
        .append_column(
            "amounts", pa.Array.from_buffers(pa.binary(), len(row_ends), buffers)
        )
    )


def _unpack(packed: pa.Array) -> SparseRows:
    rows = packed.to_pylist()
    entries = np.frombuffer(b"".join(rows), _ENTRY)
    indptr = np.cumsum([0, *map(len, rows)]) // _ENTRY.itemsize
    return SparseRows(indptr, entries["index"].astype(np.intp), entries["value"].copy())
