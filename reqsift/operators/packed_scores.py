"""Exact metrics for a few runs that each score a whole table, as in a hyperparameter search.

Tasks sort their scores and pack them into binary chunks. The chunks are split at shared range
boundaries, so each task gets one slice of a run's scores plus the per-class counts above it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from reqsift.functions.labels import ATTACK, BENIGN
from reqsift.functions.metrics import OUTCOMES, ratio
from reqsift.operators.evaluation import SCORE_METRICS, evaluate, with_metrics
from reqsift.session import materialize

# Approximate sort buffer size per task, and the sampling interval for choosing slice boundaries.
_SCORES_IN_HAND = 1 << 20
_SCORES_PER_MARK = 1 << 10

_SCORE_COUNTS_DTYPE = np.dtype(
    [("score", "<f8"), ("benign", "<i8"), ("attacks", "<i8")]
)
_CHUNK_SCHEMA = "run_id long, scores binary, marks array<double>, tn long, fp long, fn long, tp long"
_SLICE_FRAGMENT_SCHEMA = (
    "run_id long, slice long, scores binary, benign long, attacks long"
)
_PARTIAL_SUMS_SCHEMA = "run_id long, pairs double, precisions double, likelihood double"


def evaluate_large_runs(predictions: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the ``evaluate`` metrics per ``run_id``, weighting predictions by ``copies``."""
    if SCORE_METRICS.isdisjoint(metrics):
        return evaluate(predictions, ["run_id"], metrics, "copies")
    projected = predictions.select("run_id", "y_true", "y_pred", "y_score", "copies")
    chunks = materialize(projected.mapInArrow(_pack_score_chunks, _CHUNK_SCHEMA))
    slice_sums = (
        _pieces(chunks)
        .groupBy("run_id", "slice")
        .applyInArrow(_compute_slice_sums, _PARTIAL_SUMS_SCHEMA)
    )
    partials = chunks.select("run_id", *OUTCOMES).unionByName(
        slice_sums, allowMissingColumns=True
    )
    totals = partials.groupBy("run_id").agg(
        *(F.sum(c).alias(c) for c in partials.columns[1:])
    )
    benign = col("tn") + col("fp")
    attacks = col("fn") + col("tp")
    score_metrics = {
        "roc_auc": try_divide("pairs", benign.cast("double") * attacks),
        "average_precision": ratio(col("precisions"), attacks),
        "neg_log_loss": col("likelihood") / (benign + attacks),
    }
    return with_metrics(totals.withColumns(score_metrics), ["run_id"], metrics)


def _aggregate_score_counts(
    scores: np.ndarray, benign: np.ndarray, attacks: np.ndarray
) -> np.ndarray:
    """Sum the class counts per distinct score, in descending score order."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    counts = np.empty(len(unique_scores), _SCORE_COUNTS_DTYPE)
    counts["score"] = unique_scores
    counts["benign"], counts["attacks"] = (
        np.bincount(inverse, n) for n in (benign, attacks)
    )
    return counts[::-1].copy()


def _pack_score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pack_by_run(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_ids, *columns = (
            column.to_numpy() for column in pa.concat_batches(buffer).columns
        )
        order = np.argsort(run_ids, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(run_ids[order])) + 1):
            y_true, y_pred, scores, weights = (column[indices] for column in columns)
            counts = _aggregate_score_counts(
                scores, weights * (y_true == BENIGN), weights * (y_true == ATTACK)
            )
            sample = counts["score"][::_SCORES_PER_MARK].tolist()
            chunk = {
                "run_id": int(run_ids[indices[0]]),
                "scores": counts.tobytes(),
                "marks": sample,
            }
            for name, (label, prediction) in OUTCOMES.items():
                chunk[name] = int(
                    weights[(y_true == label) & (y_pred == prediction)].sum()
                )
            yield pa.RecordBatch.from_pylist([chunk])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SCORES_IN_HAND:
            yield from pack_by_run(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield from pack_by_run(buffer)


def _pieces(chunks: DataFrame) -> DataFrame:
    """Split each chunk by slice, adding its ``benign`` and ``attacks`` counts above that slice."""
    samples = chunks.select("run_id", explode("marks").alias("mark"))
    max_samples = (
        samples.groupBy("run_id").count().agg(zeroifnull(F.max("count"))).first()[0]
    )
    quantiles = np.linspace(
        1, 0, max_samples * _SCORES_PER_MARK // _SCORES_IN_HAND + 2
    )[1:-1].tolist()
    bounds = {}
    if quantiles:
        bounds = dict(
            samples.groupBy("run_id")
            .agg(percentile_approx("mark", quantiles))
            .collect()
        )

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, packed in (row for batch in batches for row in zip(*batch.columns)):
            counts = np.frombuffer(packed.as_buffer(), _SCORE_COUNTS_DTYPE)
            splits = np.searchsorted(
                -counts["score"], np.negative(bounds.get(run_id.as_py(), []))
            )
            starts = np.append(0, splits)
            fragments = {
                "run_id": np.full(len(starts), run_id.as_py()),
                "slice": np.arange(len(starts)),
                "scores": [
                    counts[a:b].tobytes() for a, b in pairwise([*starts, len(counts)])
                ],
            }
            offsets = {
                n: np.append(0, np.cumsum(counts[n]))[starts]
                for n in ("benign", "attacks")
            }
            yield pa.record_batch(fragments | offsets)

    return chunks.select("run_id", "scores").mapInArrow(
        split_chunks, _SLICE_FRAGMENT_SCHEMA
    )


def _compute_slice_sums(pieces: pa.Table) -> pa.Table:
    """Compute one slice's partial sums of concordant pairs, precision and log-likelihood."""
    merged = np.frombuffer(b"".join(pieces["scores"].to_pylist()), _SCORE_COUNTS_DTYPE)
    counts = _aggregate_score_counts(
        *(merged[name] for name in _SCORE_COUNTS_DTYPE.names)
    )
    scores, benign, attacks = (
        counts[name].astype(float) for name in _SCORE_COUNTS_DTYPE.names
    )
    running_benign = pieces["benign"].to_numpy().sum() + np.cumsum(benign)
    running_attacks = pieces["attacks"].to_numpy().sum() + np.cumsum(attacks)
    log_p_attack, log_p_benign = np.log(
        np.maximum([scores, 1 - scores], sys.float_info.epsilon)
    )
    return pa.table(
        {
            "run_id": pieces["run_id"][:1],
            "pairs": [np.sum(benign * (running_attacks - attacks / 2))],
            "precisions": [
                np.sum(attacks * running_attacks / (running_attacks + running_benign))
            ],
            "likelihood": [np.sum(attacks * log_p_attack + benign * log_p_benign)],
        }
    )
