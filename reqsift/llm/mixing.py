"""Sample a corpus to match target token proportions by source, language and topic."""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from reqsift.llm.frames import Steps, add_text_batch_columns, document_key, whole_text
from reqsift.llm.words import ALPHANUMERIC_TABLE, Words
from reqsift.validation import require_columns

# Maps each column to the relative weights of its values. With a mapping, null and unlisted values
# form one extra category, weighted by the None key (0 if absent). A DataFrame has one ``value``,
# ``weight`` row per value and supports any cardinality; unlisted values get weight 0.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]

# Limits on the number of cells (category combinations) and the total size of their names for raking
# on the driver and broadcasting the rates. Above either limit, raking and the join are distributed.
MAX_CELLS = 1 << 20
MAX_NAME_BYTES = 4 << 20
_TARGET_COLUMNS = ["value", "weight"]
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_SCALING_FACTOR = 1e100
_INVALID_WEIGHTS_MESSAGE = (
    "Weights cannot be negative, and some tokens must have a positive one"
)
_MIN_CONTENT_WORD_BYTES = 5


class RakingResult(NamedTuple):
    """Per-cell sampling rates and the worst dimension's error as a fraction of the token budget."""

    rates: np.ndarray
    miss: float


def with_tokens_and_topic(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a hash-based ``topic`` to an unlabeled corpus.

    Words of five or more bytes are hashed into topic buckets and the most frequent bucket is
    chosen, so documents with similar vocabulary share a topic. Ties and texts without such words
    resolve to the lowest topic ID.
    """
    require_columns(documents, ["text"], "the documents")

    def compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        buckets = words.rows * topics + (words.hashes % topics).view(np.int64)
        buckets = buckets[words.ends - words.starts >= _MIN_CONTENT_WORD_BYTES]
        topic_counts = np.bincount(buckets, minlength=len(texts) * topics).reshape(
            -1, topics
        )
        return {"n_tokens": words.counts, "topic": topic_counts.argmax(axis=1)}

    return add_text_batch_columns(
        documents, whole_text(), "n_tokens long, topic long", lambda: compute_features
    )


def token_totals(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``n_tokens`` by ``columns``. The result can replace the documents when fitting rates."""
    require_columns(documents, [*columns, "n_tokens"], "the documents")
    return documents.groupBy(*columns).agg(F.sum(_tokens()).alias("n_tokens"))


def tempered_weights(totals: DataFrame, column: str, exponent: float) -> DataFrame:
    """Compute temperature sampling weights by raising each value's token count to ``exponent``.

    An exponent of 1 preserves the proportions and 0 makes them uniform. Every ``value`` with
    tokens, including null, gets its own ``weight``.
    """
    value = col(column).cast("string").alias("value")
    tokens = (
        totals.groupBy(value).agg(F.sum(_tokens()).alias("tokens")).filter("tokens > 0")
    )
    return tokens.select("value", F.pow("tokens", lit(exponent)).alias("weight"))


def mix_to_targets(
    documents: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    seed: int = 0,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to each document.

    In expectation, the sample contains ``token_share`` of all ``n_tokens`` and meets every
    column's targets at once. Sampling is without replacement: targets that exceed a category's
    available tokens are approximated by raking, with a warning. The weight of a category without
    tokens is redistributed to the others. Documents with null or zero tokens have probability 0.

    The random draw depends only on the seed, ID and text, so it is stable across retries and
    duplicate rows. Text is not shuffled unless the rate table is too large to broadcast. Pass
    precomputed ``token_totals`` as ``totals`` to save one scan.
    """
    require_columns(
        documents, ["doc_id", "text", "n_tokens", *targets], "the documents"
    )
    if not targets or not 0 < token_share <= 1:
        raise ValueError("Mixing needs a target, and a token share in (0, 1]")
    cell = array(*(_category(column, target) for column, target in targets.items()))
    with Steps(documents.sparkSession) as steps:
        cells = steps.save(
            _add_target_weights(documents if totals is None else totals, cell, targets)
        )
        name_bytes = zeroifnull(F.sum(octet_length(array_join("cell", " ", ""))))
        n_cells, total_name_bytes = cells.agg(count("*"), name_bytes).first()
        if n_cells <= MAX_CELLS and total_name_bytes <= MAX_NAME_BYTES:
            rates, target_error = _rake_on_driver(cells, len(targets), token_share)
            rates = broadcast(rates)
        else:
            rates, target_error = rake_table(cells, len(targets), token_share, steps)
            rates = rates.hint("merge")
    if target_error > 1e-4:
        warnings.warn(
            f"A column's targets are missed by {target_error:.2%} of the sample",
            stacklevel=2,
        )
    # Compute the draw before the join so Spark can prune the text column if the caller drops it.
    draw_column = f"draw_{uuid.uuid4().hex}"
    uniform_draw = shiftrightunsigned(xxhash64(document_key(), lit(seed)), 11) / 2.0**53
    probability = when(_tokens() > 0, rates["rate"]).otherwise(0.0)
    return (
        documents.withColumn(draw_column, uniform_draw)
        .join(rates, cell == rates["cell"], "left")
        .withColumns(
            {"probability": probability, "selected": col(draw_column) < probability}
        )
        .drop(rates["cell"], rates["rate"], draw_column)
    )


def rake(
    tokens: np.ndarray,
    categories: np.ndarray,
    weights: Sequence[np.ndarray],
    token_share: float,
    max_sweeps: int = 1000,
) -> RakingResult:
    """Fit sampling rates, capped at 1, by iterative proportional fitting (raking).

    Cell ``i`` has ``tokens[i]`` tokens and belongs to category ``categories[d, i]`` of dimension
    ``d``. Each sweep scales the cells of every category in turn towards that category's target.
    """
    budget = token_share * tokens.sum()
    target_marginals = []
    if not budget:
        return RakingResult(np.zeros(len(tokens)), 0.0)
    for codes, weight in zip(categories, weights):
        active_weights = weight * (np.bincount(codes, minlength=len(weight)) > 0)
        if weight.min() < 0 or not active_weights.any():
            raise ValueError(_INVALID_WEIGHTS_MESSAGE)
        target_marginals.append(budget * active_weights / active_weights.sum())

    def compute_marginal(codes: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(
            codes, tokens * np.minimum(factors, 1), minlength=len(target)
        )

    factors = np.full(len(tokens), float(token_share))
    for _ in range(max_sweeps):
        previous_rates = np.minimum(factors, 1)
        for codes, target in zip(categories, target_marginals):
            marginal = compute_marginal(codes, target)
            factors *= np.divide(
                target, marginal, out=np.zeros_like(target), where=marginal > 0
            )[codes]
            # Rescale fully sampled categories, since larger factors cannot add more tokens.
            min_factors = np.full(len(target), np.inf)
            np.minimum.at(min_factors, codes[factors > 0], factors[factors > 0])
            factors = np.minimum(
                factors / np.maximum(min_factors, 1)[codes], _MAX_SCALING_FACTOR
            )
        if (
            np.abs(np.minimum(factors, 1) - previous_rates).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    diffs = (
        compute_marginal(codes, target) - target
        for codes, target in zip(categories, target_marginals)
    )
    errors = (max(diff[diff > 0].sum(), -diff[diff < 0].sum()) for diff in diffs)
    return RakingResult(np.minimum(factors, 1), max(errors) / budget)


def rake_table(
    cells: DataFrame,
    n_dimensions: int,
    token_share: float,
    steps: Steps,
    max_sweeps: int = 1000,
) -> tuple[DataFrame, float]:
    """Run a distributed ``rake`` and return the ``rate`` of each ``cell`` and the target error.

    Each input row has a ``tokens`` count, its categories in ``cell`` and their ``weights``.
    """
    budget = token_share * cells.agg(F.sum("tokens")).first()[0]
    # Single-element arrays make the join keys null-safe.
    categories = [F.slice("cell", dim + 1, 1) for dim in range(n_dimensions)]
    factor, target_marginals = col("factor"), []
    rate = least(factor, lit(1.0))
    for dim, category in enumerate(categories):
        weight = col("weights")[dim]
        active_weights = cells.groupBy(category).agg(F.min(weight).alias("weight"))
        min_weight, total_weight = active_weights.agg(
            F.min("weight"), F.sum("weight")
        ).first()
        if min_weight < 0 or not total_weight:
            raise ValueError(_INVALID_WEIGHTS_MESSAGE)
        target_marginals.append(budget * weight / total_weight)

    def compute_marginal(category: Column, target: Column) -> DataFrame:
        return cells.groupBy(category.alias("category")).agg(
            F.min(target).alias("goal"),
            F.sum(col("tokens") * rate).alias("reached"),
            F.min(when(factor > 0, factor)).alias("lowest"),
        )

    scale = expr("IF(reached > 0, goal / reached, 0)")
    scaled_factor = factor * scale / greatest(col("lowest") * scale, lit(1.0))
    cells = cells.withColumn("factor", lit(float(token_share)))
    step_names = cycle(["cells-0", "cells-1"])
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", rate)
        for category, target in zip(categories, target_marginals):
            joined = cells.join(
                compute_marginal(category, target), category == col("category")
            )
            joined = joined.withColumn(
                "factor", least(scaled_factor, lit(_MAX_SCALING_FACTOR))
            )
            cells = steps.save(joined.select(cells.columns), next(step_names))
        if (
            cells.agg(F.max(F.abs(rate - col("before")))).first()[0]
            < _CONVERGENCE_TOLERANCE
        ):
            break
    diff_sums = [
        expr(f"sum(greatest({diff}, 0))")
        for diff in ("reached - goal", "goal - reached")
    ]
    errors = (
        max(compute_marginal(category, target).agg(*diff_sums).first())
        for category, target in zip(categories, target_marginals)
    )
    return steps.result(cells.select("cell", rate.alias("rate"))), max(errors) / budget


def _add_target_weights(df: DataFrame, cell: Column, targets: Targets) -> DataFrame:
    cells = df.groupBy(cell.alias("cell")).agg(F.sum(_tokens()).alias("tokens"))
    cells = cells.filter("tokens > 0").withColumn(
        "weights", array().cast("array<double>")
    )
    for dim, target in enumerate(targets.values()):
        if isinstance(target, Mapping):
            values = pa.array(
                [name if name is None else str(name) for name in target], pa.string()
            )
            weights = np.array(list(target.values()), dtype=float)
            target = df.sparkSession.createDataFrame(
                pa.table([values, weights], _TARGET_COLUMNS)
            )
        require_columns(target, _TARGET_COLUMNS, "the targets")
        target = target.select(
            array(col("value").cast("string")).alias("category"), "weight"
        )
        weights = array_append("weights", zeroifnull(col("weight").cast("double")))
        cells = cells.join(
            target, F.slice("cell", dim + 1, 1) == col("category"), "left"
        )
        cells = cells.select("cell", "tokens", weights.alias("weights"))
    return cells


def _rake_on_driver(
    cells: DataFrame, n_dimensions: int, token_share: float
) -> tuple[DataFrame, float]:
    table = cells.toArrow()
    categories = np.zeros((n_dimensions, table.num_rows), dtype=np.int64)
    weights = []
    for dim, codes in enumerate(categories):
        values = pc.list_element(table["cell"].combine_chunks(), dim)
        codes[:] = pc.rank(values, tiebreaker="dense").to_numpy() - 1
        first_indices = np.unique(codes, return_index=True)[1]
        weights.append(pc.list_element(table["weights"], dim).to_numpy()[first_indices])
    order = np.lexsort(categories)
    result = rake(
        table["tokens"].to_numpy()[order], categories[:, order], weights, token_share
    )
    rate_table = pa.table({"cell": table["cell"].take(order), "rate": result.rates})
    rates = cells.sparkSession.createDataFrame(
        rate_table, "cell array<string>, rate double"
    )
    return rates, result.miss


def _tokens() -> Column:
    return greatest(col("n_tokens").cast("long"), lit(0))


def _category(column: str, target: Mapping[str | None, float] | DataFrame) -> Column:
    """Cast the column to string. If ``target`` is a mapping, unlisted values become null."""
    value = col(column).cast("string")
    if not isinstance(target, Mapping):
        return value
    return when(value.isin([str(name) for name in target if name is not None]), value)
