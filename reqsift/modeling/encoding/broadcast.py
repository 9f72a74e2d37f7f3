"""Feature encoding with a broadcast feature table. Requires no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reqsift.functions.batches import TextIndex
from reqsift.functions.terms import extract_stems
from reqsift.modeling.encoding.matrix import FeatureMatrix, ModelFields, Unpack
from reqsift.modeling.entries import (
    METHOD_PREFIX,
    TERM_PREFIX,
    batch_entries,
    block_number,
    select_entry_input,
    has_prefix,
    build_output_schema,
)
from reqsift.settings import FeatureSettings


def _compute_values(
    kept: pa.RecordBatch, matrix: FeatureMatrix, model: ModelFields
) -> list[Any]:
    return [
        *kept.take(matrix.rows).columns,
        matrix.names.take(matrix.columns),
        matrix.amounts,
        matrix.values(model),
        matrix.lookup(model, "coefficient"),
    ]


def _compute_vectors(
    kept: pa.RecordBatch, matrix: FeatureMatrix, model: ModelFields
) -> list[Any]:
    offsets, indexes, values = matrix.vectors(model)
    flat_arrays = (indexes.astype(np.int32), values)
    return [
        *kept.columns,
        *(pa.ListArray.from_arrays(offsets, array) for array in flat_arrays),
    ]


def _compute_margins(
    kept: pa.RecordBatch, matrix: FeatureMatrix, model: ModelFields
) -> list[Any]:
    contributions = matrix.values(model) * matrix.lookup(model, "coefficient")
    return [*kept.columns, matrix.row_sums(contributions)]


def _compute_coverage(
    kept: pa.RecordBatch, matrix: FeatureMatrix, model: ModelFields
) -> list[Any]:
    term_counts = matrix.row_sums(matrix.amounts * matrix.lookup(model, "is_term"))
    method_counts = matrix.row_sums(matrix.lookup(model, "is_method"))
    return [*kept.columns, term_counts.astype(np.int64), method_counts > 0]


class BroadcastEncoder:
    """Encodes requests using a feature table already verified to fit in executor memory."""

    def __init__(self, weights: DataFrame, settings: FeatureSettings) -> None:
        derived_cols = {
            "block": block_number(),
            "is_known": lit(True),
            "has_factor": col("factor") != 0,
            "is_term": has_prefix(TERM_PREFIX),
            "is_method": has_prefix(METHOD_PREFIX),
        }
        sort_keys = [("block", "ascending"), ("feature", "ascending")]
        table = weights.withColumns(derived_cols).toArrow().sort_by(sort_keys)
        names = table["feature"].cast(pa.string()).unique()
        column_indexes = pc.index_in(table["feature"], names)
        table = table.drop_columns(["block", "feature"]).append_column(
            "column", column_indexes
        )
        model_tables = {
            model_id: table.filter(pc.equal(table["model_id"], model_id))
            for model_id in table["model_id"].unique().to_pylist()
        }
        terms = names.filter(pc.starts_with(names, TERM_PREFIX))
        stems = extract_stems(
            pc.utf8_slice_codeunits(terms, len(TERM_PREFIX)), settings.text
        )
        self._settings = settings
        self._name_count = len(names)
        self._shared = weights.sparkSession.sparkContext.broadcast(
            (names, stems, model_tables)
        )

    def values(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``amount``, ``value`` and ``coefficient`` per request, model and known feature."""
        output_ddl = "feature string, amount double, value double, coefficient double"
        return self._apply(requests, keep_cols, output_ddl, _compute_values)

    def vectors(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ascending feature ``indexes`` and their ``weights`` per request and model."""
        return self._apply(
            requests,
            keep_cols,
            "indexes array<int>, weights array<double>",
            _compute_vectors,
        )

    def margins(
        self,
        requests: DataFrame,
        keep_cols: Sequence[str],
        folds: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Return the log-odds of attack as ``margin`` per request and model.

        If given, ``folds`` maps each model to the only fold it scores, and ``keep_cols`` must
        include ``fold``.
        """
        return self._apply(
            requests, keep_cols, "margin double", _compute_margins, folds
        )

    def coverage(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``known_terms`` occurrences and a ``known_method`` flag per request and model."""
        return self._apply(
            requests,
            keep_cols,
            "known_terms long, known_method boolean",
            _compute_coverage,
        )

    def packed(
        self, requests: DataFrame, keep_cols: Sequence[str]
    ) -> tuple[DataFrame, Callable[[int], Unpack]]:
        """Serialise the raw feature values for all models into a binary ``amounts`` column.

        Returns one row per request, along with a factory that tasks call with a model ID to get
        a function that decodes ``amounts`` into that model's vectors.
        """
        settings, broadcast = self._settings, self._shared
        column_dtype = np.min_scalar_type(self._name_count)
        entry_dtype = np.dtype([("column", column_dtype), ("amount", np.uint8)])

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, stems, _ = broadcast.value
            index = TextIndex(names)
            for passthrough, entries in batch_entries(
                batches, keep_cols, settings, stems
            ):
                amounts = FeatureMatrix.of(entries, names, index).pack(entry_dtype)
                yield passthrough.append_column("amounts", amounts)

        def make_unpacker(model_id: int) -> Unpack:
            names, _, model_tables = broadcast.value
            model = ModelFields(model_tables[model_id], len(names))
            return lambda amounts: FeatureMatrix.unpack(
                amounts, entry_dtype, names
            ).vectors(model)

        schema = build_output_schema(requests, keep_cols, "amounts binary")
        return (
            select_entry_input(requests, keep_cols, settings).mapInArrow(
                pack_batches, schema
            ),
            make_unpacker,
        )

    def _apply(
        self,
        requests: DataFrame,
        keep_cols: Sequence[str],
        output_ddl: str,
        compute_output: Callable[
            [pa.RecordBatch, FeatureMatrix, ModelFields], list[Any]
        ],
        folds: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Build one feature matrix per batch slice and call ``compute_output`` for each model."""
        settings, broadcast = self._settings, self._shared
        schema = build_output_schema(
            requests, keep_cols, f"{output_ddl}, model_id long"
        )
        output_names = schema.names

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            names, stems, model_tables = broadcast.value
            index = TextIndex(names)
            models = {
                model_id: ModelFields(table, len(names))
                for model_id, table in model_tables.items()
            }
            for passthrough, entries in batch_entries(
                batches, keep_cols, settings, stems
            ):
                full_matrix = FeatureMatrix.of(entries, names, index)
                for model_id, model in models.items():
                    rows, matrix = passthrough, full_matrix
                    if folds is not None:
                        fold_mask = passthrough["fold"].to_numpy() == folds[model_id]
                        rows = passthrough.filter(fold_mask)
                        matrix = full_matrix.of_rows(fold_mask)
                    arrays = compute_output(rows, matrix.known_to(model), model)
                    model_ids = np.full(len(arrays[0]), model_id)
                    yield pa.record_batch([*arrays, model_ids], names=output_names)

        return select_entry_input(requests, keep_cols, settings).mapInArrow(
            encode_batches, schema
        )
