"""Feature encoding for feature tables of any size, using a join that salts frequent features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    explode_outer,
    inline_outer,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from reqsift.functions.metrics import ratio
from reqsift.modeling.entries import (
    METHOD_PREFIX,
    TERM_PREFIX,
    batch_entries,
    select_entry_input,
    has_prefix,
    build_output_schema,
)
from reqsift.operators.lookups import SaltedRows
from reqsift.settings import FeatureSettings


class JoinEncoder:
    """Join-based counterpart of ``BroadcastEncoder`` that keeps the feature table distributed."""

    def __init__(self, weights: DataFrame, settings: FeatureSettings) -> None:
        self._weights = weights
        self._settings = settings

    def values(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        feature_values = self.indexed_values(requests, keep_cols[0])
        output_cols = ("feature", "amount", "value", "coefficient", "model_id")
        return _join_passthrough_columns(
            requests, keep_cols, feature_values.select(keep_cols[0], *output_cols)
        )

    def vectors(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        weights = transform("entries", _feature_value).alias("weights")
        indexes = col("entries.feature_index").alias("indexes")
        grouped = self._in_order(
            self._known_entries(requests, keep_cols[0]), keep_cols[0]
        )
        return _join_passthrough_columns(
            requests,
            keep_cols,
            grouped.select(keep_cols[0], "model_id", indexes, weights),
        )

    def margins(
        self,
        requests: DataFrame,
        keep_cols: Sequence[str],
        folds: Mapping[int, int] | None = None,
    ) -> DataFrame:
        margin = _array_sum(
            transform(
                "entries", lambda entry: _feature_value(entry) * entry["coefficient"]
            )
        )
        grouped = self._in_order(
            self._known_entries(requests, keep_cols[0], folds), keep_cols[0]
        )
        return _join_passthrough_columns(
            requests,
            keep_cols,
            grouped.select(keep_cols[0], "model_id", margin.alias("margin")),
        )

    def coverage(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        term_count = F.sum(
            when(has_prefix(TERM_PREFIX), col("amount")).otherwise(0)
        ).cast("long")
        known_method = bool_or(has_prefix(METHOD_PREFIX)).alias("known_method")
        grouped = self._known_entries(requests, keep_cols[0]).groupBy(
            keep_cols[0], "model_id"
        )
        return _join_passthrough_columns(
            requests,
            keep_cols,
            grouped.agg(term_count.alias("known_terms"), known_method),
        )

    def indexed_values(self, requests: DataFrame, id_col: str) -> DataFrame:
        """Compute the ``value`` for each request and matching row of the feature table."""
        entries_with_values = transform(
            "entries", lambda entry: entry.withField("value", _feature_value(entry))
        )
        grouped = self._in_order(self._known_entries(requests, id_col), id_col)
        return grouped.select(id_col, "model_id", inline_outer(entries_with_values))

    @staticmethod
    def _in_order(entries: DataFrame, id_col: str) -> DataFrame:
        """Collect the sorted ``entries`` and their L2 ``norm`` per request and model.

        Shuffle order is non-deterministic. Sorting ensures that identical requests produce
        bitwise-identical floating-point sums.
        """
        entry = struct(
            "feature_index", "feature", "amount", "idf", "factor", "coefficient"
        )
        sorted_entries = sort_array(collect_list(entry)).alias("entries")
        squares = transform(
            "entries", lambda entry: (entry["amount"] * entry["idf"]) ** 2
        )
        grouped = entries.groupBy(id_col, "model_id").agg(sorted_entries)
        # Wrap the norm in a generator expression so Spark does not recompute it for each entry.
        return grouped.withColumn(
            "norm", explode_outer(array(sqrt(_array_sum(squares))))
        )

    def _known_entries(
        self, requests: DataFrame, id_col: str, folds: Mapping[int, int] | None = None
    ) -> DataFrame:
        settings = self._settings
        weights = self._weights
        extra_join_keys = []
        if folds is not None:
            model_ids = lit(list(folds)).cast("array<long>")
            fold_by_model = map_from_arrays(model_ids, lit(list(folds.values())))
            weights = weights.withColumn("fold", fold_by_model[col("model_id")])
            extra_join_keys = ["fold"]
        keep_cols = [id_col, *extra_join_keys]

        def explode_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for passthrough, term_counts in batch_entries(batches, keep_cols, settings):
                arrays = [
                    term_counts.terms.take(term_counts.columns),
                    term_counts.counts,
                ]
                yield pa.record_batch(
                    [*passthrough.take(term_counts.rows).columns, *arrays],
                    names=schema.names,
                )

        schema = build_output_schema(
            requests, keep_cols, "feature string, amount double"
        )
        entries = select_entry_input(requests, keep_cols, settings).mapInArrow(
            explode_entries, schema
        )
        return SaltedRows(
            entries, ["feature", *extra_join_keys], spread_by=id_col
        ).join(weights)


def _feature_value(entry: Column) -> Column:
    return (
        ratio(entry["amount"] * entry["idf"], col("norm"))
        + entry["amount"] * entry["factor"]
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _join_passthrough_columns(
    requests: DataFrame, keep_cols: Sequence[str], results: DataFrame
) -> DataFrame:
    """Join ``keep_cols`` onto the results, using the first (the request ID) as the join key."""
    if len(keep_cols) == 1:
        return results
    return requests.select(*keep_cols).join(results.hint("merge"), keep_cols[0])
