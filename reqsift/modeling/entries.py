"""Extraction of raw, named features from requests, before model weights are applied."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, substr, when
from pyspark.sql.types import StructType

from reqsift.functions.batches import iter_text_slices
from reqsift.functions.lexical import LEXICAL_FEATURES
from reqsift.functions.terms import (
    TermCounts,
    preprocess_text,
    count_terms,
    count_whole_terms,
)
from reqsift.operators.lexical import extract_lexical
from reqsift.settings import FeatureSettings

LEXICAL_PREFIX = "numeric__"
TERM_PREFIX = "tfidf__"
METHOD_PREFIX = "categorical__method_"
INTERCEPT = "intercept"

# Feature blocks in model input order, mapped to their feature name prefixes.
# The intercept is the coefficient of a final, constant feature with value 1.
BLOCKS = {
    "numeric": LEXICAL_PREFIX,
    "tfidf": TERM_PREFIX,
    "categorical": METHOD_PREFIX,
    "intercept": INTERCEPT,
}


def has_prefix(prefix: str) -> Column:
    """Return whether ``feature`` belongs to the block with this prefix."""
    return col("feature").startswith(prefix)


def strip_prefix(prefix: str) -> Column:
    """Strip the block prefix from ``feature``, leaving the term or HTTP method."""
    return substr("feature", lit(len(prefix) + 1))


def block_number() -> Column:
    """Return the index in ``BLOCKS`` of the block that ``feature`` belongs to."""
    return coalesce(
        *(when(has_prefix(p), index) for index, p in enumerate(BLOCKS.values()))
    )


def select_entry_input(
    requests: DataFrame, keep_cols: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Select the input columns required by ``batch_entries``."""
    if settings.use_lexical:
        passthrough_cols = list(dict.fromkeys([*keep_cols, "method", "raw_request"]))
        requests = extract_lexical(requests, passthrough_cols, settings.lexical)
    return requests.select(
        *keep_cols,
        preprocess_text(col("raw_request"), settings.text).alias("_text"),
        col("method").alias("_method"),
        *([array(*LEXICAL_FEATURES).alias("_lexical")] if settings.use_lexical else []),
    )


def build_output_schema(
    requests: DataFrame, keep_cols: Sequence[str], output_ddl: str
) -> StructType:
    """Build a schema of ``keep_cols`` followed by the fields declared in ``output_ddl``."""
    return StructType(
        [
            *(requests.schema[name] for name in keep_cols),
            *StructType.fromDDL(output_ddl),
        ]
    )


def batch_entries(
    batches: Iterator[pa.RecordBatch],
    keep_cols: Sequence[str],
    settings: FeatureSettings,
    stems: pa.Array | None = None,
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    """Yield ``keep_cols`` and the raw feature values of the requests in each batch slice."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["_text"]):
            blocks = list(_iter_feature_blocks(batch[row_slice], settings, stems))
            offsets = np.cumsum([0, *(len(block.terms) for _, block in blocks)])
            names = [
                pc.binary_join_element_wise(prefix, b.terms, "") for prefix, b in blocks
            ]
            entries = TermCounts(
                pa.concat_arrays(names),
                np.concatenate([block.rows for _, block in blocks]),
                np.concatenate(
                    [b.columns + offset for (_, b), offset in zip(blocks, offsets)]
                ),
                np.concatenate([block.counts for _, block in blocks], dtype=np.float64),
            )
            yield batch[row_slice].select(list(keep_cols)), entries


def _iter_feature_blocks(
    batch: pa.RecordBatch, settings: FeatureSettings, stems: pa.Array | None
) -> Iterator[tuple[str, TermCounts]]:
    if settings.use_lexical:
        coordinates = np.indices((batch.num_rows, len(LEXICAL_FEATURES))).reshape(2, -1)
        values = batch["_lexical"].flatten().to_numpy()
        yield LEXICAL_PREFIX, TermCounts(
            pa.array(LEXICAL_FEATURES), *coordinates, values
        )
    if stems is None or len(stems):
        for counts in count_terms(batch["_text"], settings.text, stems):
            yield TERM_PREFIX, counts
    yield METHOD_PREFIX, count_whole_terms(
        batch["_method"].cast(pa.string()), np.arange(batch.num_rows)
    )
    yield "", TermCounts.once_in_each(INTERCEPT, batch.num_rows)
