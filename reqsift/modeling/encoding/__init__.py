"""Encoders that apply the feature tables of one or more models to requests.

Terms are weighted by TF-IDF (count times idf) and L2-normalised per request. A lexical
feature is divided by its scale. The method and intercept features have the value 1.
Features that are unknown to a model are ignored.

A small enough table is broadcast to the executors and applied without a shuffle. A larger one,
such as the uncapped vocabulary of a very large dataset, is joined. Both encoders give the
same results. Their methods take a list of request columns to pass through,
the first of which must uniquely identify a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from reqsift.modeling.encoding.broadcast import BroadcastEncoder
from reqsift.modeling.encoding.joined import JoinEncoder
from reqsift.modeling.entries import TERM_PREFIX, has_prefix
from reqsift.operators.lookups import estimate_table_size
from reqsift.settings import FeatureSettings


def select_encoder(
    table: DataFrame, settings: FeatureSettings
) -> BroadcastEncoder | JoinEncoder:
    """Select the broadcast or join encoder based on the size of a materialised feature table.

    The encoders weight a term by its ``idf`` and any other feature by its
    ``factor``; whichever column does not apply is set to 0.
    """
    is_term = has_prefix(TERM_PREFIX)
    weights = estimate_table_size(
        table.select(
            col("model_id").cast("long"),
            "feature",
            "feature_index",
            when(is_term, zeroifnull("idf")).otherwise(0.0).alias("idf"),
            when(is_term, 0.0)
            .otherwise(1 / coalesce("scale", lit(1.0)))
            .alias("factor"),
            zeroifnull("coefficient").alias("coefficient"),
        )
    )
    encoder_cls = BroadcastEncoder if weights.fits_everywhere else JoinEncoder
    return encoder_cls(weights.table, settings)
