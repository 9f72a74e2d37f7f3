"""Model feature spaces: TF-IDF terms, HTTP methods and lexical features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    lit,
    size,
    transform,
    when,
)

from reqsift.functions.lexical import LEXICAL_FEATURES
from reqsift.modeling.encoding import BroadcastEncoder, JoinEncoder, select_encoder
from reqsift.modeling.entries import (
    BLOCKS,
    INTERCEPT,
    LEXICAL_PREFIX,
    METHOD_PREFIX,
    TERM_PREFIX,
    block_number,
    has_prefix,
    strip_prefix,
)
from reqsift.modeling.folds import (
    ALL_ROWS,
    explode_training_sets,
    sum_per_training_set,
    with_default_fold,
)
from reqsift.modeling.vocabulary import fit_vocabularies
from reqsift.operators.lexical import extract_lexical, unpivot_features, safe_divisor
from reqsift.operators.lookups import join_lookup
from reqsift.operators.ordering import number_rows
from reqsift.session import materialize
from reqsift.settings import FeatureSettings, override
from reqsift.sources.outputs import publish_table

FEATURE_COLUMNS = (
    "model_id",
    "feature_index",
    "feature",
    "idf",
    "scale",
    "coefficient",
)


@dataclass(frozen=True)
class FeatureSpace:
    """The features of one or more models, stored as a table with ``FEATURE_COLUMNS``.

    ``idf`` is populated for terms, ``scale`` for lexical features, and ``coefficient`` once a
    classifier has been fitted. Each model's last feature is its intercept.
    """

    table: DataFrame
    settings: FeatureSettings = FeatureSettings()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved feature space, materialised so it stays valid if ``path`` is overwritten."""
        saved = materialize(spark.read.parquet(path))
        settings = json.loads(saved.select("settings").dropna().first()[0])
        return cls(
            saved.select(*FEATURE_COLUMNS), override(FeatureSettings(), settings)
        )

    def save(self, path: str) -> None:
        """Write features, coefficients and settings as one table to keep them consistent."""
        settings = when(col("feature") == INTERCEPT, json.dumps(asdict(self.settings)))
        publish_table(self.table.withColumn("settings", settings), path)

    @cached_property
    def encoder(self) -> BroadcastEncoder | JoinEncoder:
        return select_encoder(self.table, self.settings)

    @property
    def features(self) -> DataFrame:
        """The feature table without the intercept rows."""
        return self.table.filter(col("feature") != INTERCEPT)

    def names(self) -> DataFrame:
        """Return the index, name and block of each model's features."""
        block = lit(list(BLOCKS))[block_number()].alias("block")
        return self.features.select("model_id", "feature_index", "feature", block)

    def term_weights(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the count and TF-IDF weight per request, model and in-vocabulary term."""
        return (
            self.encoder.values(requests, keep_cols)
            .filter(has_prefix(TERM_PREFIX))
            .select(
                *keep_cols,
                "model_id",
                strip_prefix(TERM_PREFIX).alias("term"),
                col("amount").cast("int").alias("occurrences"),
                col("value").alias("weight"),
            )
        )

    def sparse_rows(self, requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return sparse ``indexes`` and ``weights`` per request and model, without the intercept."""
        return self.encoder.vectors(requests, keep_cols).withColumns(
            {name: F.slice(name, 1, size(name) - 1) for name in ("indexes", "weights")}
        )


def fit_features(
    requests: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    held_out_folds: Sequence[int] = (ALL_ROWS,),
    only: str | None = None,
) -> FeatureSpace:
    """Fit features for each training set, using its held-out fold as the ``model_id``.

    ``only`` restricts fitting to one of the ``BLOCKS``. The input is scanned several times and
    should be materialised.
    """
    requests = with_default_fold(requests)

    def to_feature_block(
        df: DataFrame, prefix: str, name_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            "held_out", concat(lit(prefix), name_col).alias("feature"), *extra_cols
        )

    blocks = [
        requests.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(held_out_folds))).alias("held_out"),
            lit(INTERCEPT).alias("feature"),
            *(
                lit(None).cast("double").alias(name)
                for name in ("idf", "scale", "coefficient")
            ),
        ),
    ]
    if only in (None, "tfidf"):
        vocabularies = fit_vocabularies(requests, settings.text, held_out_folds)
        blocks.append(to_feature_block(vocabularies, TERM_PREFIX, "term", "idf"))
    if only in (None, "categorical"):
        unit_counts = requests.withColumn("requests", lit(1))
        methods = sum_per_training_set(
            unit_counts, "method", ["requests"], held_out_folds
        )
        blocks.append(to_feature_block(methods, METHOD_PREFIX, "method"))
    if only in (None, "numeric") and settings.use_lexical:
        scales = _fit_lexical_scales(requests, settings, held_out_folds)
        blocks.append(to_feature_block(scales, LEXICAL_PREFIX, "feature", "scale"))
    features = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), blocks)
    indexed = number_rows(
        features, ["held_out"], [block_number(), "feature"], "number", first=0
    )
    table = indexed.withColumns(
        {
            "model_id": col("held_out").cast("long"),
            "feature_index": col("number").cast("int"),
        }
    )
    return FeatureSpace(table.select(*FEATURE_COLUMNS), settings)


def _fit_lexical_scales(
    requests: DataFrame, settings: FeatureSettings, held_out_folds: Sequence[int]
) -> DataFrame:
    features = extract_lexical(requests, ["fold"], settings.lexical)
    max_abs = features.groupBy("fold").agg(
        *(F.max(F.abs(n)).alias(n) for n in LEXICAL_FEATURES)
    )
    return (
        explode_training_sets(unpivot_features(max_abs, ["fold"]), held_out_folds)
        .groupBy("held_out", "feature")
        .agg(safe_divisor(F.max("value")).alias("scale"))
    )


def one_hot_encode(
    df: DataFrame, train_df: DataFrame, column: str, id_col: str
) -> DataFrame:
    """Add a category index (``slot``) and a ``one_hot`` array using ``train_df``'s categories.

    Unseen categories get a null index and an all-zero array. ``id_col`` must be unique per row.
    """
    categories = number_rows(
        train_df.select(column).distinct(), [], [column], "slot", first=0
    )
    category_index = col("slot").cast("int")
    zeros = array_repeat(lit(0), categories.count())
    encoded = transform(zeros, lambda _, i: category_index.eqNullSafe(i).cast("int"))
    joined = join_lookup(df, categories, [column], spread_by=id_col, how="left")
    return joined.withColumns({"slot": category_index, "one_hot": encoded})
