"""Fitted detectors, either newly trained or loaded from a directory or model registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reqsift.functions.metrics import prediction_columns
from reqsift.modeling.entries import INTERCEPT, METHOD_PREFIX, TERM_PREFIX, has_prefix
from reqsift.modeling.features import FEATURE_COLUMNS, FeatureSpace
from reqsift.session import materialize


class Detectors(FeatureSpace):
    """One or more linear classifiers, each with the features that it was fitted on."""

    @classmethod
    def from_tables(cls, models: DataFrame, features: DataFrame) -> Detectors:
        """Load detectors from a model registry's intercept and feature tables."""
        intercepts = models.select(
            "model_id",
            lit(INTERCEPT).alias("feature"),
            lit(None).cast("double").alias("scale"),
            col("intercept").alias("coefficient"),
        )
        registered_features = features.filter(
            has_prefix(TERM_PREFIX) | has_prefix(METHOD_PREFIX)
        ).join(models, "model_id", "left_semi")
        table = registered_features.unionByName(intercepts, allowMissingColumns=True)
        return cls(materialize(table.select(*FEATURE_COLUMNS)))

    @classmethod
    def newest_from_tables(cls, models: DataFrame, features: DataFrame) -> Detectors:
        """Load only the registered model with the highest ``model_id``."""
        is_latest = col("model_id") == models.agg(F.max("model_id")).first()[0]
        return cls.from_tables(models.filter(is_latest), features.filter(is_latest))

    def only(self, *model_ids: int) -> Detectors:
        """Return the detectors filtered to the given model ids."""
        return Detectors(
            self.table.filter(col("model_id").isin(*model_ids)), self.settings
        )

    def score(
        self,
        requests: DataFrame,
        keep_columns: Sequence[str],
        folds: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Return every model's ``predicted_score`` and ``predicted_label`` per normalised request.

        ``keep_columns`` lists the passthrough columns, starting with the request id. ``folds``
        optionally restricts each model to the requests of one ``fold``.
        """
        margins = self.encoder.margins(requests, keep_columns, folds)
        return margins.select(
            *keep_columns, "model_id", *prediction_columns(col("margin"))
        )
