"""Request feature extraction as ``pyspark.ml`` stages, usable with any Spark classifier."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import MaxAbsScaler, MaxAbsScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, Vectors, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, struct
from pyspark.sql.types import StructField, StructType

from reqsift.functions.lexical import LEXICAL_FEATURES
from reqsift.modeling.entries import LEXICAL_PREFIX
from reqsift.modeling.features import FeatureSpace, fit_features
from reqsift.modeling.vectors import fit_vectors
from reqsift.operators.cleaning import REQUEST_FIELDS
from reqsift.operators.lexical import (
    extract_lexical,
    stored_lexical_column,
    with_stored_lexical,
)
from reqsift.session import store
from reqsift.settings import (
    ClassifierSettings,
    FeatureSettings,
    LexicalSettings,
    override,
)

logger = logging.getLogger(__name__)


class _SettingsMixin(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Stores a stage's settings in a single JSON param so Spark can copy and persist them."""

    settings = Param(
        Params._dummy(), "settings", "settings as JSON", TypeConverters.toString
    )

    def _keep_settings(self, settings: Any) -> None:
        self._set(settings=json.dumps(asdict(settings)))

    def _kept_settings(self, defaults: Any) -> Any:
        return override(defaults, json.loads(self.getOrDefault(self.settings)))


class LexicalFeatures(Transformer, _SettingsMixin):
    """Appends the twelve lexical features of ``url`` and ``body``."""

    def __init__(self, settings: LexicalSettings = LexicalSettings()) -> None:
        super().__init__()
        self._keep_settings(settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self._kept_settings(LexicalSettings())
        passthrough_cols = dataset.drop(stored_lexical_column(settings)).columns
        return extract_lexical(dataset, passthrough_cols, settings)

    def prepare(self, dataset: DataFrame) -> DataFrame:
        """Materialise the requests with their lexical features so ``transform`` can reuse them."""
        return with_stored_lexical(dataset, self._kept_settings(LexicalSettings()))


class _VectorizerParams(_SettingsMixin, HasFeaturesCol):
    idCol = Param(
        Params._dummy(), "idCol", "identifies a request", TypeConverters.toString
    )


class RequestVectorizer(Estimator, _VectorizerParams):
    """Fits the vocabulary, HTTP method categories and feature scales on normalised requests."""

    _only_block: str | None = None

    def __init__(
        self,
        settings: FeatureSettings = FeatureSettings(),
        idCol: str = "row_id",
        featuresCol: str = "features",
    ) -> None:
        super().__init__()
        self._keep_settings(settings)
        self._set(idCol=idCol, featuresCol=featuresCol)

    def _fit(self, dataset: DataFrame) -> RequestVectorizerModel:
        settings = self._kept_settings(FeatureSettings())
        requests = store(dataset.select(*(set(REQUEST_FIELDS) & set(dataset.columns))))
        space = fit_features(requests, settings, only=self._only_block)
        return self._copyValues(RequestVectorizerModel(space))


class TermVectorizer(RequestVectorizer):
    """Fits only the TF-IDF text features."""

    _only_block = "tfidf"


class MethodVectorizer(RequestVectorizer):
    """Fits only the one-hot encoding of the HTTP method; unseen methods encode as all zeros."""

    _only_block = "categorical"


class RequestVectorizerModel(Model, _VectorizerParams):
    """Appends a sparse feature vector per request; ``space.names()`` lists its features."""

    def __init__(self, space: FeatureSpace | None = None) -> None:
        super().__init__()
        self.space = space

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = list(
            dict.fromkeys([self.getOrDefault(self.idCol), *dataset.columns])
        )
        num_features = self.space.features.count()
        udt_struct = struct(lit(0), lit(num_features), "indexes", "weights")
        vector = udt_struct.cast(VectorUDT.sqlType().simpleString()).alias(
            self.getFeaturesCol()
        )
        df = self.space.sparse_rows(dataset, passthrough_cols).select(
            *dataset.columns, vector
        )
        metadata = {"ml_attr": {"num_attrs": num_features}}
        vector_field = StructField(
            self.getFeaturesCol(), VectorUDT(), metadata=metadata
        )
        schema = StructType([*dataset.schema, vector_field])
        # Spark cannot cast a struct to VectorUDT, but both have the same Arrow representation.
        return df.mapInArrow(lambda batches: batches, schema)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.space.save(f"{path}/features")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RequestVectorizerModel:
        model = super().load(path)
        model.space = FeatureSpace.load(self.sparkSession, f"{path}/features")
        return model


class BalancedLogisticRegression(
    Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Logistic regression on ``features`` and ``true_label`` with balanced class weights.

    Minimises half the squared L2 norm of the coefficients plus ``cValue`` times the weighted log
    loss; the intercept is not penalised. Uses the same solvers as ``train``, which converge in a
    few passes, and returns a standard Spark ``LogisticRegressionModel``.
    """

    cValue = Param(
        Params._dummy(), "cValue", "inverse regularisation", TypeConverters.toFloat
    )

    def __init__(self, cValue: float = 1.0) -> None:
        super().__init__()
        self._set(cValue=cValue)

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        c_value = self.getOrDefault(self.cValue)
        settings = ClassifierSettings(
            c_value, penalize_intercept=False, max_iterations=1000
        )
        fit, weights = fit_vectors(dataset, settings)
        if not fit.converged:
            logger.warning(
                "No convergence after %d iterations: %s", fit.iterations, fit.problem
            )
        return _to_spark_model(dataset.sparkSession, weights)


def _to_spark_model(
    spark: SparkSession, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build a Spark model from ``weights``, whose last element is the intercept.

    The model has no public constructor, so this fits dummy data with equal lower and upper bounds.
    """
    num_features = len(weights) - 1
    coefs = DenseMatrix(1, num_features, weights[:-1])
    intercept = Vectors.dense(weights[-1:])
    lr = LogisticRegression(
        labelCol="true_label",
        lowerBoundsOnCoefficients=coefs,
        upperBoundsOnCoefficients=coefs,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    )
    label = F.col("id").cast("double")
    features = array_to_vector(array_repeat(label, num_features)).alias("features")
    return lr.fit(
        spark.range(2, numPartitions=1).select(label.alias("true_label"), features)
    )


class RequestPipeline(Pipeline):
    """A pipeline that avoids recomputing its leading feature stages for each stage it fits.

    These stages only append columns, so each vectorizer can be fitted directly on the input.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        stages = list(self.getStages())
        for i, stage in enumerate(stages):
            if isinstance(stage, LexicalFeatures):
                dataset = stage.prepare(dataset)
            elif isinstance(stage, RequestVectorizer):
                stages[i] = stage.fit(dataset)
            elif not isinstance(stage, VectorAssembler | MaxAbsScaler):
                break
            elif (
                isinstance(stage, VectorAssembler)
                and stage.getHandleInvalid() == "skip"
            ):
                break
        return Pipeline(stages=stages).fit(dataset)


def detector_pipeline(
    classifier: Estimator | None = None, settings: FeatureSettings = FeatureSettings()
) -> Pipeline:
    """Build a pipeline that feeds scaled lexical, text and method ``features`` to a classifier."""
    vectorizer_settings = FeatureSettings(settings.text)
    return RequestPipeline(
        stages=[
            LexicalFeatures(settings.lexical),
            VectorAssembler(inputCols=list(LEXICAL_FEATURES), outputCol="lexical"),
            MaxAbsScaler(inputCol="lexical", outputCol="scaled"),
            MethodVectorizer(vectorizer_settings, featuresCol="methods"),
            TermVectorizer(vectorizer_settings, featuresCol="terms"),
            VectorAssembler(
                inputCols=["scaled", "terms", "methods"], outputCol="features"
            ),
            classifier or BalancedLogisticRegression(),
        ]
    )


def feature_names(model: PipelineModel, column: str = "features") -> list[str]:
    """Return the ordered feature names of a vector column produced by this module's stages."""
    names = {name: [LEXICAL_PREFIX + name] for name in LEXICAL_FEATURES}
    for stage in model.stages:
        if isinstance(stage, RequestVectorizerModel):
            feature_table = stage.space.names().toArrow().sort_by("feature_index")
            names[stage.getFeaturesCol()] = feature_table["feature"].to_pylist()
        elif isinstance(stage, VectorAssembler):
            input_names = (names.get(col, [col]) for col in stage.getInputCols())
            names[stage.getOutputCol()] = [
                name for group in input_names for name in group
            ]
        elif isinstance(stage, MaxAbsScalerModel):
            names[stage.getOutputCol()] = names[stage.getInputCol()]
    return names[column]
