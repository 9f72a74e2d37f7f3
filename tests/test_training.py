"""Fitted classifiers converge to the same optimum as a dense, single-node reference solver."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from reqsift.modeling.encoding.matrix import FeatureMatrix
from reqsift.modeling.stages import LexicalFeatures, RequestVectorizer
from reqsift.plans.inputs import labelled_requests
from reqsift.session import materialize
from reqsift.settings import (
    FeatureSettings,
    LexicalSettings,
    TextSettings,
)
from tests.brute_force import ReferenceModel, metrics, sigmoid
from tests.comparison import collect_rows

SMALL_VOCAB_SETTINGS = FeatureSettings(TextSettings(max_terms=20))


@pytest.fixture(scope="module")
def requests(spark, data_dir):
    return materialize(labelled_requests(spark, data_dir))


def split_by_fold(rows: list[dict], fold: int) -> tuple[list[dict], list[dict]]:
    return [r for r in rows if r["fold"] != fold], [
        r for r in rows if r["fold"] == fold
    ]


def get_validated_coefficients(
    coefficients_df, reference: ReferenceModel
) -> np.ndarray:
    """Return the coefficients after validating their feature names and any reported objective."""
    rows = sorted(collect_rows(coefficients_df), key=lambda row: row["feature"])
    assert [row["feature"] for row in rows] == reference.names
    coefficients = np.array([row["coefficient"] for row in rows])
    for objective in {row["objective"] for row in rows if "objective" in row}:
        assert objective == pytest.approx(reference.objective(coefficients), rel=1e-9)
    return coefficients


def assert_is_optimum(coefficients_df, reference: ReferenceModel) -> None:
    actual = get_validated_coefficients(coefficients_df, reference)
    optimum = reference.optimum()
    assert actual == pytest.approx(optimum, abs=0.002)
    assert reference.objective(actual) == pytest.approx(
        reference.objective(optimum), rel=1e-7
    )


def get_validated_scores(scored_df, key: str, rows: list[dict]) -> np.ndarray:
    """Return scores in ``rows`` order, checking each row has one score and a matching prediction."""
    predictions = collect_rows(scored_df)
    assert sorted(row[key] for row in predictions) == sorted(row[key] for row in rows)
    assert all(
        row["predicted_label"] == (row["predicted_score"] > 0.5) for row in predictions
    )
    scores = {row[key]: row["predicted_score"] for row in predictions}
    return np.array([scores[row[key]] for row in rows])


def test_pipeline_stages_save_load_round_trip(requests, labelled, tmp_path):
    stages = [
        LexicalFeatures(LexicalSettings(("/",))),
        RequestVectorizer(SMALL_VOCAB_SETTINGS),
        LogisticRegression(labelCol="true_label", maxIter=3),
    ]
    Pipeline(stages=stages).fit(requests).save(f"{tmp_path}/pipeline")
    loaded = PipelineModel.load(f"{tmp_path}/pipeline")
    names = dict(
        loaded.stages[1].space.names().select("feature_index", "feature").collect()
    )
    reference = ReferenceModel(labelled, SMALL_VOCAB_SETTINGS)
    classifier = loaded.stages[2]
    transformed = loaded.transform(requests).collect()
    assert len(transformed) == len(labelled)
    for row in transformed:
        values = {
            names[i]: value
            for i, value in zip(row.features.indices, row.features.values)
        }
        assert values | {"intercept": 1.0} == pytest.approx(reference.values(row))
        assert row.special_char_count == row.raw_request.count("/")
    margin = transformed[0].features.dot(classifier.coefficients) + classifier.intercept
    assert transformed[0].probability[1] == pytest.approx(sigmoid(margin))


def test_feature_matrix_byte_packing_is_lossless():
    names = pa.array(list("abcd"))
    dtype = np.dtype([("column", "u1"), ("amount", "u1")])
    values = np.array([1, 2, 254, 0, 255, 70_000, 0.25, -3, 1, 1, 1, 1 / 3])
    rows, columns = np.divmod(np.arange(12), 4)
    packed = FeatureMatrix(names, rows, columns, values, np.array([0, 4, 8])).pack(
        dtype
    )
    assert len(packed[0].as_py()) == 8
    for offset in range(3):
        unpacked = FeatureMatrix.unpack(packed[offset:], dtype, names)
        assert unpacked.amounts.tolist() == values[4 * offset :].tolist()
        assert (4 * unpacked.rows + unpacked.columns).tolist() == list(
            range(12 - 4 * offset)
        )
