"""The classifier stage converges to the optimum in a few iterations on arbitrary vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from reqsift.modeling.stages import BalancedLogisticRegression
from reqsift.modeling.vectors import fit_vectors
from reqsift.settings import ClassifierSettings


def test_converges_on_collinear_dense_sparse_and_zero_vectors(spark):
    rng = np.random.default_rng(1)
    latent_factor = rng.random((300, 1))
    matrix = np.hstack(
        [latent_factor + rng.random((300, 5)) / 50, np.eye(3)[np.arange(300) % 3]]
    )
    matrix[:4] = 0
    labels = (rng.random(300) < latent_factor[:, 0] / 2).astype(int)
    vectors = [
        (
            Vectors.dense(row)
            if n % 5 == 4
            else Vectors.sparse(8, np.flatnonzero(row), row[row != 0])
        )
        for n, row in enumerate(matrix)
    ]
    df = spark.createDataFrame(zip(range(300), vectors, labels.tolist()))
    df = df.toDF("n", "features", "true_label").coalesce(2)
    model = BalancedLogisticRegression(100.0).fit(df)
    coefficients = model.coefficients.toArray()
    scores = 1 / (1 + np.exp(-matrix @ coefficients - model.intercept))
    weighted_residuals = 100 * 150 / np.bincount(labels)[labels] * (scores - labels)
    assert [
        *(coefficients + weighted_residuals @ matrix),
        weighted_residuals.sum(),
    ] == pytest.approx([0] * 9, abs=0.2)
    fit, _ = fit_vectors(df.filter("n % 5 < 4"), ClassifierSettings(100.0))
    assert fit.converged and fit.iterations < 12 and fit.problem.methods == 3
