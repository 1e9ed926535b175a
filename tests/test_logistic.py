"""The logistic fit reaches the optimum over all rows, wherever it starts."""

import numpy as np
import pytest

from riskweave.ml import logistic


def test_newton_reaches_the_optimum_from_zero_and_from_a_sample(spark, monkeypatch):
    draw = np.random.default_rng(1)
    x = np.column_stack([draw.normal(size=(3000, 2)), np.eye(3)[draw.integers(0, 3, 3000)]])
    label = (draw.random(3000) < 1 / (1 + np.exp(2 - x @ [1.0, -2, 0.5, 0, 1]))).astype(float)
    weight = np.where(label == 1, 3.0, 1.0)
    rows = spark.createDataFrame([(str(i), *row) for i, row in enumerate(zip(x.tolist(), label.tolist(), weight.tolist()))], "transaction_id string, features array<double>, label double, weight double")
    direct = logistic.fit_newton(rows, 5)
    monkeypatch.setattr(logistic, "FIRST_ROWS", 300)
    started = logistic.fit_newton(rows, 5)
    beta = direct.coefficients.toArray()
    excess = weight * (1 / (1 + np.exp(-(x @ beta + direct.intercept))) - label)
    assert np.abs(x.T @ excess + beta).max() < 1e-3 and abs(excess.sum()) < 1e-3  # the slope of the penalized loss
    assert started.coefficients.toArray() == pytest.approx(beta, abs=1e-5)


def test_labels_that_one_feature_tells_apart(spark):
    rows = spark.createDataFrame([(str(i), [float(i > 5)], float(i > 5), 1.0) for i in range(12)], "transaction_id string, features array<double>, label double, weight double")
    assert 0 < logistic.fit_newton(rows, 1).coefficients[0] < 10
