"""Logistic regression by Newton's method, as a ``pyspark.ml`` stage.

A step needs the gradient and the curvature of the loss over all rows.  Each task sums both over its rows, so a step
is one pass and some thousand sums.  The fit starts from the solution of a sample, from where two or three passes over
all rows reach the optimum; the sample changes how long the fit takes, not where it ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import store_once

#: Rows, about, of the sample that a fit starts with.
FIRST_ROWS = 200_000
#: A step that lowers the mean loss by less than this is the last: the next one would gain about its square.
LAST_GAIN = 1e-8


def _sums_at(beta: np.ndarray):
    """Loss, gradient and curvature at ``beta`` (intercept first) as (at, value) rows, summed over a task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve = 0.0, np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        for batch in batches:
            label, weight = (batch.column(c).to_numpy() for c in ("label", "weight"))
            x = np.column_stack([np.ones(len(label)), batch.column("features").flatten().to_numpy().reshape(len(label), -1)])
            margin = x @ beta
            chance = 0.5 * (1 + np.tanh(0.5 * margin))
            loss += weight @ (np.logaddexp(0, margin) - label * margin)
            slope += x.T @ (weight * (chance - label))
            curve += x.T @ (x * (weight * chance * (1 - chance))[:, None])
        value = np.concatenate([[loss], slope, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(value))), pa.array(value)], ["at", "value"])

    return run


def _minimize(rows: DataFrame, beta: np.ndarray, penalty: float, max_iter: int) -> np.ndarray:
    """The ``beta`` with the least loss plus half ``penalty`` times its squared coefficients (not the intercept)."""
    size, ridge = len(beta), np.append(0.0, np.full(len(beta) - 1, penalty))
    total = rows.agg(F.sum("weight")).first()[0]
    best, step = np.inf, np.zeros(size)
    for _ in range(max_iter):
        sums = rows.mapInArrow(_sums_at(beta + step), "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        value = sums.toPandas().sort_values("at")["value"].to_numpy()
        loss = value[0] + 0.5 * ridge @ (beta + step) ** 2
        if loss > best * (1 + 1e-12):
            step = step / 2  # too far
            continue
        best, beta = loss, beta + step
        slope = value[1 : size + 1] + ridge * beta
        curve = value[size + 1 :].reshape(size, size) + np.diag(ridge)
        step = -np.linalg.lstsq(curve, slope, rcond=None)[0]
        if -slope @ step / 2 <= LAST_GAIN * total:
            return beta + step
    return beta


def fit_newton(rows: DataFrame, width: int, penalty: float = 1.0, max_iter: int = 1000) -> LogisticModel:
    """Fit on rows of (transaction_id, features array of ``width`` entries, label, weight)."""
    used = rows.select("features", "label", "weight")
    start, n = np.zeros(width + 1), rows.count()
    if n > 2 * FIRST_ROWS:
        chosen = F.pmod(F.xxhash64(F.lit("logistic"), "transaction_id"), F.lit(n)) < FIRST_ROWS
        sample = store_once(rows.where(chosen).select(used.columns), "first-rows")
        if sample.select("label").distinct().count() == 2:
            start = _minimize(sample, start, penalty * FIRST_ROWS / n, max_iter)
    beta = _minimize(used, start, penalty, max_iter).tolist()
    return LogisticModel(json.dumps({"intercept": beta[0], "coefficients": beta[1:]}))


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``fraud_probability`` to rows with a ``features`` vector."""

    fitted = Param(Params._dummy(), "fitted", "intercept and coefficients as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, fitted: str = '{"intercept": 0, "coefficients": []}'):
        super().__init__()
        self._set(fitted=fitted)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(json.loads(self.getOrDefault(self.fitted))["coefficients"])

    @property
    def intercept(self) -> float:
        return json.loads(self.getOrDefault(self.fitted))["intercept"]

    def _transform(self, rows: DataFrame) -> DataFrame:
        parts = F.zip_with(vector_to_array("features"), F.lit(self.coefficients.toArray().tolist()), lambda x, c: x * c)
        margin = F.aggregate(parts, F.lit(float(self.intercept)), lambda total, part: total + part)
        return rows.withColumn("fraud_probability", 1 / (1 + F.exp(-margin)))
