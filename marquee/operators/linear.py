"""Linear binary classifiers fitted by deterministic full-batch gradient descent.

No intercept, zero start, step ``1/sqrt(t)`` for ``t = 1..iterations`` and L2
strength ``r``::

    w <- w * (1 - r / sqrt(t)) - g / sqrt(t)

where ``g`` is the gradient averaged over all examples.  From ``t = 2`` the loop
stops once ``|w_new - w_old| < tol * max(|w_new|, 1)``.

* logistic: ``g = mean((sigmoid(w.x) - y) x)``; predict 1 when ``sigmoid(w.x) > 0.5``
* hinge (SVM), ``s = 2y - 1``: ``g = mean(-s x if s (w.x) < 1 else 0)``; predict 1 when ``w.x > 0``

Each step is one aggregation over the persisted examples; only the weight vector
(one double per feature) lives on the driver.  Sums are order-independent up to
floating-point rounding, so weights do not depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot, literal_vector, sigmoid

LOGISTIC = "logistic"
HINGE = "hinge"


@dataclass(frozen=True)
class LinearModel:
    loss: str
    weights: tuple[float, ...]
    iterations_run: int

    def margin(self, features: Column) -> Column:
        return dot(features, literal_vector(self.weights))

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``score`` and the 0/1 ``prediction``."""
        m = self.margin(F.col(features_col))
        if self.loss == LOGISTIC:
            score = sigmoid(m)
            pred = F.when(score > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            score = m
            pred = F.when(score > 0.0, F.lit(1.0)).otherwise(F.lit(0.0))
        return df.withColumn("score", score).withColumn("prediction", pred)

    def weight_table(self, spark) -> DataFrame:
        rows = [(i, float(w)) for i, w in enumerate(self.weights)]
        return spark.createDataFrame(rows, "dim int, weight double")


def _gradient_coefficient(loss: str, margin: Column, label: Column) -> Column:
    if loss == LOGISTIC:
        return sigmoid(margin) - label
    if loss == HINGE:
        s = label * 2.0 - 1.0
        return F.when(s * margin < 1.0, -s).otherwise(F.lit(0.0))
    raise ValueError(f"unknown loss {loss}")


def _gradient_sum(data: DataFrame, loss: str, w: list[float]) -> list[float]:
    """Sum over examples of coefficient * x, as one vector aggregate (one job per step)."""
    coef = _gradient_coefficient(loss, dot(F.col("x"), literal_vector(w)), F.col("y"))
    # A generated row holds the coefficient, so that it is computed once and not for every element.
    weighted = data.select(F.inline(F.array(F.struct("x", coef.alias("c")))))
    scaled = weighted.select(array_to_vector(F.transform("x", lambda v: v * F.col("c"))).alias("g"))
    total = scaled.agg(Summarizer.sum(F.col("g")).alias("s")).first()["s"]
    return [float(v) for v in total.toArray()]


def _norm(v) -> float:
    return math.sqrt(sum(x * x for x in v))


def fit_gradient_descent(points: DataFrame, loss: str, reg: float = 0.0, iterations: int = 10,
                         tol: float = 1e-3, features_col: str = "features",
                         label_col: str = "label") -> LinearModel:
    """Fit a linear model on (label, features) rows; see the module docstring."""
    data = points.select(F.col(label_col).alias("y"), F.col(features_col).alias("x")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shape = data.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("d"),
                         F.min(F.size("x")).alias("d_min")).first()
        n, d = int(shape["n"]), int(shape["d"] or 0)
        if n == 0:
            return LinearModel(loss, tuple(), 0)
        if shape["d_min"] != d:
            raise ValueError("examples have features of different lengths")
        w = [0.0] * d
        steps = 0
        for t in range(1, iterations + 1):
            grad = _gradient_sum(data, loss, w)
            step = 1.0 / math.sqrt(t)
            shrink = 1.0 - reg * step
            new_w = [w[j] * shrink - step * (grad[j] / n) for j in range(d)]
            steps = t
            delta = _norm([a - b for a, b in zip(new_w, w)])
            w = new_w
            if t >= 2 and delta < tol * max(_norm(w), 1.0):
                break
        return LinearModel(loss, tuple(w), steps)
    finally:
        data.unpersist()


def fit_logistic(points: DataFrame, iterations: int = 10, reg: float = 0.0, **kw) -> LinearModel:
    return fit_gradient_descent(points, LOGISTIC, reg=reg, iterations=iterations, **kw)


def fit_svm(points: DataFrame, iterations: int = 10, reg: float = 0.01, **kw) -> LinearModel:
    return fit_gradient_descent(points, HINGE, reg=reg, iterations=iterations, **kw)
