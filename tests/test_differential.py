"""Our operators against Spark's own implementations of the same computations."""

import numpy as np
import pytest

from marquee.operators import features as feat
from marquee.operators import linear
from marquee.sources.pages import load_examples


@pytest.fixture(scope="module")
def scaled(spark, sf01):
    return feat.standardize(load_examples(spark, sf01)).cache()


def test_gradient_descent_matches_mllib_sgd(spark, scaled):
    mllib = pytest.importorskip("pyspark.mllib.classification")
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.regression import LabeledPoint

    rows = scaled.select("label", "features").collect()
    rdd = spark.sparkContext.parallelize([LabeledPoint(r["label"], Vectors.dense(r["features"])) for r in rows], 4)
    ref = mllib.LogisticRegressionWithSGD.train(rdd, iterations=10, step=1.0, miniBatchFraction=1.0,
                                                regParam=0.0, regType="l2", intercept=False,
                                                convergenceTol=0.001)
    ours = linear.fit_logistic(scaled)
    assert list(ours.weights) == pytest.approx(list(ref.weights.toArray()), abs=1e-9)
    ref = mllib.SVMWithSGD.train(rdd, iterations=10, step=1.0, regParam=0.01, miniBatchFraction=1.0,
                                 regType="l2", intercept=False, convergenceTol=0.001)
    ours = linear.fit_svm(scaled, reg=0.01)
    assert list(ours.weights) == pytest.approx(list(ref.weights.toArray()), abs=1e-9)
