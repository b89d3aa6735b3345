"""Classification tree: Spark ML's distributed decision tree with entropy impurity."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_decision_tree(points: DataFrame, max_depth: int = 5, impurity: str = "entropy", max_bins: int = 32,
                      seed: int = 42, features_col: str = "features",
                      label_col: str = "label") -> DecisionTreeClassificationModel:
    """Fit a two-class tree of depth at most ``max_depth``."""
    data = points.select(F.col(label_col).alias("label"), array_to_vector(features_col).alias("fv"))
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=max_depth,
                                  impurity=impurity, maxBins=max_bins, seed=seed)
    return tree.fit(data)


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame,
                 features_col: str = "features") -> DataFrame:
    """Add the tree's 0/1 ``prediction`` (1.0 when the tree's output is above 0.5)."""
    with_vec = df.withColumn("_fv", array_to_vector(features_col))
    model = model.copy().setFeaturesCol("_fv").setPredictionCol("_tree_out") \
        .setRawPredictionCol("_raw").setProbabilityCol("_prob")
    out = model.transform(with_vec)
    return (out.withColumn("prediction", F.when(F.col("_tree_out") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
            .drop("_fv", "_tree_out", "_raw", "_prob"))
