"""Multinomial naive Bayes with additive smoothing.

The fit is a single grouped aggregation (examples and feature sums per label), so
it is combined map-side and never needs the examples of one label in one task.
With n examples, C labels present, d features, and for label c: n_c examples,
S_cj the sum of feature j and S_c the sum over j::

    log_prior_c = ln((n_c + s) / (n + C s))
    log_prob_cj = ln((S_cj + s) / (S_c + d s))

Features must be non-negative (see ``clamp_negative_features``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot, literal_vector


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_prob: tuple[tuple[float, ...], ...]

    def table(self, spark) -> DataFrame:
        rows = [(lab, j, self.log_prior[c], self.log_prob[c][j])
                for c, lab in enumerate(self.labels) for j in range(len(self.log_prob[c]))]
        return spark.createDataFrame(rows, "label double, dim int, log_prior double, log_prob double")

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """The label maximising the joint log-likelihood; ties go to the smaller label."""
        if not self.labels:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        # array_min over (negated score, label) picks the best score, then the smaller label.
        cands = [F.struct((-(F.lit(self.log_prior[c]) + dot(F.col(features_col), literal_vector(self.log_prob[c]))))
                          .alias("neg"), F.lit(lab).alias("label"))
                 for c, lab in enumerate(self.labels)]
        return df.withColumn("prediction", F.array_min(F.array(*cands))["label"])


def fit_naive_bayes(points: DataFrame, smoothing: float = 1.0, features_col: str = "features",
                    label_col: str = "label") -> NaiveBayesModel:
    d_row = points.agg(F.max(F.size(features_col)).alias("d")).first()
    d = int(d_row["d"] or 0)
    per_label = (points.groupBy(F.col(label_col).alias("label"))
                 .agg(F.count(F.lit(1)).alias("n"),
                      *[F.sum(F.col(features_col)[j]).alias(f"s{j}") for j in range(d)])
                 .orderBy("label").collect())
    n = sum(int(r["n"]) for r in per_label)
    c_count = len(per_label)
    labels, priors, probs = [], [], []
    for r in per_label:
        sums = [float(r[f"s{j}"] or 0.0) for j in range(d)]
        total = sum(sums)
        labels.append(float(r["label"]))
        priors.append(math.log((int(r["n"]) + smoothing) / (n + c_count * smoothing)))
        probs.append(tuple(math.log((s + smoothing) / (total + d * smoothing)) for s in sums))
    return NaiveBayesModel(tuple(labels), tuple(priors), tuple(probs))
