"""Least-squares forecasts of hourly demand for any number of stations.

Demand is roughly a product: how busy the station is, times the share of the hour and of
the month, times the weather.  Those ratios are learned from the training records, and a
linear model is fitted on their product alone and with the weather.  The number of
coefficients therefore does not grow with the stations, and a station that training
never saw gets the average level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET = "cnt"
#: Column sets whose groups get a demand ratio.
LEVELS = {"station_ratio": ["station_id"], "hour_ratio": ["workingday", "hr"], "month_ratio": ["mnth"]}
#: Training records' worth of average demand that each ratio is pulled towards.
PRIOR_RECORDS = 5
REG = 0.001
MEASURES = ("temp", "hum", "windspeed", "holiday")


def _ratios(train: DataFrame, keys: list[str], mean: float, out: str) -> DataFrame:
    """Each group's mean demand over the overall mean, pulled towards 1 where records are few."""
    level = (F.sum(TARGET) + PRIOR_RECORDS * mean) / (F.count(F.lit(1)) + PRIOR_RECORDS)
    return train.groupBy(*keys).agg((level / mean).alias(out))


@dataclass
class DemandModel:
    """Fitted ratios and coefficients; ``mean`` is the training records' mean demand."""

    mean: float
    ratios: dict[str, DataFrame]
    regression: LinearRegressionModel | None

    def inputs(self, records: DataFrame) -> DataFrame:
        """Add the vector ``features``.  Groups without training records have ratio 1; missing weather counts as clear."""
        for name, table in self.ratios.items():
            records = records.join(table, LEVELS[name], "left")
        known = lambda c, other: F.coalesce(F.col(c).cast("double"), F.lit(other))
        station = F.lit(self.mean) * known("station_ratio", 1.0)
        usual = station * known("hour_ratio", 1.0) * known("month_ratio", 1.0)
        weather = F.coalesce("weathersit", F.lit(1))

        def in_weather(condition: Column) -> Column:
            return F.when(condition, usual).otherwise(0.0)

        columns = [station, usual, in_weather(weather == 2), in_weather(weather == 3), in_weather(weather >= 4),
                   *[usual * known(c, 0.0) for c in MEASURES]]
        names = [f"_x{i}" for i in range(len(columns))]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
            records.select("*", *[c.alias(n) for c, n in zip(columns, names, strict=True)]))
        return vectors.drop(*names, *self.ratios)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction``, never below zero."""
        if self.regression is None:
            return records.withColumn("prediction", F.lit(self.mean))
        weights = self.regression.coefficients.toArray().tolist()
        x = vector_to_array("features")
        linear = sum((F.get(x, F.lit(i)) * w for i, w in enumerate(weights)), F.lit(float(self.regression.intercept)))
        return self.inputs(records).withColumn("prediction", F.greatest(linear, F.lit(0.0))).drop("features")


def fit_demand(train: DataFrame) -> DemandModel:
    """Fit on one row per station and hour.  Without any demand in training every prediction is its mean, or 0."""
    mean = float(train.agg(F.avg(TARGET)).first()[0] or 0.0)
    if mean <= 0.0:
        return DemandModel(mean, {}, None)
    model = DemandModel(mean, {name: _ratios(train, keys, mean, name) for name, keys in LEVELS.items()}, None)
    points = model.inputs(train).select(F.col(TARGET).cast("double").alias("label"), "features")
    model.regression = LinearRegression(regParam=REG, solver="normal").fit(points)
    return model
