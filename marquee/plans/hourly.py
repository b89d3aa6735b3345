"""Hourly rentals jobs: the load step, regression examples and the demand forecast."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.demand import fit_demand
from marquee.sources import hourly as H


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct records and the first record of the cached rentals table."""
    return H.load_summary(H.cached_hourly(spark, data_dir))


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per record: season as the only feature, the placeholder label 1.0."""
    return H.regression_points(H.read_hourly(spark, data_dir))


def rental_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals predicted for every hour after the first year, by a linear model of the first year's.

    Station, calendar and weather are the inputs; the rentals of the hours to forecast are not used.
    """
    records = H.read_hourly(spark, data_dir).dropDuplicates(["instant"])
    first_year = records.where(F.col("yr") == 0).persist(StorageLevel.MEMORY_AND_DISK)
    forecast = fit_demand(first_year).predict(records.where(F.col("yr") > 0))
    return forecast.select("instant", "station_id", "dteday", "hr", "cnt", "prediction")


HOURLY_LOAD_SQL = """
SELECT n_rows, n_records, first_instant, first_dteday, first_cnt
FROM (SELECT COUNT(*) AS n_rows, COUNT(DISTINCT instant) AS n_records FROM hourly_rides),
     (SELECT instant AS first_instant, dteday AS first_dteday, cnt AS first_cnt
      FROM hourly_rides ORDER BY instant LIMIT 1)
"""

REGRESSION_POINTS_SQL = """
SELECT DISTINCT instant, 1.0::DOUBLE AS label, [CAST(season AS DOUBLE)] AS features FROM hourly_rides
"""
