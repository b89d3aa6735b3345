"""The rental demand forecast: its laws, and a plain least-squares fit of the same inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.demand import REG, fit_demand
from marquee.plans.hourly import rental_demand_forecast
from marquee.sources.hourly import read_hourly
from helpers import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_forecast_beats_the_hourly_mean(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {r["instant"]: r for r in rental_demand_forecast(spark, data_dir).collect()}
    expected = duck(data_dir).sql("""
        WITH r AS (SELECT DISTINCT ON (instant) * FROM hourly_rides),
             h AS (SELECT hr, AVG(cnt) AS usual FROM r WHERE yr = 0 GROUP BY hr)
        SELECT instant, station_id, dteday, r.hr, cnt, COALESCE(usual, (SELECT AVG(cnt) FROM r WHERE yr = 0))
        FROM r LEFT JOIN h ON h.hr = r.hr WHERE yr > 0""").fetchall()
    assert {k: tuple(r)[:5] for k, r in found.items()} == {r[0]: r[:5] for r in expected}
    assert all(math.isfinite(r["prediction"]) for r in found.values())
    ours = sum((found[r[0]]["prediction"] - r[4]) ** 2 for r in expected)
    assert ours < 0.8 * sum((r[5] - r[4]) ** 2 for r in expected)


def test_later_rentals_and_new_stations(spark, sf001):
    records = read_hourly(spark, sf001).dropDuplicates(["instant"]).cache()
    model = fit_demand(records.where("yr = 0"))
    later = records.where("yr > 0")
    changed = later.withColumn("cnt", F.lit(10**6)).withColumn("casual", F.lit(None).cast("int"))
    key = lambda df: {r["instant"]: r["prediction"] for r in model.predict(df).collect()}
    assert key(later) == key(changed)
    unseen = model.predict(later.withColumn("station_id", F.lit(-5).cast("bigint"))
                           .withColumn("weathersit", F.lit(None).cast("int"))).collect()
    assert len(unseen) == later.count() and all(math.isfinite(r["prediction"]) for r in unseen)
    assert {r["prediction"] for r in fit_demand(records.where("yr > 90")).predict(later).collect()} == {0.0}


def test_coefficients_match_a_plain_least_squares_fit(spark, sf001):
    train = read_hourly(spark, sf001).where("yr = 0").dropDuplicates(["instant"]).cache()
    model = fit_demand(train)
    points = model.inputs(train).select("features", "cnt").collect()
    x, y = np.array([p["features"].toArray() for p in points]), np.array([p["cnt"] for p in points], float)
    x_dev, y_dev = x.std(axis=0, ddof=1), y.std(ddof=1)
    used = x_dev > 0
    z = (x - x.mean(axis=0))[:, used] / x_dev[used]
    # The penalty applies to standardized inputs and target.
    w = np.linalg.solve(z.T @ z + REG / y_dev * len(y) * np.eye(used.sum()), z.T @ (y - y.mean()))
    assert np.allclose(x @ model.regression.coefficients.toArray() + model.regression.intercept, z @ w + y.mean(), rtol=1e-3, atol=1e-2)
