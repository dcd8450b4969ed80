"""Demand as a linear function of the day's weather, one function for each store-item.

Each entity's function is a ridge regression of ``ln(1 + units)``. Spark sums up
the products of its inputs, combined before the shuffle, so that an entity with
many observations costs one row; the small systems are then solved in batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.calendar import weekend_flag
from thermocast.functions.encoding import entity_id
from thermocast.functions.errors import checked_prediction, metric_aggregates
from thermocast.functions.precipitation import measured_amount
from thermocast.functions.temperature import usable_temperature
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, STATION_DAYS_MAX_ROWS, broadcast_if_small
from thermocast.operators.observations import with_holdout

INPUTS = ("warmth", "warmth_squared", "rain", "snow", "weekend")


def weather_inputs(weather_raw: DataFrame) -> DataFrame:
    """``station_nbr, date`` and the inputs of every weather row with a usable temperature."""
    w = weather_raw.select("station_nbr", "date", (usable_temperature("tavg") / 10).alias("warmth"),
                           measured_amount("preciptotal").alias("rain"), measured_amount("snowfall").alias("snow"))
    return w.where(F.col("warmth").isNotNull()).select(
        "station_nbr", "date", "warmth", (F.col("warmth") * F.col("warmth")).alias("warmth_squared"), "rain", "snow",
        weekend_flag("date").cast("double").alias("weekend"))


def fit_ridge(train: DataFrame, penalty: float = 0.1) -> DataFrame:
    """``entity_id, weights``: the intercept, then a coefficient for each input.

    The weights minimise the squared errors plus ``penalty`` times the squared
    coefficients, the intercept's left out.
    """
    size, target = len(INPUTS), F.log1p("units")
    rows, cols = np.triu_indices(size)
    sums = train.groupBy("entity_id").agg(F.array(
        F.count("*").cast("double"), F.sum(target), *[F.sum(x) for x in INPUTS],
        *[F.sum(F.col(x) * target) for x in INPUTS],
        *[F.sum(F.col(INPUTS[i]) * F.col(INPUTS[j])) for i, j in zip(rows, cols, strict=True)]).alias("sums"))

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        if not len(sums):
            return pd.Series([], dtype=object)
        s = np.stack(sums.to_numpy())
        n, mean_y, mean_x = s[:, :1], s[:, 1:2] / s[:, :1], s[:, 2: 2 + size] / s[:, :1]
        xy = s[:, 2 + size: 2 + 2 * size] - n * mean_x * mean_y
        xx = np.zeros((len(s), size, size))
        xx[:, rows, cols] = xx[:, cols, rows] = s[:, 2 + 2 * size:]
        xx += penalty * np.eye(size) - n[:, :, None] * mean_x[:, :, None] * mean_x[:, None, :]
        slopes = np.linalg.solve(xx, xy[:, :, None])[:, :, 0]
        return pd.Series(list(np.column_stack([mean_y[:, 0] - (slopes * mean_x).sum(axis=1), slopes])))

    return sums.select("entity_id", solve("sums").alias("weights"))


def forecast_from_weather(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame, seed: int = 0,
                          penalty: float = 0.1) -> DataFrame:
    """Holdout metrics of the weather functions: ``n_test, n_scored, mae, rmse, rmsle``.

    The test ratings are those of the factor models; one is scored if its entity
    has training ratings. Predictions are at least 0. Units of -1 or less fail the job.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    days = broadcast_if_small(weather_inputs(weather_raw), STATION_DAYS_MAX_ROWS)
    sold = sales.where(F.col("units").isNotNull()).select(
        "date", "store_nbr", "item_nbr", checked_prediction("units").alias("units"))
    rated = with_holdout(sold.join(key, "store_nbr").join(days, ["station_nbr", "date"]), seed).withColumn(
        "entity_id", entity_id())
    weights = fit_ridge(rated.where(~F.col("is_test")), penalty)
    tests = rated.where("is_test").join(weights, "entity_id", "left")
    value = sum((F.col("weights")[i + 1] * F.col(x) for i, x in enumerate(INPUTS)), F.col("weights")[0])
    prediction = F.when(F.col("weights").isNotNull(), F.greatest(F.expm1(value), F.lit(0.0)))
    return tests.withColumn("prediction", prediction).agg(*metric_aggregates())
