"""How storms move demand in the days around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.precipitation import measured_amount
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, STATION_DAYS_MAX_ROWS, broadcast_if_small
from thermocast.operators.sales import latest_sales
from thermocast.operators.weather import latest_weather

STORM_RAIN = 1.0
STORM_SNOW = 2.0
DAYS_AROUND = 3


def days_around_storms(weather: DataFrame, days: int = DAYS_AROUND) -> DataFrame:
    """``station_nbr, date, offsets`` of days near a storm: how many days after a storm each lies.

    A day near several storms has several offsets; days before a storm have negative ones.
    """
    storms = weather.where((measured_amount("preciptotal") >= STORM_RAIN) | (measured_amount("snowfall") >= STORM_SNOW))
    near = storms.select("station_nbr", "date", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset"))
    return near.groupBy("station_nbr", F.date_add("date", F.col("day_offset")).alias("date")).agg(
        F.collect_set("day_offset").alias("offsets"))


def storm_demand_effect(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """``item_nbr, day_offset, n_obs, mean_units, usual_units, effect`` over the latest versions of both feeds.

    The usual units of a row are the mean of its store, item and calendar
    month on days without a storm near; rows without such days are left out.
    ``effect`` is null where the usual units are 0. Sales are summed up per store, item,
    month and offset in one pass, and only those sums are compared.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    near = broadcast_if_small(days_around_storms(latest_weather(weather_raw)), STATION_DAYS_MAX_ROWS)
    sold = latest_sales(sales).where(F.col("units").isNotNull()).join(key, "store_nbr")
    sold = sold.join(near, ["station_nbr", "date"], "left")
    sums = sold.select("store_nbr", "item_nbr", F.month("date").alias("month"), "units",
                       F.explode_outer("offsets").alias("day_offset"))
    sums = sums.groupBy("store_nbr", "item_nbr", "month", "day_offset").agg(
        F.sum("units").alias("units"), F.count("*").alias("n"))
    ordinary = F.col("day_offset").isNull()
    month = Window.partitionBy("store_nbr", "item_nbr", "month")
    usual = F.max(F.when(ordinary, F.col("units") / F.col("n"))).over(month)  # one row is without an offset
    compared = sums.withColumn("usual", usual).where(~ordinary & F.col("usual").isNotNull())
    means = compared.groupBy("item_nbr", "day_offset").agg(
        F.sum("n").alias("n_obs"), (F.sum("units") / F.sum("n")).alias("mean_units"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_units"))
    return means.withColumn("effect", F.when(F.col("usual_units") != 0, F.col("mean_units") / F.col("usual_units")))
