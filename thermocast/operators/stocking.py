"""Stock levels set from past demand, judged on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.observations import observations
from thermocast.operators.sales import latest_sales
from thermocast.operators.weather import latest_weather


def levels(counts: DataFrame, by: list[str], percent: int = 90) -> DataFrame:
    """Per group the smallest ``units`` that at least ``percent`` of its ``n`` days did not exceed.

    The quantile is exact: days are counted per value first, so a group has as
    many rows as it has different values.
    """
    counts = counts.groupBy(*by, "units").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*by).orderBy("units"))
    total = F.sum("n").over(Window.partitionBy(*by))
    enough = counts.select(*by, "units", (up_to * 100 >= total * percent).alias("enough"))
    return enough.where("enough").groupBy(*by).agg(F.min("units").alias("level"))


def stocking_backtest(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                      test_from: str = "2013-04-01", width: int = 7, percent: int = 90) -> DataFrame:
    """Units short and left per item with levels set by temperature, and with flat ones.

    Levels are set on days before ``test_from`` and judged on later ones, over
    the latest versions of both feeds. Both are judged on the days that have
    a temperature level; an item without any has sums of 0.
    """
    obs = observations(latest_sales(sales), store_station, latest_weather(weather_raw))
    days = obs.groupBy("store_nbr", "item_nbr", F.floor(F.col("tavg") / width).alias("bin"), "units",
                       (F.col("date") >= F.lit(test_from).cast("date")).alias("later")).agg(F.count("*").alias("n"))
    past, tests = days.where(~F.col("later")), days.where("later")
    place = ["store_nbr", "item_nbr"]
    judged = tests.join(levels(past, [*place, "bin"], percent).withColumnRenamed("level", "temp"), [*place, "bin"], "left")
    judged = judged.join(levels(past, place, percent).withColumnRenamed("level", "flat"), place, "left")
    scored, n, units = F.col("temp").isNotNull(), F.col("n"), F.col("units").cast("bigint")

    def total(value: F.Column, name: str) -> F.Column:
        return F.sum(F.when(scored, n * value).otherwise(0)).alias(name)

    def above(a: F.Column, b: F.Column) -> F.Column:
        return F.greatest(a - b, F.lit(0))

    return judged.groupBy("item_nbr").agg(
        F.sum("n").alias("n_test"), total(F.lit(1), "n_scored"),
        total(above(units, F.col("temp")), "short_temp"), total(above(F.col("temp"), units), "left_temp"),
        total(above(units, F.col("flat")), "short_flat"), total(above(F.col("flat"), units), "left_flat"))
