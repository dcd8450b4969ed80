"""Demand against what is usual at a day's temperature: empty shelves, growth, new stores.

All use the latest versions of both feeds. The usual units of an item are
its mean in a temperature bin, over the store's own days or, for a store that has
none yet, over those of other stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.encoding import floor_bin
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, STATION_DAYS_MAX_ROWS, broadcast_if_small
from thermocast.operators.observations import observations
from thermocast.operators.sales import latest_sales
from thermocast.operators.weather import latest_weather, usable_weather
from thermocast.session import saved

BIN_WIDTH = 7
ITEM = ("store_nbr", "item_nbr")


def find_stockouts(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                   below: float = 0.001) -> DataFrame:
    """``store_nbr, item_nbr, first_date, last_date, n_days, chance, usual_units`` of unlikely runs without a sale.

    A run is a longest sequence of days with a temperature on which a store sold
    none of an item; any sale ends it, also one on a day without a temperature.
    Its ``chance`` is the product of how often such days pass without a sale, and
    ``usual_units`` what usually sells on them.

    One shuffle by store and item serves the runs, the usual levels and the result.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    days = broadcast_if_small(
        usable_weather(latest_weather(weather_raw)).select("station_nbr", "date", "tavg"), STATION_DAYS_MAX_ROWS)
    sold = latest_sales(sales, dealt_by=ITEM).where(F.col("units").isNotNull()).join(key, "store_nbr").join(
        days, ["station_nbr", "date"], "left").select(*ITEM, "date", "units", floor_bin("tavg", BIN_WIDTH).alias("bin"))
    none = F.col("units") == 0
    cell = Window.partitionBy(*ITEM, "bin")
    runs = sold.withColumn("run", F.count_if(~none).over(Window.partitionBy(*ITEM).orderBy("date"))).select(
        "*", F.avg(none.cast("int")).over(cell).alias("share"), F.avg("units").over(cell).alias("usual"))
    return runs.where(none & F.col("bin").isNotNull()).groupBy(*ITEM, "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_days"),
        F.product("share").alias("chance"), F.sum("usual").alias("usual_units"),
    ).where(F.col("chance") < below).drop("run")


def _ratio(a: Column | str, b: Column | str) -> Column:
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.when(b != 0, a / b)


def weather_adjusted_growth(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                            days_before: int = 364) -> DataFrame:
    """``store_nbr, month, n_pairs, units_now, units_before, growth, weather_growth, adjusted_growth``.

    Each observation is compared with that of the same store and item
    ``days_before`` earlier, 52 weeks, so on the same weekday. ``weather_growth``
    is what the usual units at both days' temperatures would have changed, and
    ``adjusted_growth`` the rest. Ratios without a divisor are null.

    The earlier day is found by a window over each store and item, not by a join
    of the observations with themselves. One shuffle by store and item serves the
    latest versions, the usual levels and the earlier days.
    """
    obs = observations(latest_sales(sales, dealt_by=ITEM), store_station, latest_weather(weather_raw))
    obs = obs.select(*ITEM, "date", "units", F.unix_date("date").alias("day"), floor_bin("tavg", BIN_WIDTH).alias("bin"))
    earlier = Window.partitionBy(*ITEM).orderBy("day").rangeBetween(-days_before, -days_before)
    usual = F.avg("units").over(Window.partitionBy(*ITEM, "bin"))
    pairs = obs.withColumn("usual", usual).withColumn("before", F.first(F.struct("units", "usual")).over(earlier))
    months = pairs.where(F.col("before").isNotNull()).groupBy(
        "store_nbr", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_pairs"), F.sum("units").alias("units_now"), F.sum("before.units").alias("units_before"),
        _ratio(F.sum("usual"), F.sum("before.usual")).alias("weather_growth"))
    months = months.withColumn("growth", _ratio("units_now", "units_before"))
    return months.select("store_nbr", "month", "n_pairs", "units_now", "units_before", "growth", "weather_growth",
                         _ratio("growth", "weather_growth").alias("adjusted_growth"))


def forecast_new_stores(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                        days: int = 28) -> DataFrame:
    """``store_nbr, item_nbr, opened, n_days, n_scored, units, predicted_units`` of each new store's first days.

    A store opens on its first date in the feed, and is new if that is at
    least ``days`` after the feed's first. A day is predicted by the mean units that
    all stores sold of the item at such a temperature before the opening;
    days without any such sale are not scored.

    Sums per item, bin and date are added up over time, so an opening reads one
    running total instead of all earlier observations. These sums, with those of
    each new store's first days apart, are computed once and saved.
    """
    opened = sales.groupBy("store_nbr").agg(F.min("date").alias("opened"))
    first = sales.agg(F.min("date")).first()[0]
    new = broadcast_if_small(opened.where(F.col("opened") >= F.date_add(F.lit(first).cast("date"), days)),
                             KEY_TABLE_MAX_ROWS)
    obs = observations(latest_sales(sales), store_station, latest_weather(weather_raw)).withColumn(
        "bin", floor_bin("tavg", BIN_WIDTH))
    cell = ["item_nbr", "bin"]
    starting = F.col("date") < F.date_add("opened", days)
    sums = saved(obs.join(new, "store_nbr", "left").groupBy(
        *cell, "date", F.when(starting, F.col("store_nbr")).alias("store_nbr"),
        F.when(starting, F.col("opened")).alias("opened")).agg(
        F.count("*").alias("n"), F.sum("units").alias("units")), "sums")
    added = [F.sum("n").alias("n"), F.sum("units").alias("units")]
    starts = sums.where(F.col("opened").isNotNull()).groupBy(*ITEM, "opened", "bin").agg(*added)
    sold = sums.groupBy(*cell, F.col("date").alias("opened")).agg(*added)
    asked = starts.select(*cell, "opened").distinct().withColumn("asked", F.lit(True))
    before = Window.partitionBy(*cell).orderBy(F.unix_date("opened")).rangeBetween(Window.unboundedPreceding, -1)
    usual = sold.unionByName(asked, allowMissingColumns=True).select(
        *cell, "opened", "asked", (F.sum("units").over(before) / F.sum("n").over(before)).alias("usual"))
    scored = starts.join(usual.where("asked"), [*cell, "opened"], "left")

    def total(value: Column) -> Column:
        return F.sum(F.when(F.col("usual").isNotNull(), value).otherwise(0))

    return scored.groupBy(*ITEM, "opened").agg(
        F.sum("n").alias("n_days"), total(F.col("n")).alias("n_scored"), total(F.col("units")).alias("units"),
        total(F.col("n") * F.col("usual")).alias("predicted_units"))
