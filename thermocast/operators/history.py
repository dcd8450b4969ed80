"""What was known of each observation at any time, from the versions that the feeds sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.temperature import usable_temperature
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, broadcast_if_small
from thermocast.operators.sales import SALES_KEY

SALE, REPORT = "struct<units: int>", "struct<tavg: int>"


def observation_history(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """``date, store_nbr, item_nbr, known_from, known_to, units, tavg`` of every version of an observation.

    A key's moments are the load times of its sales row and of its station's
    day, from the first at which both are known. A row holds what was valid
    from one moment to the next (``known_to`` is null for the last). Moments
    without units or a usable temperature only end the row before them, so
    for any time the rows valid at it are the observations known then.

    Sales are dealt out once, by station and day, and meet that day's reports there. All
    versions of a key are then in one place, where windows read them in order and spill where they are many.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    day, moment = ["station_nbr", "date"], F.col("loaded_at").alias("known_from")
    observed = ["station_nbr", *SALES_KEY]
    sold = sales.join(key, "store_nbr").select(*observed, moment, F.struct("units").alias("sale")).repartition(*day)
    reports = weather_raw.groupBy(*day, moment).agg(
        F.struct(F.max(usable_temperature("tavg")).alias("tavg")).alias("report"))
    reports = reports.groupBy(*day).agg(F.collect_list(F.struct("known_from", "report")).alias("reports"))
    # one sales row of each key brings in the reports of its day
    order = Window.partitionBy(*observed).orderBy("known_from")
    events = sold.withColumn("place", F.row_number().over(order)).join(reports, day)
    own = F.array(F.struct("known_from", "sale", F.lit(None).cast(REPORT).alias("report")))
    others = F.transform("reports", lambda r: F.struct(
        r["known_from"].alias("known_from"), F.lit(None).cast(SALE).alias("sale"), r["report"].alias("report")))
    events = events.select(*observed, F.explode(
        F.when(F.col("place") == 1, F.concat(own, others)).otherwise(own)).alias("event")).select(*observed, "event.*")
    moments = events.groupBy(*observed, "known_from").agg(F.max("sale").alias("sale"), F.max("report").alias("report"))
    known = moments.select(
        *SALES_KEY, "known_from", F.lead("known_from").over(order).alias("known_to"),
        F.last("sale", ignorenulls=True).over(order)["units"].alias("units"),
        F.last("report", ignorenulls=True).over(order)["tavg"].alias("tavg"))
    # before both sides have a version one of the two is null as well
    return known.where(F.col("units").isNotNull() & F.col("tavg").isNotNull())
