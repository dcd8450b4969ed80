"""Small hand-made inputs with known answers.

The rows are made up for the tests: a few stores, items and days that
exercise negative temperatures, a missing temperature, a store whose
station never reports, a store without a station, leap day and year end.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from thermocast.sources.tables import WEATHER_MEASUREMENTS

D = datetime.date
T0 = datetime.datetime(2013, 1, 1, 3, 0, 0)

SALES_ROWS = [
    (D(2012, 1, 1), 1, 1, 0), (D(2012, 1, 1), 1, 2, 0), (D(2012, 1, 1), 1, 3, 0),
    (D(2012, 1, 6), 1, 1, 5), (D(2012, 1, 7), 2, 111, 12), (D(2012, 1, 8), 1, 1, 3),
    (D(2012, 2, 29), 3, 9, 7), (D(2012, 12, 31), 3, 9, 0), (D(2012, 1, 1), 4, 1, 2),
    (D(2012, 1, 1), 5, 1, 4),
]

WEATHER_ROWS = [
    (1, D(2012, 1, 1), "42"), (1, D(2012, 1, 6), "-1"), (1, D(2012, 1, 7), "-8"),
    (1, D(2012, 1, 8), "M"), (2, D(2012, 2, 29), "0"), (2, D(2012, 12, 31), "7"),
    (2, D(2013, 4, 1), "M"), (3, D(2012, 7, 4), "101"),
]

KEY_ROWS = [(1, 1), (2, 1), (3, 2), (4, 9)]


def sales(spark: SparkSession, rows=SALES_ROWS) -> DataFrame:
    return spark.createDataFrame(
        [(d, s, i, u, T0) for d, s, i, u in rows],
        "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP")


def weather(spark: SparkSession, rows=WEATHER_ROWS) -> DataFrame:
    filler = ["M"] * len(WEATHER_MEASUREMENTS)
    out = []
    for st, d, t in rows:
        vals = list(filler)
        vals[WEATHER_MEASUREMENTS.index("tavg")] = t
        out.append((st, d, *vals, T0))
    schema = ("station_nbr INT, date DATE, "
              + ", ".join(f"{c} STRING" for c in WEATHER_MEASUREMENTS) + ", loaded_at TIMESTAMP")
    return spark.createDataFrame(out, schema)


def key(spark: SparkSession, rows=KEY_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "store_nbr BIGINT, station_nbr INT")
