"""From sales and weather to model observations and ratings.

An observation is one sales row with non-null units paired with one
same-day weather row of its store's nearest station that has a usable
temperature. Nothing is deduplicated: a weather correction or a repeated
sales row yields another observation, exactly as the feed holds them.

Plan shape. Sales are the big side. The store-to-station key (one row per
store) is broadcast after a size check, so attaching the station is a
map-side lookup with no shuffle of sales. Sales then meet the station-days
on (station_nbr, date): the station-days are broadcast when a row count
shows they are small, else the join is a shuffle join in which adaptive
execution splits the partitions of busy stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.encoding import context_id, entity_id
from thermocast.functions.split import holdout_bucket, is_test_bucket
from thermocast.operators.joins import (
    KEY_TABLE_MAX_ROWS,
    STATION_DAYS_MAX_ROWS,
    broadcast_if_small,
)
from thermocast.operators.weather import usable_weather

OBSERVATION_COLUMNS = (
    "date", "store_nbr", "item_nbr", "units", "station_nbr", "tavg", "week", "weekend",
)


def store_weather(store_station: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Daily temperature and calendar position of each store's station.

    One row per pairing of a key row with a usable weather row of its
    station; a station serving many stores yields a row for each.
    """
    w = usable_weather(weather_raw)
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    return w.join(key, "station_nbr").select("store_nbr", "date", "week", "weekend", "tavg")


def observations(sales: DataFrame, store_station: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Sales joined to the same-day usable temperature of the store's station.

    Returns ``date, store_nbr, item_nbr, units, station_nbr, tavg, week,
    weekend``. Sales without a station, without a usable temperature that
    day, or with null units give no row; zero units are kept.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    days = broadcast_if_small(usable_weather(weather_raw), STATION_DAYS_MAX_ROWS)
    s = sales.where(F.col("units").isNotNull()).select("date", "store_nbr", "item_nbr", "units")
    return (
        s.join(key, "store_nbr")
        .join(days, ["station_nbr", "date"])
        .select(*OBSERVATION_COLUMNS)
    )


def ratings(obs: DataFrame, scheme: str) -> DataFrame:
    """Observations encoded as ratings of one context scheme.

    Returns ``date, store_nbr, item_nbr, tavg, entity_id, context_id,
    units``, one row per observation, repeats kept.
    """
    return obs.select(
        "date", "store_nbr", "item_nbr", "tavg",
        entity_id().alias("entity_id"),
        context_id(scheme).alias("context_id"),
        "units",
    )


def with_holdout(df: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``bucket`` (0..9) and ``is_test`` from the seeded key hash."""
    return df.withColumn("bucket", holdout_bucket(seed=seed)).withColumn(
        "is_test", is_test_bucket("bucket")
    )


def holdout_split(obs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per observed (store, item, day): observation count and bucket.

    The count is aggregated first (map-side partial counts), so the hash
    is computed once per key rather than once per observation.
    """
    keys = obs.groupBy("store_nbr", "item_nbr", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs")
    )
    return with_holdout(keys, seed).select(
        "store_nbr", "item_nbr", "date", "n_obs", "bucket", "is_test"
    )


def bin_span_check(obs: DataFrame, width: int, limit: int = 100) -> None:
    """Fail when floor(tavg / width) spans ``limit`` bins or more.

    A crossed context adds ``100 * week`` to the bin, so a wider span would
    let two (bin, week) combinations share one id. Two scalars come back
    to the driver.
    """
    b = F.floor(F.col("tavg") / F.lit(width))
    row = obs.agg(F.min(b).alias("lo"), F.max(b).alias("hi")).first()
    if row is not None and row["lo"] is not None and row["hi"] - row["lo"] >= limit:
        raise ValueError(
            f"temperature bins of width {width} span {row['hi'] - row['lo']} >= {limit}: "
            "crossed context ids would collide"
        )
