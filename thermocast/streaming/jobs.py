"""Structured Streaming jobs over the arriving feeds.

Every ``run_*`` function takes a streaming DataFrame of the feed, a target
folder and a checkpoint folder, processes what has arrived
(``availableNow``) and returns. Calling it again with the same folders
after more data has landed continues exactly where the previous run
stopped: the checkpoint holds the consumed files, the aggregation state
and the committed batch ids. ``read_*`` functions return the current
result from the target folder.

No row is dropped for lateness: aggregates keyed by business day keep
their state (one row per store and day, bounded by the calendar), and
the hourly arrival windows use a watermark on the arrival time itself,
which only advances as rows arrive in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.encoding import context_id, entity_id
from thermocast.functions.errors import checked_prediction
from thermocast.functions.temperature import is_missing_text
from thermocast.operators.joins import (
    KEY_TABLE_MAX_ROWS,
    STATION_DAYS_MAX_ROWS,
    broadcast_if_small,
)
from thermocast.operators.observations import OBSERVATION_COLUMNS
from thermocast.operators.sales import latest_sales
from thermocast.operators.scoring import cell_predictions
from thermocast.operators.weather import usable_weather
from thermocast.sources.tables import SALES_COLUMNS, SALES_SCHEMA, WEATHER_COLUMNS, read_written
from thermocast.streaming.sinks import append_states, read_latest, run_available

# --- appends -------------------------------------------------------------------


def run_append(stream: DataFrame, target: str, checkpoint: str, columns) -> None:
    """Append every arriving row unchanged to a Parquet table, exactly once."""
    run_available(stream.select(*columns).writeStream.format("parquet")
                  .option("path", target).outputMode("append"), checkpoint)


def run_ingest_sales(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append the sales feed to a sales table with the declared schema."""
    run_append(stream, target, checkpoint, SALES_COLUMNS)


def run_ingest_weather(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append raw weather rows, text kept byte for byte, to a weather table."""
    run_append(stream, target, checkpoint, WEATHER_COLUMNS)


def static_sides(store_station: DataFrame, weather_raw: DataFrame):
    """The key table and the usable station-days, cached for the length of a run.

    A stream-static join re-reads its static side in every micro-batch;
    caching the prepared sides parses the weather text once per run.
    """
    from pyspark import StorageLevel

    key = store_station.select("store_nbr", "station_nbr").persist(StorageLevel.MEMORY_AND_DISK)
    days = usable_weather(weather_raw).persist(StorageLevel.MEMORY_AND_DISK)
    return key, days


def _joined(stream: DataFrame, key: DataFrame, days: DataFrame) -> DataFrame:
    key = broadcast_if_small(key, KEY_TABLE_MAX_ROWS)
    days = broadcast_if_small(days, STATION_DAYS_MAX_ROWS)
    s = stream.where(F.col("units").isNotNull()).select("date", "store_nbr", "item_nbr", "units")
    return s.join(key, "store_nbr").join(days, ["station_nbr", "date"]).select(*OBSERVATION_COLUMNS)


def observation_stream(stream: DataFrame, store_station: DataFrame,
                       weather_raw: DataFrame) -> DataFrame:
    """Arriving sales joined to their station's same-day usable temperature (static sides).

    The key table and the station-days are broadcast when their row counts
    are under the bounds, so each micro-batch joins map-side.
    """
    return _joined(stream, store_station.select("store_nbr", "station_nbr"),
                   usable_weather(weather_raw))


def run_observations(stream: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                     target: str, checkpoint: str) -> None:
    """Write observation rows for arriving sales, exactly once."""
    key, days = static_sides(store_station, weather_raw)
    try:
        run_append(_joined(stream, key, days), target, checkpoint, OBSERVATION_COLUMNS)
    finally:
        key.unpersist()
        days.unpersist()


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of an append target."""
    return spark.read.parquet(target)


# --- running aggregates ----------------------------------------------------------


def _run_states(agg: DataFrame, target: str, checkpoint: str) -> None:
    run_available(agg.writeStream.outputMode("update").foreachBatch(append_states(target)),
                  checkpoint)


ZERO_SALES_SCHEMA = "n_rows BIGINT, n_zero BIGINT, n_null BIGINT"


def run_zero_sales_count(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running counts of all rows, zero-unit rows and null-unit rows."""
    agg = stream.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("units") == 0).cast("bigint").alias("n_zero"),
        F.count_if(F.col("units").isNull()).cast("bigint").alias("n_null"),
    )
    _run_states(agg, target, checkpoint)


def read_zero_sales_count(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, [], ZERO_SALES_SCHEMA)


DAILY_STORE_UNITS_SCHEMA = "store_nbr BIGINT, date DATE, n_rows BIGINT, total_units BIGINT"


def run_daily_store_units(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running rows and units per store and business day; repeats and late rows all add."""
    agg = stream.groupBy("store_nbr", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"),
    )
    _run_states(agg, target, checkpoint)


def read_daily_store_units(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["store_nbr", "date"], DAILY_STORE_UNITS_SCHEMA)


STATION_MISSING_SCHEMA = "station_nbr INT, n_rows BIGINT, n_missing BIGINT, share DOUBLE"


def run_station_missing_share(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running rows and rows without a temperature per station."""
    agg = stream.groupBy("station_nbr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(is_missing_text("tavg")).cast("bigint").alias("n_missing"),
    ).withColumn("share", (F.col("n_missing") / F.col("n_rows")).cast("double"))
    _run_states(agg, target, checkpoint)


def read_station_missing_share(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["station_nbr"], STATION_MISSING_SCHEMA)


HOURLY_ARRIVAL_SCHEMA = "window_start TIMESTAMP, n_rows BIGINT, n_late BIGINT, n_stores BIGINT"


def run_hourly_arrivals(stream: DataFrame, target: str, checkpoint: str,
                        late_after_days: int = 2, watermark: str = "1 day") -> None:
    """Rows, late rows and distinct stores per UTC hour of arrival.

    A row is late when it arrives more than ``late_after_days`` days after
    the UTC midnight that starts its business day. The store set of a
    window is exact (its size is bounded by the number of stores); the
    watermark on the arrival time lets finished windows leave the state.
    """
    day_start_us = F.unix_date("date").cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros("loaded_at") > day_start_us + F.lit(late_after_days * 86_400_000_000)
    agg = (stream.withWatermark("loaded_at", watermark)
           .groupBy(F.window("loaded_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.count_if(late).cast("bigint").alias("n_late"),
                F.collect_set("store_nbr").alias("stores"))
           .select(F.col("w.start").alias("window_start"), "n_rows", "n_late",
                   F.size("stores").cast("bigint").alias("n_stores")))
    _run_states(agg, target, checkpoint)


def read_hourly_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, ["window_start"], HOURLY_ARRIVAL_SCHEMA)


FORECAST_ERROR_SCHEMA = "n_obs BIGINT, n_scored BIGINT, mae DOUBLE, rmse DOUBLE, rmsle DOUBLE"


def run_forecast_errors(stream: DataFrame, store_station: DataFrame, weather_raw: DataFrame,
                        forecasts: DataFrame, target: str, checkpoint: str,
                        scheme: str = "temp7") -> None:
    """Running error totals of an outside model's cell predictions against arriving sales.

    Observations are formed as rows arrive and matched to the model's
    predictions for their (entity, context); the running sums give MAE,
    RMSE and RMSLE over the matched observations.
    """
    key, days = static_sides(store_station, weather_raw)
    obs = _joined(stream, key, days)
    preds = cell_predictions(forecasts, [scheme]).drop("model").select(
        "entity_id", "context_id", checked_prediction("prediction").alias("prediction"))
    rows = obs.select(entity_id().alias("entity_id"), context_id(scheme).alias("context_id"),
                      F.col("units").cast("double").alias("units"))
    scored = rows.join(preds, ["entity_id", "context_id"], "left")
    d = F.col("units") - F.col("prediction")
    le = F.log1p("prediction") - F.log1p("units")
    agg = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.count("prediction").cast("bigint").alias("n_scored"),
        F.sum(F.abs(d)).alias("s_abs"), F.sum(d * d).alias("s_sq"), F.sum(le * le).alias("s_log"),
    ).select(
        "n_obs", "n_scored",
        (F.col("s_abs") / F.col("n_scored")).alias("mae"),
        F.sqrt(F.col("s_sq") / F.col("n_scored")).alias("rmse"),
        F.sqrt(F.col("s_log") / F.col("n_scored")).alias("rmsle"),
    )
    try:
        _run_states(agg, target, checkpoint)
    finally:
        key.unpersist()
        days.unpersist()


def read_forecast_errors(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, [], FORECAST_ERROR_SCHEMA)


REPORT_ARRIVAL_SCHEMA = "store_nbr BIGINT, date DATE, arrived_at TIMESTAMP"


def run_report_arrivals(stream: DataFrame, target: str, checkpoint: str) -> None:
    """When each store's report of a business day arrived: the first load time of any of its rows."""
    _run_states(stream.groupBy("store_nbr", "date").agg(F.min("loaded_at").alias("arrived_at")), target, checkpoint)


def read_overdue_reports(spark: SparkSession, target: str, due_after_days: int = 2) -> DataFrame:
    """``store_nbr, date, arrived_at`` of reports that came after they were due, or never (null).

    A report is expected for each day from a store's first to its last, and due
    ``due_after_days`` days after the UTC midnight that starts the day.
    """
    arrived = read_latest(spark, target, ["store_nbr", "date"], REPORT_ARRIVAL_SCHEMA)
    expected = arrived.groupBy("store_nbr").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "store_nbr", F.explode(F.sequence("first", "last")).alias("date"))
    due = F.timestamp_seconds(F.unix_date(F.date_add("date", due_after_days)).cast("bigint") * 86_400)
    return expected.join(arrived, ["store_nbr", "date"], "left").where(
        F.col("arrived_at").isNull() | (F.col("arrived_at") > due)).select("store_nbr", "date", "arrived_at")


# --- keyed upsert ------------------------------------------------------------------

def run_latest_sales_upsert(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep a keyed sales table current: newer loads replace older versions of a key.

    Each micro-batch joins the table as a whole, once. The table's current row of
    a key is the one with the greatest ``loaded_at`` in it, which is exactly
    insert-if-new / replace-if-newer / ignore-otherwise.
    """
    run_append(stream, target, checkpoint, SALES_COLUMNS)


def read_latest_sales(spark: SparkSession, target: str) -> DataFrame:
    return latest_sales(read_written(spark, target, SALES_SCHEMA))

