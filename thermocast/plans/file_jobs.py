"""Jobs that write files: prepared CSVs, quarantines and small input samples.

Every job takes ``(spark, tables_dir)`` and an optional output folder. With
no folder it writes to a new folder under the session's shared folder
(``spark.checkpoint.dir``), so repeated runs never touch each other's
files. Prepared files written twice to one folder replace each other: readers
take the newest version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import sales as sales_ops, sites, weather as weather_ops
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, broadcast_if_small
from thermocast.session import run_dir
from thermocast.sources import csv_files, tables

log = logging.getLogger(__name__)


def prepare_sales_file(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared sales file and report its zero-unit rows.

    Every feed row becomes ``store_nbr, yy, month, day, item_nbr, units``
    (headerless); zero units, null units and repeats are kept. Returns the
    written rows read back; the zero-unit count is logged and also kept in
    the returned frame's ``zero_units`` attribute.
    """
    path = out or run_dir(spark, "prepared_sales")
    prepared = csv_files.prepared_sales(tables.unit_sales(spark, tables_dir))
    csv_files.write_prepared_sales(prepared, path)
    written = spark.read.schema(csv_files.PREPARED_SALES_SCHEMA).csv(csv_files.newest_version(spark, path))
    n_zero = written.agg(F.count_if(F.col("units") == 0)).first()[0]
    log.info("prepared sales written to %s; %d rows with zero units", path, n_zero)
    written.zero_units = n_zero
    written.path = path
    return written


def prepare_weather_file(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared weather file (seven-column layout) and report the kept range.

    Rows without a usable temperature are dropped; malformed temperatures
    fail the job. Returns the written rows read back; the lowest and highest
    kept temperature are logged and kept in ``tavg_range``.
    """
    path = out or run_dir(spark, "prepared_weather")
    prepared = weather_ops.prepared_weather(tables.weather_obs(spark, tables_dir))
    csv_files.write_prepared_weather(prepared, path, "W7")
    schema = ", ".join(f"{c} INT" for c in csv_files.WEATHER_LAYOUTS["W7"])
    written = spark.read.schema(schema).csv(csv_files.newest_version(spark, path))
    r = written.agg(F.min("tavg").alias("lo"), F.max("tavg").alias("hi")).first()
    log.info("prepared weather written to %s; tavg from %s to %s", path, r["lo"], r["hi"])
    written.tavg_range = (r["lo"], r["hi"])
    written.path = path
    return written


def roundtrip_prepared_sales(spark: SparkSession, tables_dir: str,
                             out: str | None = None) -> DataFrame:
    """Write prepared sales headerless and read them back into dated sales rows."""
    path = out or run_dir(spark, "roundtrip_sales")
    prepared = csv_files.prepared_sales(tables.unit_sales(spark, tables_dir))
    csv_files.write_prepared_sales(prepared, path)
    return csv_files.read_prepared_sales(spark, path)


def roundtrip_prepared_weather(spark: SparkSession, tables_dir: str,
                               out: str | None = None) -> DataFrame:
    """Write prepared weather in the seven-column layout and read it back declared as such."""
    path = out or run_dir(spark, "roundtrip_weather")
    prepared = weather_ops.prepared_weather(tables.weather_obs(spark, tables_dir))
    csv_files.write_prepared_weather(prepared, path, "W7")
    return csv_files.read_prepared_weather(spark, path, "W7")


def _write_split(tagged: DataFrame, path: str, mode: str) -> DataFrame:
    """Write accepted and quarantined rows side by side in one pass.

    Rows land in ``status=accepted`` or ``status=quarantined`` partitions
    of ``path``; the quarantined ones keep their reason.
    """
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    tagged.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(path)
    return tagged.sparkSession.read.parquet(path).drop("status")


def quarantine_sales_rows(spark: SparkSession, tables_dir: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Split the sales feed into accepted and quarantined rows; return both with the reason."""
    path = out or run_dir(spark, "quarantine_sales")
    tagged = sales_ops.quarantine_sales(tables.unit_sales(spark, tables_dir),
                                        tables.store_station_map(spark, tables_dir))
    return _write_split(tagged, path, mode).select(*tagged.columns)


def quarantine_weather_rows(spark: SparkSession, tables_dir: str, out: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Split raw weather into usable and quarantined rows; return both with the reason."""
    path = out or run_dir(spark, "quarantine_weather")
    tagged = weather_ops.quarantine_weather(tables.weather_obs(spark, tables_dir))
    return _write_split(tagged, path, mode).select(*tagged.columns)


def store_sample_flag(store, fraction: float, seed: int):
    """True for stores kept in a sample: a seeded hash of the store id below ``fraction``.

    Each store is kept independently and repeatably for a given seed, on
    every table, without any shuffle.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), store.cast("bigint")), F.lit(1_000_000_007))
    return (h.cast("double") / F.lit(1_000_000_007.0)) < F.lit(fraction)


def mini_inputs_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                       seed: int = 0, out: str | None = None) -> DataFrame:
    """Small consistent inputs: all sales of a random share of stores, with their key and weather.

    Writes ``sales``, ``store_station`` and ``weather`` folders under the
    output folder and returns the sampled sales rows (repeats kept,
    unchanged). Weather rows are those of the kept stores' stations.
    """
    path = out or run_dir(spark, "mini_inputs")
    sales = tables.unit_sales(spark, tables_dir)
    key = tables.store_station_map(spark, tables_dir)
    weather = tables.weather_obs(spark, tables_dir)
    kept_sales = sales.where(store_sample_flag(F.col("store_nbr"), fraction, seed))
    kept_stores = broadcast_if_small(kept_sales.select("store_nbr").distinct(), KEY_TABLE_MAX_ROWS)
    kept_key = key.where(store_sample_flag(F.col("store_nbr"), fraction, seed)).join(
        kept_stores, "store_nbr", "left_semi")
    stations = broadcast_if_small(kept_key.select("station_nbr").distinct(), KEY_TABLE_MAX_ROWS)
    kept_weather = weather.join(stations, "station_nbr", "left_semi")
    kept_sales.write.parquet(f"{path}/sales")
    kept_key.write.parquet(f"{path}/store_station")
    kept_weather.write.parquet(f"{path}/weather")
    out_df = spark.read.schema(tables.SALES_SCHEMA).parquet(f"{path}/sales")
    out_df.path = path
    return out_df


def rebuild_station_key(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a station key from positions, and compare it with the key in use.

    The new key has a headerless ``store_nbr,station_nbr`` line for each store
    with a nearest station. Returns every store with its nearest station, the
    one that the key in use names, and both distances.
    """
    path = out or run_dir(spark, "station_key")
    stores = sites.station_key(tables.store_sites(spark, tables_dir), tables.station_sites(spark, tables_dir),
                               tables.store_station_map(spark, tables_dir))
    key = stores.where(F.col("nearest_station").isNotNull()).select("store_nbr", "nearest_station")
    csv_files.write_version(key, path)
    log.info("station key written to %s", path)
    stores.path = path
    return stores
