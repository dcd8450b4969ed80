"""The input tables, read from Parquet with declared schemas.

Every table lives at ``<tables_dir>/<name>.parquet``. Reading with an
explicit schema skips schema inference and merging, and fixes the column
order; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Measurements of a raw weather row, in file order; all are text as sent.
WEATHER_MEASUREMENTS = (
    "tmax", "tmin", "tavg", "depart", "dewpoint", "wetbulb", "heat", "cool",
    "sunrise", "sunset", "codesum", "snowfall", "preciptotal", "stnpressure",
    "sealevel", "resultspeed", "resultdir", "avgspeed",
)

# The 20 columns of the raw weather CSV: station, date, 18 measurements.
WEATHER_CSV_COLUMNS = ("station_nbr", "date", *WEATHER_MEASUREMENTS)

# The 21 columns of the weather feed table (the CSV columns plus arrival time).
WEATHER_COLUMNS = (*WEATHER_CSV_COLUMNS, "loaded_at")

SALES_COLUMNS = ("date", "store_nbr", "item_nbr", "units", "loaded_at")

SALES_SCHEMA = (
    "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP"
)
WEATHER_SCHEMA = (
    "station_nbr INT, date DATE, "
    + ", ".join(f"{c} STRING" for c in WEATHER_MEASUREMENTS)
    + ", loaded_at TIMESTAMP"
)
STORE_STATION_SCHEMA = "store_nbr BIGINT, station_nbr INT"
STATION_SITES_SCHEMA = "station_nbr BIGINT, latitude DOUBLE, longitude DOUBLE"
STORE_SITES_SCHEMA = "store_nbr BIGINT, latitude DOUBLE, longitude DOUBLE"
CELL_FORECASTS_SCHEMA = "model STRING, entity_id BIGINT, context_id INT, prediction DOUBLE"

SCHEMAS = {
    "unit_sales": SALES_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "store_station_map": STORE_STATION_SCHEMA,
    "cell_forecasts": CELL_FORECASTS_SCHEMA,
    "station_sites": STATION_SITES_SCHEMA,
    "store_sites": STORE_SITES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; the project's own tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What jobs have written to ``path`` so far; no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def unit_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per store and item, as the feed delivered them."""
    return read_table(spark, tables_dir, "unit_sales")


def weather_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily station observations, every measurement as text."""
    return read_table(spark, tables_dir, "weather_obs")


def store_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest weather station of each store."""
    return read_table(spark, tables_dir, "store_station_map")


def cell_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions per (model, entity, context) made by outside models."""
    return read_table(spark, tables_dir, "cell_forecasts")


def station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the weather stations."""
    return read_table(spark, tables_dir, "station_sites")


def store_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the stores."""
    return read_table(spark, tables_dir, "store_sites")
