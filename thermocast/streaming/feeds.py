"""Streaming sources for the arriving sales and weather feeds.

A feed is a folder that receives Parquet files as rows arrive. The file
source records in its checkpoint which files each micro-batch consumed,
so a restarted query neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocast.sources.tables import SALES_SCHEMA, WEATHER_SCHEMA


def _stream(spark: SparkSession, schema: str, path: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def sales_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed as a stream, with the declared sales schema."""
    return _stream(spark, SALES_SCHEMA, path, max_files_per_trigger)


def weather_feed(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw weather feed as a stream, text measurements kept exact."""
    return _stream(spark, WEATHER_SCHEMA, path, max_files_per_trigger)
