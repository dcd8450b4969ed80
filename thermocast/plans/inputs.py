"""Loading the inputs of a job from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thermocast.operators.observations import observations
from thermocast.sources import tables


@dataclass
class Inputs:
    """The four input tables of one folder."""

    sales: DataFrame
    weather: DataFrame
    store_station: DataFrame
    forecasts: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, forecasts: bool = False) -> "Inputs":
        return cls(
            sales=tables.unit_sales(spark, tables_dir),
            weather=tables.weather_obs(spark, tables_dir),
            store_station=tables.store_station_map(spark, tables_dir),
            forecasts=tables.cell_forecasts(spark, tables_dir) if forecasts else None,
        )

    def observations(self) -> DataFrame:
        return observations(self.sales, self.store_station, self.weather)


def load_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations (sales joined to same-day station temperature) of a folder of tables."""
    return Inputs.load(spark, tables_dir).observations()
