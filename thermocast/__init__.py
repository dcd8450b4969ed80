"""Retail demand from the weather, on Spark.

Cleans daily sales and weather-station feeds, joins them through each
store's nearest station, encodes temperature ranges and calendar position
as contexts, fits non-negative matrix-factorization models (singly or as an
ensemble) to predict units sold per store and item, and scores them and
outside predictions by MAE, RMSE and RMSLE.
"""

__version__ = "0.1.0"
