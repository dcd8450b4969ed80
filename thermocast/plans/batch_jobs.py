"""Batch jobs over a folder of input tables, one function per job.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``unit_sales``, ``weather_obs``, ``store_station_map`` and
``cell_forecasts`` as Parquet, and returns the job's result as a lazy
DataFrame (model jobs fit eagerly and return their result frame).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocast.functions.encoding import context_id
from thermocast.functions.split import is_test_bucket
from thermocast.operators import observations as obs_ops
from thermocast.operators import demand, history, profiles, sales as sales_ops, scoring, sites, stocking, storms
from thermocast.operators import weather as weather_ops
from thermocast.plans import forecasts, linear_model
from thermocast.plans.inputs import Inputs, load_observations
from thermocast.session import run_dir
from thermocast.sources import tables

# --- cleaning and joining ---------------------------------------------------


def drop_missing_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows with a usable average temperature, all columns unchanged."""
    return weather_ops.drop_missing_temperature(tables.weather_obs(spark, tables_dir))


def latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed reduced to the latest-loaded row per (date, store, item)."""
    return sales_ops.latest_sales(tables.unit_sales(spark, tables_dir))


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather feed reduced to the latest-loaded row per (station, date)."""
    return weather_ops.latest_weather(tables.weather_obs(spark, tables_dir))


def store_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature and calendar position of each store's station."""
    return obs_ops.store_weather(tables.store_station_map(spark, tables_dir),
                                 tables.weather_obs(spark, tables_dir))


def sales_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations: sales joined to the same-day temperature of the store's station."""
    return load_observations(spark, tables_dir)


def _ratings(spark: SparkSession, tables_dir: str, scheme: str, span_width: int | None = None):
    obs = load_observations(spark, tables_dir)
    if span_width is not None:
        obs_ops.bin_span_check(obs, span_width)
    return obs_ops.ratings(obs, scheme)


def ratings_temp7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of store-item entities in 7-degree temperature contexts."""
    return _ratings(spark, tables_dir, "temp7")


def ratings_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of store-item entities in week-of-year contexts."""
    return _ratings(spark, tables_dir, "week")


def ratings_temp3_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings in contexts crossing 3-degree bins with the week."""
    return _ratings(spark, tables_dir, "temp3_week", span_width=3)


def ratings_temp4_week_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings in contexts crossing 4-degree bins, the week and the weekend flag."""
    return _ratings(spark, tables_dir, "temp4_week_weekend", span_width=4)


def ratings_shifted5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with three overlapping 5-degree binnings (offsets 0, +3, -3)."""
    from thermocast.functions.encoding import entity_id

    obs = load_observations(spark, tables_dir)
    return obs.select(
        "date", "store_nbr", "item_nbr", "tavg", entity_id().alias("entity_id"),
        context_id("shift5_0").alias("ctx_0"), context_id("shift5_p3").alias("ctx_p3"),
        context_id("shift5_m3").alias("ctx_m3"), "units",
    )


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test bucket of every observed (store, item, day)."""
    return obs_ops.holdout_split(load_observations(spark, tables_dir))


def scoring_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity and 7-degree context of every test rating, duplicates kept."""
    from thermocast.functions.split import holdout_bucket

    r = obs_ops.ratings(load_observations(spark, tables_dir), "temp7")
    return r.where(is_test_bucket(holdout_bucket())).select("entity_id", "context_id")


# --- profiles ----------------------------------------------------------------


def zero_sales_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows recording zero units, before any join."""
    return sales_ops.zero_sales_count(tables.unit_sales(spark, tables_dir))


def temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest usable average temperature of the raw weather."""
    return weather_ops.temperature_range(tables.weather_obs(spark, tables_dir))


def missing_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of weather rows before 2013-04-01 without an average temperature."""
    return weather_ops.missing_temperature(tables.weather_obs(spark, tables_dir))


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, zero ratings and negative context ids per context scheme."""
    return profiles.ratings_profile(load_observations(spark, tables_dir))


def preview_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three 7-degree ratings in a defined order."""
    return profiles.preview_ratings(load_observations(spark, tables_dir))


def station_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped station: usable, missing-only and absent days of the sales period."""
    return profiles.station_weather_coverage(tables.weather_obs(spark, tables_dir),
                                             tables.store_station_map(spark, tables_dir))


def store_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: sales rows matched to weather and those lost, with the reason."""
    i = Inputs.load(spark, tables_dir)
    return profiles.store_join_coverage(i.sales, i.store_station, i.weather)


def item_demand_change_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and 7-degree bin: mean units and the change from the next colder bin."""
    return profiles.item_demand_change_by_bin(load_observations(spark, tables_dir))


def station_temperature_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days without a usable temperature per mapped station."""
    return profiles.station_temperature_gaps(tables.weather_obs(spark, tables_dir),
                                             tables.store_station_map(spark, tables_dir))


def context_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and density of the rating matrix under each context scheme."""
    return profiles.context_sparsity(load_observations(spark, tables_dir))


def context_collision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossed context ids standing for more than one bin/week/weekend combination."""
    return profiles.context_collision_check(load_observations(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows and stores per arrival lag in days."""
    return sales_ops.late_arrival_profile(tables.unit_sales(spark, tables_dir))


def sales_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats and restatements in the sales feed."""
    return sales_ops.sales_key_profile(tables.unit_sales(spark, tables_dir))


def temperature_demand_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: units across 7-degree temperature bins."""
    return profiles.temperature_demand_curve(load_observations(spark, tables_dir))


def item_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: correlation of daily units with the temperature, and the slope."""
    return profiles.item_temperature_correlation(load_observations(spark, tables_dir))


def weekend_uplift_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: weekend against weekday mean units."""
    return profiles.weekend_uplift_by_item(load_observations(spark, tables_dir))


def approx_units_quantiles_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of units per 7-degree bin."""
    return profiles.approx_units_quantiles_by_bin(load_observations(spark, tables_dir))


def approx_distinct_entities_by_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct store-items per context and scheme."""
    return profiles.approx_distinct_entities_by_context(load_observations(spark, tables_dir))


# --- scoring outside predictions and baselines --------------------------------


def _tests_and_forecasts(spark: SparkSession, tables_dir: str):
    i = Inputs.load(spark, tables_dir, forecasts=True)
    return scoring.test_observations(i.observations()), i.forecasts


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook holdout MAE, RMSE and RMSLE of every outside model."""
    return scoring.forecast_metrics(*_tests_and_forecasts(spark, tables_dir))


def forecast_metrics_pair_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of every outside model with the pair-join weighting."""
    return scoring.forecast_metrics_pair_join(*_tests_and_forecasts(spark, tables_dir))


def forecast_errors_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every outside model per item."""
    return scoring.forecast_errors_by_item(*_tests_and_forecasts(spark, tables_dir))


def weighted_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings with the 7-degree model's cell prediction and the number of ratings in the cell."""
    return scoring.weighted_predictions(*_tests_and_forecasts(spark, tables_dir))


def match_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings matched to the 7-degree model's cell predictions, one row per pair."""
    return scoring.match_predictions(*_tests_and_forecasts(spark, tables_dir))


def error_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals of every scored test rating of the outside 7-degree model."""
    return scoring.error_terms_frame(*_tests_and_forecasts(spark, tables_dir))


def forecast_metrics_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every outside model per store."""
    return scoring.forecast_metrics_by_store(*_tests_and_forecasts(spark, tables_dir))


def forecast_errors_by_temperature_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every outside model per 7-degree bin of the test day's temperature."""
    return scoring.forecast_errors_by_temperature_bin(*_tests_and_forecasts(spark, tables_dir))


def align_member_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three shifted-bin member predictions per test (entity, temperature)."""
    return scoring.align_member_predictions(*_tests_and_forecasts(spark, tables_dir))


def mean_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of the three shifted-bin member predictions per test (entity, temperature)."""
    return scoring.mean_prediction(*_tests_and_forecasts(spark, tables_dir))


def ensemble_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the mean of the three outside member forecasts."""
    return scoring.ensemble_forecast_metrics(*_tests_and_forecasts(spark, tables_dir))


def _train_test(spark: SparkSession, tables_dir: str):
    obs = load_observations(spark, tables_dir)
    return scoring.train_observations(obs), scoring.test_observations(obs)


def baseline_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of predicting the global training mean."""
    return scoring.baseline_global_mean(*_train_test(spark, tables_dir))


def baseline_entity_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of predicting each store-item's training mean."""
    return scoring.baseline_entity_mean(*_train_test(spark, tables_dir))


def baseline_cell_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of predicting each 7-degree cell's training mean."""
    return scoring.baseline_cell_mean(*_train_test(spark, tables_dir))


# --- factor models -------------------------------------------------------------


def forecast_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the factor model on 7-degree temperature bins."""
    return forecasts.forecast(load_observations(spark, tables_dir), "temp7")


def forecast_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the factor model on the week of the year."""
    return forecasts.forecast(load_observations(spark, tables_dir), "week")


def forecast_temp_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the factor model on 3-degree bins crossed with the week."""
    return forecasts.forecast(load_observations(spark, tables_dir), "temp3_week")


def forecast_temp_week_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the factor model on 4-degree bins, week and weekend."""
    return forecasts.forecast(load_observations(spark, tables_dir), "temp4_week_weekend")


def forecast_temp_time_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7-degree model trained before 2013-04-01 and scored on later days."""
    return forecasts.forecast_time_holdout(load_observations(spark, tables_dir), "temp7")


def forecast_week_time_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week model trained before 2013-04-01 and scored on later days."""
    return forecasts.forecast_time_holdout(load_observations(spark, tables_dir), "week")


def forecast_temp_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7-degree model with a random row split and an unseeded fit."""
    return forecasts.forecast_random_split(load_observations(spark, tables_dir), "temp7")


def forecast_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the shifted 5-degree ensemble."""
    return forecasts.forecast_ensemble(load_observations(spark, tables_dir))


def compare_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four single-context models and the ensemble on one holdout."""
    return forecasts.compare_forecasts(load_observations(spark, tables_dir))


def rank_sweep_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the 7-degree model for ranks 4, 8 and 12."""
    return forecasts.rank_sweep(load_observations(spark, tables_dir))


def bin_width_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the non-negative model for bin widths 3 to 15."""
    return forecasts.bin_width_sweep(load_observations(spark, tables_dir))


def factor_training_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training objective after each ALS iteration of the 7-degree model."""
    return forecasts.training_trace(load_observations(spark, tables_dir))


def fit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity and context factors of the 7-degree model; the model is saved for scoring."""
    _, factors = forecasts.fit_factors(load_observations(spark, tables_dir),
                                       save_path=run_dir(spark, "fit_factors"))
    return factors


def predict_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-degree model predictions for every test rating seen in training."""
    return forecasts.predict_units(load_observations(spark, tables_dir))


def fit_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the three shifted-bin members; the models are saved for scoring."""
    _, factors = forecasts.fit_ensemble(load_observations(spark, tables_dir),
                                        save_path=run_dir(spark, "fit_ensemble"))
    return factors


def predict_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test rating: the three member predictions and their mean."""
    return forecasts.predict_ensemble(load_observations(spark, tables_dir))


def predict_unsold_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for store-items on days with a temperature but no sales row."""
    i = Inputs.load(spark, tables_dir)
    return forecasts.predict_unsold_days(i.observations(), i.sales, i.store_station, i.weather)


def top_items_per_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and 7-degree bin: the five items with the highest predicted units."""
    return forecasts.top_items_per_temperature(load_observations(spark, tables_dir))


def recommend_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store the five items it never carried that should sell best there."""
    return forecasts.recommend_new_items(tables.unit_sales(spark, tables_dir))


def publish_best_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete table of 7-degree predictions, new or current ones, written to the shared folder."""
    i = Inputs.load(spark, tables_dir, forecasts=True)
    current = i.forecasts.where("model = 'temp7'").select("entity_id", "context_id", "prediction")
    path = run_dir(spark, "published-forecast")
    forecasts.best_forecast(i.observations(), current).write.parquet(path)
    return spark.read.parquet(path)


def forecast_rain_snow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of demand as a linear function of temperature, rain, snow and weekend."""
    i = Inputs.load(spark, tables_dir)
    return linear_model.forecast_from_weather(i.sales, i.store_station, i.weather)


# --- versions, gaps and events ------------------------------------------------


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which units and temperature were known for each observation, and from when to when."""
    i = Inputs.load(spark, tables_dir)
    return history.observation_history(i.sales, i.store_station, i.weather)


def fill_missing_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of every station with its temperature, filled where it was not reported."""
    return weather_ops.fill_missing_temperature(tables.weather_obs(spark, tables_dir))


def storm_demand_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's demand in the days before and after a storm, against its usual level."""
    i = Inputs.load(spark, tables_dir)
    return storms.storm_demand_effect(i.sales, i.store_station, i.weather)


def stocking_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units short and left with stock levels set by temperature, and with flat ones."""
    i = Inputs.load(spark, tables_dir)
    return stocking.stocking_backtest(i.sales, i.store_station, i.weather)


def find_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without a sale that are too unlikely for low demand."""
    i = Inputs.load(spark, tables_dir)
    return demand.find_stockouts(i.sales, i.store_station, i.weather)


def weather_adjusted_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's monthly growth over a year, with and without what the weather explains."""
    i = Inputs.load(spark, tables_dir)
    return demand.weather_adjusted_growth(i.sales, i.store_station, i.weather)


def forecast_new_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new stores sold in their first four weeks, beside the forecast from other stores."""
    i = Inputs.load(spark, tables_dir)
    return demand.forecast_new_stores(i.sales, i.store_station, i.weather)


# --- positions of stores and stations ------------------------------------------


def nearest_reporting_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily temperature from the nearest station that reported one."""
    return sites.nearest_reporting_temperature(
        tables.weather_obs(spark, tables_dir), tables.store_sites(spark, tables_dir),
        tables.station_sites(spark, tables_dir))
