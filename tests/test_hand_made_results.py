"""Cleaning, profiles and scoring against results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime
import hashlib
import math

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from result_checks import assert_same_rows
from thermocast.operators import observations as obs_ops
from thermocast.operators import profiles, scoring
from thermocast.operators import sales as sales_ops
from thermocast.operators import weather as weather_ops
from thermocast.plans import batch_jobs
from thermocast.sources.tables import SALES_SCHEMA

D = datetime.date
JAN_1, JAN_6, JAN_7, JAN_8 = (D(2012, 1, n) for n in (1, 6, 7, 8))
PERIOD = ("2012-01-01", "2012-01-10")
T1, T2 = datetime.datetime(2012, 1, 2), datetime.datetime(2012, 2, 2)


@pytest.fixture
def obs(spark):
    return obs_ops.observations(fx.sales(spark), fx.key(spark), fx.weather(spark))


# --- cleaning ---------------------------------------------------------------------


def test_drop_missing_temperature(spark):
    repeated = fx.WEATHER_ROWS + [fx.WEATHER_ROWS[0], (1, JAN_8, None)]
    raw = fx.weather(spark, repeated)
    kept = weather_ops.drop_missing_temperature(raw)
    assert kept.columns == raw.columns
    assert_same_rows(kept.select("station_nbr", "date", "tavg").collect(), [
        (1, JAN_1, "42"), (1, JAN_1, "42"), (1, JAN_6, "-1"), (1, JAN_7, "-8"),
        (2, D(2012, 2, 29), "0"), (2, D(2012, 12, 31), "7"), (3, D(2012, 7, 4), "101")])


def test_latest_weather_takes_corrections(spark):
    first = fx.weather(spark, [(1, JAN_1, "42"), (1, JAN_6, "5"), (2, JAN_1, "M")])
    second = fx.weather(spark, [(1, JAN_1, "M"), (2, JAN_1, "9"), (2, JAN_1, "9")]).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 HOUR"))
    got = weather_ops.latest_weather(second.unionByName(first))
    assert got.columns == first.columns
    assert_same_rows(got.select("station_nbr", "date", "tavg").collect(),
                     [(1, JAN_1, "M"), (1, JAN_6, "5"), (2, JAN_1, "9")])


def test_quarantined_sales_have_the_first_reason_that_applies(spark):
    rows = [(JAN_1, 1, 1, 0), (JAN_1, 1, 2, None), (JAN_1, 1, 3, -1), (JAN_1, 1, 1000, 2), (JAN_1, 1, -1, 2),
            (JAN_1, 5, 4, 2), (JAN_1, 5, 1000, None), (JAN_1, 5, 1000, -3), (JAN_1, 5, 1000, 3)]
    got = sales_ops.quarantine_sales(fx.sales(spark, rows), fx.key(spark))
    assert_same_rows(got.select("store_nbr", "item_nbr", "units", "reason").collect(), [
        (1, 1, 0, None), (1, 2, None, "null_units"), (1, 3, -1, "negative_units"), (1, 1000, 2, "item_out_of_range"),
        (1, -1, 2, "item_out_of_range"), (5, 4, 2, "unmapped_store"), (5, 1000, None, "null_units"),
        (5, 1000, -3, "negative_units"), (5, 1000, 3, "item_out_of_range")])


def test_scoring_pairs_are_the_cells_of_the_test_buckets(spark, scratch_dir):
    days = [JAN_1, JAN_6, JAN_7]
    rows = [(d, s, i, 1) for d in days for s in (1, 2) for i in range(1, 9)]
    rows.append(rows[0])
    rows.append(next(r for r in rows if _bucket(r) >= 8))  # a test rating that the feed holds twice
    for name, df in (("unit_sales", fx.sales(spark, rows)), ("weather_obs", fx.weather(spark)),
                     ("store_station_map", fx.key(spark))):
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    bins = {JAN_1: 6, JAN_6: -1, JAN_7: -2}
    assert_same_rows(batch_jobs.scoring_pairs(spark, scratch_dir).collect(),
                     [(r[1] * 1000 + r[2], bins[r[0]]) for r in rows if _bucket(r) >= 8])


def _bucket(row):
    date, store, item, _ = row
    return int(hashlib.md5(f"0|{store}|{item}|{date}".encode()).hexdigest()[:8], 16) % 10


# --- profiles -----------------------------------------------------------------------


def test_preview_ratings(obs):
    assert_same_rows(profiles.preview_ratings(obs).collect(),
                     [(1, JAN_1, 1001, 6, 0), (2, JAN_1, 1002, 6, 0), (3, JAN_1, 1003, 6, 0)])


def test_station_weather_coverage(spark):
    got = profiles.station_weather_coverage(fx.weather(spark), fx.key(spark), *PERIOD).collect()
    assert_same_rows(got, [(1, 2, 3, 1, 6), (2, 1, 0, 0, 10), (9, 1, 0, 0, 10)])


def test_station_temperature_gaps(spark):
    got = profiles.station_temperature_gaps(fx.weather(spark), fx.key(spark), *PERIOD).collect()
    last = D(2012, 1, 10)
    assert_same_rows(got, [(1, D(2012, 1, 2), D(2012, 1, 5), 4), (1, JAN_8, last, 3), (2, JAN_1, last, 10),
                           (9, JAN_1, last, 10)])


def test_store_join_coverage(spark):
    sales = fx.sales(spark, fx.SALES_ROWS + [(JAN_1, 2, 1, None)])
    got = profiles.store_join_coverage(sales, fx.key(spark), fx.weather(spark)).collect()
    # rows, matched, without a station, without a temperature, without units
    assert_same_rows(got, [(1, 5, 4, 0, 1, 0), (2, 2, 1, 0, 0, 1), (3, 2, 2, 0, 0, 0), (4, 1, 0, 0, 1, 0),
                           (5, 1, 0, 1, 0, 0)])


def test_context_sparsity(obs):
    got = [r for r in profiles.context_sparsity(obs).collect() if r["scheme"] in ("temp7", "week")]
    assert_same_rows(got, [("temp7", 7, 5, 5, 7, 7 / 25, 1), ("week", 7, 5, 4, 6, 6 / 20, 2)])


def test_late_arrivals(spark):
    got = sales_ops.late_arrival_profile(fx.sales(spark)).collect()
    assert_same_rows(got, [(366, 5, 3), (361, 1, 1), (360, 1, 1), (359, 1, 1), (307, 1, 1), (1, 1, 1)])


def test_sales_keys(spark):
    rows = [(JAN_1, 1, 1, 5, T1), (JAN_1, 1, 1, 5, T1), (JAN_1, 1, 1, None, T2),  # sent twice, then taken back
            (JAN_1, 1, 2, 3, T1), (JAN_1, 2, 1, 4, T1), (JAN_1, 2, 1, 4, T2)]      # restated without a change
    got = sales_ops.sales_key_profile(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert_same_rows(got, [(6, 3, 1, 2, 1)])


def test_item_profiles(obs):
    assert_same_rows(profiles.item_temperature_correlation(obs).collect(), [
        (1, 2, -1.0, -5 / 43), (2, 1, None, None), (3, 1, None, None), (9, 2, -1.0, -1.0), (111, 1, None, None)])
    assert_same_rows(profiles.weekend_uplift_by_item(obs).collect(), [
        (1, 1, 1, 0.0, 5.0, 0.0), (2, 1, 0, 0.0, None, None), (3, 1, 0, 0.0, None, None),
        (9, 0, 2, None, 3.5, None), (111, 1, 0, 12.0, None, None)])
    assert_same_rows(profiles.item_demand_change_by_bin(obs).collect(), [
        (1, -1, 1, 5.0, None, None), (1, 6, 1, 0.0, -5.0, 7), (2, 6, 1, 0.0, None, None), (3, 6, 1, 0.0, None, None),
        (9, 0, 1, 7.0, None, None), (9, 1, 1, 0.0, -7.0, 1), (111, -2, 1, 12.0, None, None)])


# --- scoring ------------------------------------------------------------------------


def rated(spark, rows):
    """Ratings from (store, item, tavg, units), all on a weekday of week 0."""
    return spark.createDataFrame(
        [(s, i, s * 1000 + i, t, 0, 0, u) for s, i, t, u in rows],
        "store_nbr BIGINT, item_nbr INT, entity_id BIGINT, tavg INT, week INT, weekend INT, units INT")


@pytest.fixture
def tests(spark):
    return rated(spark, [(1, 1, 42, 4), (1, 1, 42, 1), (1, 2, 42, 3), (2, 3, -1, 9)])


@pytest.fixture
def forecasts(spark):
    return spark.createDataFrame(
        [("temp7", 1001, 6, 2.0), ("temp7", 1001, 6, 2.0), ("temp7", 1002, 6, 3.0), ("temp7", 2003, 6, 1.0),
         ("temp7", 2003, -1, None), ("week", 1001, 0, 4.0)],
        "model STRING, entity_id BIGINT, context_id INT, prediction DOUBLE")


def test_error_terms(tests, forecasts):
    assert_same_rows(scoring.error_terms_frame(tests, forecasts).collect(), [
        (1001, 6, 4, 2.0, 2.0, 4.0, math.log(3 / 5)), (1001, 6, 1, 2.0, 1.0, 1.0, math.log(3 / 2)),
        (1002, 6, 3, 3.0, 0.0, 0.0, 0.0)])


def test_errors_by_item_store_and_bin(tests, forecasts):
    rmse, week_rmse = math.sqrt(5 / 3), math.sqrt(4.5)
    assert_same_rows(scoring.forecast_errors_by_item(tests, forecasts).collect(), [
        ("temp7", 1, 2, 2, 1.5, math.sqrt(2.5)), ("temp7", 2, 1, 1, 0.0, 0.0), ("temp7", 3, 1, 0, None, None),
        ("week", 1, 2, 2, 1.5, week_rmse), ("week", 2, 1, 0, None, None), ("week", 3, 1, 0, None, None)])
    assert_same_rows(scoring.forecast_metrics_by_store(tests, forecasts).collect(), [
        ("temp7", 1, 3, 3, 1.0, rmse), ("temp7", 2, 1, 0, None, None),
        ("week", 1, 3, 2, 1.5, week_rmse), ("week", 2, 1, 0, None, None)])
    assert_same_rows(scoring.forecast_errors_by_temperature_bin(tests, forecasts).collect(), [
        ("temp7", 6, 42, 3, 3, 1.0, rmse), ("temp7", -1, -7, 1, 0, None, None),
        ("week", 6, 42, 3, 2, 1.5, week_rmse), ("week", -1, -7, 1, 0, None, None)])


def test_baselines(spark, tests):
    train = rated(spark, [(1, 1, 42, 1), (1, 1, -1, 3), (1, 2, 42, 5)])
    expected = {scoring.baseline_global_mean: (4, 4, 9 / 4, math.sqrt(41 / 4)),   # 3 for all
                scoring.baseline_entity_mean: (4, 3, 5 / 3, math.sqrt(3)),         # 2 for item 1, 5 for item 2
                scoring.baseline_cell_mean: (4, 3, 5 / 3, math.sqrt(13 / 3))}      # 1 and 5
    for baseline, want in expected.items():
        assert_same_rows([tuple(baseline(train, tests).first())[:4]], [want])
