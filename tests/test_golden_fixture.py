"""Preparation, joins, contexts and profiles on the hand-made fixture."""

from __future__ import annotations

import datetime

import pytest
from result_checks import JOB_FAILURE
from pyspark.sql import functions as F

import fixtures as fx
from thermocast.functions.encoding import context_id, entity_id
from thermocast.operators import observations as obs_ops
from thermocast.operators import profiles, sales as sales_ops, weather as weather_ops
from thermocast.sources import csv_files


@pytest.fixture
def obs(spark):
    return obs_ops.observations(fx.sales(spark), fx.key(spark), fx.weather(spark))


def test_prepared_weather_rows(spark):
    got = weather_ops.prepared_weather(fx.weather(spark)).collect()
    assert sorted(tuple(r) for r in got) == sorted([
        (1, 12, 1, 1, 0, 1, 42), (1, 12, 1, 6, 0, 0, -1), (1, 12, 1, 7, 1, 1, -8),
        (2, 12, 2, 29, 8, 0, 0), (2, 12, 12, 31, 52, 0, 7), (3, 12, 7, 4, 26, 0, 101),
    ])


def test_store_weather_has_eight_rows(spark):
    assert obs_ops.store_weather(fx.key(spark), fx.weather(spark)).count() == 8


def test_observations_and_every_context(obs):
    cols = [
        F.col("date"), entity_id().alias("e"), F.col("units"), F.col("tavg"), F.col("weekend"),
        *[context_id(s).alias(s) for s in ("temp7", "week", "temp3_week", "temp4_week_weekend",
                                           "shift5_0", "shift5_p3", "shift5_m3")],
    ]
    got = sorted(tuple(r) for r in obs.select(*cols).collect())
    D = datetime.date
    assert got == sorted([
        (D(2012, 1, 1), 1001, 0, 42, 1, 6, 0, 14, 110, 8, 9, 7),
        (D(2012, 1, 1), 1002, 0, 42, 1, 6, 0, 14, 110, 8, 9, 7),
        (D(2012, 1, 1), 1003, 0, 42, 1, 6, 0, 14, 110, 8, 9, 7),
        (D(2012, 1, 6), 1001, 5, -1, 0, -1, 0, -1, -1, -1, 0, -1),
        (D(2012, 1, 7), 2111, 12, -8, 1, -2, 1, 97, 1098, -2, -1, -3),
        (D(2012, 2, 29), 3009, 7, 0, 0, 0, 8, 800, 8000, 0, 0, -1),
        (D(2012, 12, 31), 3009, 0, 7, 0, 1, 52, 5202, 52001, 1, 2, 0),
    ])


def test_profiles(spark, obs):
    assert sales_ops.zero_sales_count(fx.sales(spark)).first()["n_zero"] == 4
    r = weather_ops.temperature_range(fx.weather(spark)).first()
    assert (r["min_tavg"], r["max_tavg"], r["n_usable"]) == (-8, 101, 6)
    m = weather_ops.missing_temperature(fx.weather(spark)).first()
    assert (m["n"], m["n_missing"]) == (7, 1)
    prof = {r["scheme"]: tuple(r)[1:] for r in profiles.ratings_profile(obs).collect()}
    assert prof["temp7"] == (7, 4, 2)
    assert prof["temp3_week"] == (7, 4, 1)


def test_collision_found(spark, obs):
    # week 1 at -8 degrees and week 0 at +291: both crossed ids are 97
    extra = obs.limit(1).select(
        F.lit(datetime.date(2012, 1, 2)).alias("date"), "store_nbr", "item_nbr", "units",
        "station_nbr", F.lit(291).alias("tavg"), F.lit(0).alias("week"), F.lit(0).alias("weekend"))
    got = profiles.context_collision_check(obs.unionByName(extra)).collect()
    assert [(r["scheme"], r["context_id"], r["n_sources"]) for r in got] == [("temp3_week", 97, 2)]


@pytest.mark.parametrize("bad", ["", "abc", " 51", "5.0", "+5", "51\n"])
def test_malformed_temperature_fails(spark, bad):
    w = fx.weather(spark, fx.WEATHER_ROWS + [(1, datetime.date(2012, 3, 1), bad)])
    if bad == "":
        w = w.withColumn("tavg", F.when(F.col("tavg") == "", F.lit("")).otherwise(F.col("tavg")))
    with pytest.raises(JOB_FAILURE):
        weather_ops.usable_weather(w).collect()


def test_lowercase_m_is_bad_not_missing(spark):
    w = fx.weather(spark, [(1, datetime.date(2012, 1, 1), "m"), (1, datetime.date(2012, 1, 2), "M"),
                           (1, datetime.date(2012, 1, 3), None), (1, datetime.date(2012, 1, 4), "7")])
    reasons = sorted((r["date"].day, r["reason"]) for r in
                     weather_ops.quarantine_weather(w).select("date", "reason").collect())
    assert reasons == [(1, "bad_tavg"), (2, "missing_tavg"), (3, "missing_tavg"), (4, None)]


def test_item_out_of_range_fails(spark):
    s = fx.sales(spark, fx.SALES_ROWS + [(datetime.date(2012, 1, 1), 1, 1000, 3)])
    obs = obs_ops.observations(s, fx.key(spark), fx.weather(spark))
    with pytest.raises(JOB_FAILURE):
        obs_ops.ratings(obs, "temp7").collect()


def test_latest_sales_keeps_newest_even_null(spark):
    t1, t2 = datetime.datetime(2012, 1, 2), datetime.datetime(2012, 2, 2)
    rows = [(datetime.date(2012, 1, 1), 1, 1, 5, t1), (datetime.date(2012, 1, 1), 1, 1, None, t2),
            (datetime.date(2012, 1, 1), 1, 1, 5, t1), (datetime.date(2012, 1, 1), 1, 2, 3, t1)]
    df = spark.createDataFrame(rows, "date DATE, store_nbr BIGINT, item_nbr INT, units INT, "
                                     "loaded_at TIMESTAMP")
    got = sorted((r["item_nbr"], r["units"]) for r in sales_ops.latest_sales(df).collect())
    assert got == [(1, None), (2, 3)]
    again = sales_ops.latest_sales(sales_ops.latest_sales(df))
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        tuple(r) for r in sales_ops.latest_sales(df).collect())


def test_prepared_sales_dates_before_2000(spark):
    s = fx.sales(spark, [(datetime.date(1998, 3, 4), 1, 1, 2)])
    assert tuple(csv_files.prepared_sales(s).first()) == (1, -2, 3, 4, 1, 2)
