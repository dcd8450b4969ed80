"""Stockouts, growth and new stores on hand-made rows. All sales and temperatures are made up."""

from __future__ import annotations

import datetime
import re

import pytest

from result_checks import assert_same_rows
from thermocast.operators import demand
from thermocast.sources.tables import SALES_SCHEMA, WEATHER_MEASUREMENTS, WEATHER_SCHEMA

START = datetime.date(2012, 1, 1)


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=n)


def feeds(spark, units, temperatures, stations=((1, 1), (2, 1), (3, 1))):
    """``units`` by (store, item, day) and ``temperatures`` by day, each sent twice: first a wrong version."""
    early, late = datetime.datetime(2014, 1, 1), datetime.datetime(2014, 1, 2)
    sales = [(day(d), s, i, u if t == late else 77, t) for (s, i, d), u in units.items() for t in (early, late, late)]
    weather = [(1, day(d), *[v if m == "tavg" else "M" for m in WEATHER_MEASUREMENTS], t)
               for d, tavg in temperatures.items() for v, t in (("99", early), (tavg, late), (tavg, late))]
    return (spark.createDataFrame(sales, SALES_SCHEMA), spark.createDataFrame(stations, "store_nbr BIGINT, station_nbr INT"),
            spark.createDataFrame(weather, WEATHER_SCHEMA))


def test_stockouts(spark):
    sold = {d: 4 for d in range(40)}
    sold |= {d: 0 for d in range(10, 18)}      # a run, with a day without a temperature and one without units
    sold |= {13: None, 30: 0, 31: 0, 34: 0}    # runs too short to be unlikely
    sold |= {20: 0, 21: 0, 22: 0, 23: 5, 24: 0, 25: 0}  # day 23 has no temperature, and still ends the run
    units = {(1, 1, d): u for d, u in sold.items()} | {(1, 2, d): 0 for d in range(40)}  # item 2 never sold
    temperatures = {d: "M" if d in (12, 23) else "70" for d in range(40)}
    got = demand.find_stockouts(*feeds(spark, units, temperatures), below=0.01).collect()
    seen = [u for d, u in sold.items() if u is not None and d not in (12, 23)]
    share, mean = seen.count(0) / len(seen), sum(seen) / len(seen)
    assert_same_rows(got, [(1, 1, day(10), day(17), 6, share ** 6, 6 * mean)])


def test_growth_splits_off_what_the_weather_explains(spark):
    # 2 units in the cold and 6 in the warmth; the second year is warm and sells half as much again
    units = {(1, 1, d): 2 for d in range(5)} | {(1, 1, d): 6 for d in range(100, 105)}
    units |= {(1, 1, 364 + d): 9 for d in range(5)} | {(1, 1, 370): 9, (2, 1, 0): 0, (2, 1, 364): 3, (3, 1, 365): 1}
    temperatures = {d: "10" if d < 50 else "70" for d in (*range(5), *range(100, 105), *range(364, 371))}
    got = demand.weather_adjusted_growth(*feeds(spark, units, temperatures)).collect()
    warm = (5 * 6 + 6 * 9) / 11
    dec, jan = datetime.date(2012, 12, 1), datetime.date(2013, 1, 1)
    want = [(1, dec, 2, 18, 4, 4.5, warm / 2, 9 / warm), (1, jan, 3, 27, 6, 4.5, warm / 2, 9 / warm),
            (2, dec, 1, 3, 0, None, None, None)]
    assert_same_rows(got, want)


@pytest.mark.parametrize("later", [5, 500])
def test_new_stores_are_forecast_from_earlier_sales_elsewhere(spark, later):
    units = {(1, 1, 0): 2, (1, 1, 1): 5, (1, 1, 2): None, (1, 2, 40): 3,
             (2, 1, 27): 8,                                       # opened a day too early to be new
             (1, 1, 40): later, (1, 1, 41): later,                # from the opening day on: no part of the forecast
             (3, 1, 40): 4, (3, 1, 41): 6, (3, 1, 67): 1, (3, 1, 68): 9, (3, 2, 41): 7, (3, 1, 42): 2}
    temperatures = {d: "50" for d in (0, 1, 2, 27, 40, 41, 67, 68)} | {42: "90"}
    got = demand.forecast_new_stores(*feeds(spark, units, temperatures)).collect()
    assert_same_rows(got, [(3, 1, day(40), 4, 3, 11, 15.0), (3, 2, day(40), 1, 0, 0, 0.0)])


def test_empty_feeds(spark):
    sales, key, weather = feeds(spark, {(1, 1, 0): 1}, {0: "1"})
    for job in (demand.find_stockouts, demand.weather_adjusted_growth, demand.forecast_new_stores):
        assert job(sales.limit(0), key, weather.limit(0)).collect() == []


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [demand.weather_adjusted_growth, demand.find_stockouts])
def test_one_shuffle_by_store_and_item_serves_all_steps(spark, job):
    inputs = feeds(spark, {(1, 1, d): d % 3 for d in range(9)}, {d: "50" for d in range(9)})
    plan = plan_of(job(*inputs))
    assert len(re.findall(r"Exchange hashpartitioning\(store_nbr#\w+, item_nbr#", plan)) == 1
    assert not re.search(r"hashpartitioning\(date#\w+, store_nbr#", plan)


def test_new_store_forecasts_read_sums_rather_than_sales(spark):
    inputs = feeds(spark, {(s, 1, d): 2 for s, first in ((1, 0), (2, 40)) for d in range(first, 70)},
                   {d: "50" for d in range(70)})
    result = demand.forecast_new_stores(*inputs)
    assert "loaded_at" not in plan_of(result)
    assert [(r["store_nbr"], r["n_days"], r["n_scored"], r["predicted_units"]) for r in result.collect()] == [
        (2, 28, 28, 56.0)]
