"""Histories, gaps, storms, stock levels and recommendations against hand-made rows and plain Python.

All rows are made up: small feeds with repeats, corrections, null units, late
rows, missing temperatures and a store without a station.
"""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from result_checks import JOB_FAILURE, assert_same_rows

from thermocast.functions.split import holdout_bucket
from thermocast.operators.history import observation_history
from thermocast.operators.observations import observations
from thermocast.operators.stocking import stocking_backtest
from thermocast.operators.storms import storm_demand_effect
from thermocast.operators.weather import fill_missing_temperature
from thermocast.plans import forecasts
from thermocast.plans.linear_model import forecast_from_weather
from thermocast.sources.tables import SALES_SCHEMA, WEATHER_MEASUREMENTS, WEATHER_SCHEMA

D = datetime.date
START = D(2013, 1, 1)


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2013, 1, 1) + datetime.timedelta(days=day, hours=hour)


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=n)


def weather_rows(spark, rows):
    """``rows`` are (station, date, loaded_at, measurements by name); the others are missing."""
    full = [(s, d, *[values.get(m, "M") for m in WEATHER_MEASUREMENTS], t) for s, d, t, values in rows]
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def station_key(spark, rows):
    return spark.createDataFrame(rows, "store_nbr BIGINT, station_nbr INT")


def test_history_of_one_observation(spark):
    sales = sales_rows(spark, [
        (day(0), 1, 7, 5, at(1)), (day(0), 1, 7, 5, at(1)),      # sent twice
        (day(0), 1, 7, None, at(4)), (day(0), 1, 7, 6, at(5)),   # taken back, then restated
        (day(0), 9, 7, 1, at(1)),                                # no station
    ])
    weather = weather_rows(spark, [(3, day(0), at(2), {"tavg": "40"}), (3, day(0), at(5), {"tavg": "41"}),
                                   (3, day(0), at(6), {"tavg": "M"}), (3, day(0), at(7), {"tavg": "41"})])
    got = observation_history(sales, station_key(spark, [(1, 3)]), weather).collect()
    assert_same_rows(got, [
        (day(0), 1, 7, at(2), at(4), 5, 40), (day(0), 1, 7, at(5), at(6), 6, 41), (day(0), 1, 7, at(7), None, 6, 41)])


def test_history_gives_what_was_known_at_any_time(spark):
    rng = random.Random(1)
    sales = [(day(rng.randrange(3)), rng.randrange(1, 4), 1, rng.choice([None, 0, 3, 8]), at(rng.randrange(20)))
             for _ in range(60)]
    sales = list({(d, s, i, t): (d, s, i, u, t) for d, s, i, u, t in sales}.values())
    reports = {(st, day(rng.randrange(3)), at(rng.randrange(20))): rng.choice(["M", "-3", "50"])
               for st in (1, 2) for _ in range(10)}
    stations = {1: 1, 2: 2}
    history = observation_history(
        sales_rows(spark, sales + sales[:9]), station_key(spark, list(stations.items())),
        weather_rows(spark, [(st, d, t, {"tavg": v}) for (st, d, t), v in reports.items()])).collect()
    for now in (at(n, 12) for n in range(20)):
        known = defaultdict(dict)
        for d, s, i, u, t in sorted(sales, key=lambda r: r[4]):
            if t <= now:
                known["sale"][d, s, i] = u
        for (st, d, t), v in sorted(reports.items(), key=lambda r: r[0][2]):
            if t <= now:
                known["report"][st, d] = v
        want = {(d, s, i, u, int(known["report"][stations[s], d])) for (d, s, i), u in known["sale"].items()
                if u is not None and known["report"].get((stations.get(s), d), "M") != "M"}
        got = [(r["date"], r["store_nbr"], r["item_nbr"], r["units"], r["tavg"]) for r in history
               if r["known_from"] <= now and (r["known_to"] is None or r["known_to"] > now)]
        assert set(got) == want and len(got) == len(want)


def test_history_deals_sales_out_once(spark):
    history = observation_history(sales_rows(spark, [(day(0), 1, 7, 5, at(1))]), station_key(spark, [(1, 3)]),
                                  weather_rows(spark, [(3, day(0), at(2), {"tavg": "40"})]))
    plan = history._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = [line for line in plan if "Exchange hashpartitioning" in line]
    assert dealt and not any("item_nbr" in line for line in dealt)
    assert sum("REPARTITION" in line for line in dealt) == 1


def test_missing_temperatures_are_filled_by_rule(spark):
    weather = weather_rows(spark, [
        (1, day(0), at(1), {"tmax": "50"}),                                  # nothing before it
        (1, day(1), at(1), {"tavg": "10"}), (1, day(1), at(9), {"tavg": "20", "tmax": "90", "tmin": "80"}),
        (1, day(3), at(1), {}),                                              # day 2 has no report at all
        (1, day(5), at(1), {"tmax": "41", "tmin": "20"}), (1, day(5), at(1), {"tmax": "41", "tmin": "20"}),
        (1, day(6), at(1), {"tavg": None}),
        (2, day(3), at(1), {"tavg": "-5"}),
    ])
    got = fill_missing_temperature(weather).collect()
    assert_same_rows(got, [
        (1, day(0), None, "none"), (1, day(1), 20.0, "reported"), (1, day(2), 22.625, "neighbours"),
        (1, day(3), 25.25, "neighbours"), (1, day(4), 27.875, "neighbours"), (1, day(5), 30.5, "extremes"),
        (1, day(6), None, "none"), (2, day(3), -5.0, "reported")])
    with pytest.raises(JOB_FAILURE):
        fill_missing_temperature(weather_rows(spark, [(1, day(0), at(1), {"tmax": "4x"})])).collect()


def test_storms_against_usual_days(spark):
    # a storm on day 10; item 1 sells 4 on usual days and 10 on the day before the storm
    sales = [(day(n), 1, 1, {9: 10, 10: None}.get(n, 4), at(n + 1)) for n in range(20)]
    sales += [(day(9), 1, 1, 1, at(1)), sales[3], (day(9), 1, 2, 5, at(10)), (day(9), 8, 1, 70, at(10))]
    weather = weather_rows(spark, [
        (3, day(10), at(11), {"preciptotal": " 1.00", "snowfall": "  T"}),
        (3, day(16), at(17), {"preciptotal": "5.00"}), (3, day(16), at(18), {"preciptotal": "0.99"}),  # corrected
        (4, day(2), at(3), {"snowfall": "2.0"}),  # a station that no store uses
    ])
    got = storm_demand_effect(sales_rows(spark, sales), station_key(spark, [(1, 3)]), weather).collect()
    # nothing for day 10, whose units are null, nor for item 2, which has no usual days
    assert_same_rows(got, [(1, k, 1, 10.0 if k == -1 else 4.0, 4.0, 2.5 if k == -1 else 1.0)
                           for k in (-3, -2, -1, 1, 2, 3)])


def test_stock_levels_against_plain_quantiles(spark):
    rng = random.Random(2)
    sales, weather = [], []
    for n in range(160):
        weather.append((3, day(n), at(n + 1), {"tavg": rng.choice(["M", "10", "30", "31"])}))
        for item in (1, 2):
            sales.append((day(n), 1, item, rng.choice([None, 0, 1, 2, 9]), at(n + 1)))
    sales += [(day(120), 1, 5, 3, at(121))]  # never sold before
    weather[120] = (3, day(120), at(121), {"tavg": "30"})
    got = {r["item_nbr"]: tuple(r)[1:] for r in stocking_backtest(
        sales_rows(spark, sales), station_key(spark, [(1, 3)]), weather_rows(spark, weather)).collect()}
    warmth = {d: int(v["tavg"]) // 7 for _, d, _, v in weather if v["tavg"] != "M"}
    past, later = defaultdict(list), defaultdict(list)
    for d, _, item, u, _ in sales:
        if u is not None and d in warmth:
            if d < D(2013, 4, 1):
                past[item, warmth[d]].append(u)
                past[item, None].append(u)
            else:
                later[item].append((warmth[d], u))
    level = {k: sorted(v)[math.ceil(len(v) * 9 / 10) - 1] for k, v in past.items()}
    for item, days in later.items():
        scored = [(u, level[item, w], level[item, None]) for w, u in days if (item, w) in level]
        assert got[item] == (
            len(days), len(scored), sum(max(u - t, 0) for u, t, _ in scored), sum(max(t - u, 0) for u, t, _ in scored),
            sum(max(u - f, 0) for u, _, f in scored), sum(max(f - u, 0) for u, _, f in scored))
    assert got[5] == (1, 0, 0, 0, 0, 0) and set(got) == set(later)


def test_weather_functions_against_plain_ridge(spark):
    rng = random.Random(3)
    sales, weather = [], []
    for n in range(200):
        values = {"tavg": str(rng.randrange(-10, 90)), "preciptotal": rng.choice(["  T", "0.30", "1.20"]),
                  "snowfall": rng.choice(["M", "2.0", None])}
        weather.append((3, day(n), at(n + 1), values))
        for item in (1, 2):
            sales.append((day(n), 1, item, rng.randrange(0, 9 * item), at(n + 1)))
    frame = sales_rows(spark, sales)
    got = forecast_from_weather(frame, station_key(spark, [(1, 3)]), weather_rows(spark, weather)).first()
    tests = {(r["date"], r["item_nbr"]) for r in frame.where(holdout_bucket() >= 8).collect()}

    def number(text):
        return float(text) if text not in (None, "M", "  T") else 0.0

    inputs = {d: [1, int(v["tavg"]) / 10, (int(v["tavg"]) / 10) ** 2, number(v["preciptotal"]), number(v["snowfall"]),
                  float(d.weekday() >= 5)] for _, d, _, v in weather}
    errors = []
    for item in (1, 2):
        part = [(d, u) for d, _, i, u, _ in sales if i == item]
        x = np.array([inputs[d] for d, _ in part if (d, item) not in tests])
        y = np.log1p([u for d, u in part if (d, item) not in tests])
        w = np.linalg.solve(x.T @ x + 0.1 * np.diag([0, 1, 1, 1, 1, 1]), x.T @ y)
        errors += [u - max(0.0, np.expm1(np.array(inputs[d]) @ w)) for d, u in part if (d, item) in tests]
    assert (got["n_test"], got["n_scored"]) == (len(errors), len(errors))
    assert got["mae"] == pytest.approx(np.abs(errors).mean(), rel=1e-9)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-9)


def test_new_items_are_those_that_alike_stores_sell(spark):
    # stores 1-6 sell items 1-6 well, stores 7-12 sell items 7-12 well; store 1 lacks 2 and 8, and 3 has no units
    sales = [(day(n), s, i, 20 if (s > 6) == (i > 6) else 1, at(n + 1))
             for n in range(6) for s in range(1, 13) for i in range(1, 13) if (s, i) not in ((1, 2), (1, 8), (1, 3))]
    sales += [(day(0), 1, 3, None, at(1)), (day(0), 99, 1, None, at(1))]
    rows = forecasts.recommend_new_items(sales_rows(spark, sales)).collect()
    assert [(r["store_nbr"], r["rank"], r["item_nbr"]) for r in sorted(rows)] == [(1, 1, 2), (1, 2, 8)]
    first, second = (r["prediction"] for r in sorted(rows))
    assert first > 10 > second >= 0


def test_better_forecast_is_published_and_completed(spark):
    sales = [(day(n), s, i, (s + i) * (1 + n % 3), at(n + 1)) for n in range(60) for s in (1, 2, 3) for i in (1, 2)]
    weather = weather_rows(spark, [(3, day(n), at(n + 1), {"tavg": str(7 * (n % 3))}) for n in range(60)])
    obs = observations(sales_rows(spark, sales), station_key(spark, [(s, 3) for s in (1, 2, 3)]), weather)
    schema = "entity_id BIGINT, context_id INT, prediction DOUBLE"
    bad = spark.createDataFrame([(1001, 0, 500.0), (1001, 0, 500.0), (1001, 1, None), (9001, 0, 4.0)], schema)
    rows = {(r["entity_id"], r["context_id"]): r for r in forecasts.best_forecast(obs, bad).collect()}
    assert len(rows) == 6 * 3 + 1 and rows[9001, 0]["source"] == "current"
    assert all(r["source"] == "new" and r["prediction"] >= 0 for k, r in rows.items() if k != (9001, 0))
    exact = spark.createDataFrame([(1001, c, 2.0 * (1 + c)) for c in range(3)], schema)
    rows = {(r["entity_id"], r["context_id"]): r for r in forecasts.best_forecast(obs, exact).collect()}
    assert [rows[1001, c]["source"] for c in range(3)] == ["current"] * 3 and rows[1001, 2]["prediction"] == 6.0
    assert rows[1002, 0]["source"] == "new"
    # nothing to compare: the current forecasts stay, the new ones fill the rest
    rows = forecasts.best_forecast(obs, bad.where(F.col("entity_id") == 9001)).collect()
    assert len(rows) == 19
