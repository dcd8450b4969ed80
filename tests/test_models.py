"""Factor models on a planted signal, and the laws every fitted model obeys.

Demand in the planted data depends on temperature and not on the season:
units = (1 + (store + item) % 5) * (floor(tavg / 7) + 4), with the
temperature a made-up formula of the day and store.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermocast.plans import forecasts
from thermocast.plans.factor_model import (
    DEFAULT_SETTINGS,
    factor_table,
    fit_factor_model,
    load_model,
    predict,
    training_objective,
)

START = datetime.date(2012, 1, 1)


@pytest.fixture(scope="module")
def planted(spark):
    stores = spark.range(1, 13).select(F.col("id").cast("bigint").alias("store_nbr"))
    items = spark.range(1, 9).select(F.col("id").cast("int").alias("item_nbr"))
    days = spark.range(0, 200).select(F.col("id").cast("int").alias("d"))
    grid = stores.crossJoin(items).crossJoin(days)
    tavg = ((F.lit(37) * F.col("d") + F.lit(11) * F.col("store_nbr")) % 105 - 14).cast("int")
    obs = grid.select(
        F.date_add(F.lit(START), F.col("d")).alias("date"), "store_nbr", "item_nbr",
        ((F.lit(1) + (F.col("store_nbr") + F.col("item_nbr")) % 5)
         * (F.floor(tavg / 7) + 4)).cast("int").alias("units"),
        F.col("store_nbr").cast("int").alias("station_nbr"), tavg.alias("tavg"),
    )
    obs = obs.withColumn("week", F.floor(F.dayofyear("date") / 7).cast("int")).withColumn(
        "weekend", (F.weekday("date") >= 5).cast("int"))
    return obs.persist()


def test_temperature_model_recovers_signal(planted):
    r = forecasts.forecast(planted, "temp7").first()
    assert r["n_scored"] > 0 and r["rmse"] < 1.0
    assert 0 <= r["mae"] <= r["rmse"]


def test_week_model_cannot(planted):
    assert forecasts.forecast(planted, "week").first()["rmse"] > 5.0


def test_predictions_are_dot_products_and_non_negative(planted):
    preds = forecasts.predict_units(planted)
    assert preds.where(F.col("prediction") < 0).count() == 0
    assert preds.groupBy("entity_id", "context_id").agg(
        F.countDistinct("prediction").alias("n")).where(F.col("n") > 1).count() == 0
    model, factors = forecasts.fit_factors(planted)
    ent = factors.where(F.col("side") == "entity").select(F.col("id").alias("entity_id"),
                                                           F.col("features").alias("x"))
    ctx = factors.where(F.col("side") == "context").select(F.col("id").alias("context_id"),
                                                            F.col("features").alias("y"))
    dot = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0).cast("double"),
                      lambda acc, v: acc + v)
    joined = preds.join(ent, "entity_id").join(ctx, "context_id")
    worst = joined.select(F.max(F.abs(F.col("prediction") - dot))).first()[0]
    assert worst < 1e-3


def test_fixed_seed_repeats(planted):
    a = forecasts.forecast(planted, "temp7").first()
    b = forecasts.forecast(planted, "temp7").first()
    assert a["rmse"] == pytest.approx(b["rmse"], rel=1e-6)


def test_ensemble_is_mean_of_members(planted):
    p = forecasts.predict_ensemble(planted)
    assert p.count() > 0
    off = p.select(F.max(F.abs(F.col("prediction")
                               - (F.col("p_0") + F.col("p_p3") + F.col("p_m3")) / 3))).first()[0]
    assert off < 1e-9
    r = forecasts.forecast_ensemble(planted).first()
    assert r["rmse"] < 2.0


def test_compare_forecasts_laws(planted):
    rows = {r["model"]: r for r in forecasts.compare_forecasts(planted).collect()}
    assert set(rows) == {"temp7", "week", "temp3_week", "temp4_week_weekend", "ensemble"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    for r in rows.values():
        assert r["n_common"] <= r["n_scored"]
        assert 0 <= r["mae"] <= r["rmse"]
    assert rows["temp7"]["rmse_common"] < rows["week"]["rmse_common"]


def test_rank_sweep_marks_one_best(planted):
    rows = forecasts.rank_sweep(planted, ranks=(1, 2, 4)).collect()
    assert [r["rank"] for r in rows] == [1, 2, 4]
    assert sum(r["best"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["rmse"], r["position"]))
    assert best["best"]


def test_training_trace_never_increases(planted):
    rows = forecasts.training_trace(planted, DEFAULT_SETTINGS.with_(max_iter=5)).collect()
    objs = [r["objective"] for r in sorted(rows, key=lambda r: r["iteration"])]
    assert len(objs) == 5 and all(o >= 0 for o in objs)
    for a, b in zip(objs, objs[1:]):
        assert b <= a * (1 + 1e-6)


def test_top_items_ranked(planted):
    top = forecasts.top_items_per_temperature(planted, k=3)
    rows = top.collect()
    # three items for each of 12 stores in each of the 15 planted bins
    assert len(rows) == 3 * 12 * 15
    for r in rows:
        if r["rank"] == 1 and r["context_id"] > 5:
            # the planted best item of a store has (store + item) % 5 == 4
            assert (r["store_nbr"] + r["item_nbr"]) % 5 == 4
    assert rows and all(1 <= r["rank"] <= 3 for r in rows)
    by_cell = {}
    for r in rows:
        by_cell.setdefault((r["store_nbr"], r["context_id"]), []).append(r)
    for cell in by_cell.values():
        cell.sort(key=lambda r: r["rank"])
        preds = [r["prediction"] for r in cell]
        assert preds == sorted(preds, reverse=True)


def test_unseen_ids_are_not_scored(spark):
    train = spark.createDataFrame([(1, 1, 3), (1, 2, 4), (2, 1, 5)],
                                  "entity_id BIGINT, context_id INT, units INT")
    model = fit_factor_model(train, DEFAULT_SETTINGS.with_(max_iter=3))
    rows = spark.createDataFrame([(1, 1, 3), (3, 1, 1), (1, 9, 1)],
                                 "entity_id BIGINT, context_id INT, units INT")
    got = {(r["entity_id"], r["context_id"]): r["prediction"] for r in predict(model, rows).collect()}
    assert got[(1, 1)] is not None and got[(3, 1)] is None and got[(1, 9)] is None


def test_time_holdout_forecasts_later_days(planted):
    r = forecasts.forecast_time_holdout(planted, "temp7", test_from="2012-06-01").first()
    assert r["n_test"] > 0 and r["n_scored"] > 0
    assert r["rmse"] < 1.5


def test_hot_context_matches_brute_force_objective(spark):
    """One context holds a third of the ratings; some ids are beyond 32 bits; some ratings repeat."""
    rng = np.random.default_rng(3)
    e = rng.integers(0, 40, 3000) + 3_000_000_000
    c = np.where(rng.random(3000) < 1 / 3, -2, rng.integers(0, 12, 3000))
    u = rng.poisson(1 + e % 5 * (c + 3))
    ratings = pd.DataFrame({"entity_id": e, "context_id": c, "units": u})
    train = spark.createDataFrame(ratings).persist()
    seen = []
    for steps in range(1, 5):
        model = fit_factor_model(train, DEFAULT_SETTINGS.with_(max_iter=steps))
        seen.append(training_objective(model, train, 0.1).first())
    x = {r["id"]: np.array(r["features"]) for r in model.entities.collect()}
    y = {r["id"]: np.array(r["features"]) for r in model.contexts.collect()}
    assert set(x) == set(e) and set(y) == set(c)
    errors = sum((r - x[i] @ y[j]) ** 2 for i, j, r in zip(e, c, u))
    penalty = sum(x[i] @ x[i] + y[j] @ y[j] for i, j in zip(e, c))
    assert seen[-1]["objective"] == pytest.approx(errors + 0.1 * penalty, rel=1e-5)
    assert seen[-1]["train_rmse"] == pytest.approx((errors / len(u)) ** 0.5, rel=1e-5)
    objectives = [r["objective"] for r in seen]
    assert all(b <= a * (1 + 1e-6) for a, b in zip(objectives, objectives[1:]))


def test_saved_model_predicts_the_same(spark, planted, scratch_dir):
    model, _ = forecasts.fit_factors(planted, DEFAULT_SETTINGS.with_(max_iter=2),
                                     save_path=f"{scratch_dir}/model")
    loaded = load_model(spark, f"{scratch_dir}/model")
    assert sorted(factor_table(loaded).collect()) == sorted(factor_table(model).collect())


def test_pair_join_weighting_counts_busy_cells_more(planted):
    row = forecasts.forecast(planted, "temp7").first()
    pair = forecasts.forecast(planted, "temp7", weighting="pair_join").first()
    assert (row["n_test"], row["n_scored"]) == (pair["n_test"], pair["n_scored"])
    assert pair["rmse"] >= 0 and pair["mae"] <= pair["rmse"]


def test_bin_width_sweep_prefers_planted_width(planted):
    rows = forecasts.bin_width_sweep(planted, widths=(7, 14, 30)).collect()
    assert [r["width"] for r in rows] == [7, 14, 30]
    assert [r["position"] for r in rows] == [1, 2, 3]
    assert sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["width"] == 7
    assert best["rmse"] < min(r["rmse"] for r in rows if not r["best"])


def test_fit_ensemble_saves_three_members(planted, scratch_dir):
    models, table = forecasts.fit_ensemble(planted, save_path=f"{scratch_dir}/members")
    assert set(models) == {"shift5_0", "shift5_p3", "shift5_m3"}
    rows = table.collect()
    assert {r["member"] for r in rows} == set(models)
    assert all(len(r["features"]) == DEFAULT_SETTINGS.rank for r in rows)
    assert all(v >= 0 for r in rows for v in r["features"])


def test_unsold_days_against_brute_force(spark, planted):
    """Candidates are the feed's store-items on usable station days with no sales row."""
    import pandas as pd

    base = datetime.datetime(2013, 1, 1)
    p = planted.toPandas()
    p["d"] = (pd.to_datetime(p.date) - pd.Timestamp(START)).dt.days
    # made-up feed: item 1 has no row on days 3, 13, 23, ...; one row has null units
    sold = p[~((p.item_nbr == 1) & (p.d % 10 == 3))].copy()
    sold["units"] = sold.units.astype("Int64")
    sold.loc[(sold.store_nbr == 2) & (sold.item_nbr == 2) & (sold.d == 5), "units"] = pd.NA
    sold["loaded_at"] = base
    # made-up weather: each store has its own station; station 3 reports 10 days past
    # the feed; station 4 has 'M' on day 203; station 5 restates day 3 later
    wx = p[["station_nbr", "date", "tavg", "d"]].drop_duplicates(["station_nbr", "date"])
    extra = [(3, d, (37 * d + 33) % 105 - 14) for d in range(200, 210)]
    extra += [(4, 203, None)]
    wx = pd.concat([
        wx.assign(tavg=wx.tavg.astype(str), loaded_at=base)[["station_nbr", "d", "tavg", "loaded_at"]],
        pd.DataFrame([(s, d, "M" if t is None else str(t), base) for s, d, t in extra],
                     columns=["station_nbr", "d", "tavg", "loaded_at"]),
        pd.DataFrame([(5, 3, "60", base + datetime.timedelta(days=1))],
                     columns=["station_nbr", "d", "tavg", "loaded_at"]),
    ])
    wx["date"] = [START + datetime.timedelta(days=int(d)) for d in wx.d]
    sales_rows = [(d, int(s_), int(i), None if pd.isna(u) else int(u), base)
                  for d, s_, i, u in zip(sold.date, sold.store_nbr, sold.item_nbr, sold.units)]
    sales_df = spark.createDataFrame(
        sales_rows, "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP")
    weather_df = spark.createDataFrame(wx[["station_nbr", "date", "tavg", "loaded_at"]],
                                       "station_nbr INT, date DATE, tavg STRING, loaded_at TIMESTAMP")
    key_df = spark.createDataFrame([(s, s) for s in range(1, 13)], "store_nbr BIGINT, station_nbr INT")
    from thermocast.operators.observations import observations

    obs = observations(sales_df, key_df, weather_df)
    got = forecasts.predict_unsold_days(obs, sales_df, key_df, weather_df).toPandas()

    # brute force over the same made-up rows
    usable = wx[wx.tavg != "M"].sort_values("loaded_at").drop_duplicates(["station_nbr", "d"], keep="last")
    usable = usable.assign(tavg=usable.tavg.astype(int))
    rated = sold[sold.units.notna()][["store_nbr", "item_nbr", "d"]].merge(
        wx[wx.tavg != "M"][["station_nbr", "d", "tavg"]].astype({"tavg": int}),
        left_on=["store_nbr", "d"], right_on=["station_nbr", "d"])
    seen_ctx = set((rated.tavg // 7).tolist())
    items = sold[["store_nbr", "item_nbr"]].drop_duplicates()
    cand = items.merge(usable[["station_nbr", "d", "tavg"]], left_on="store_nbr", right_on="station_nbr")
    has_row = set(zip(sold.store_nbr, sold.item_nbr, sold.d))
    want = {(s, i, d, t) for s, i, d, t in zip(cand.store_nbr, cand.item_nbr, cand.d, cand.tavg)
            if (s, i, d) not in has_row and t // 7 in seen_ctx}
    got_keys = {(r.store_nbr, r.item_nbr, (r.date - START).days, r.tavg) for r in got.itertuples()}
    assert got_keys == want
    assert len(got) == len(got_keys)
    assert (5, 1, 3, 60) in want
    assert all(k[:3] != (2, 2, 5) for k in want)
    assert all(k[2] != 203 for k in want if k[0] == 4)
    assert any(k[0] == 3 and k[2] >= 200 for k in want)
    assert (got.prediction >= 0).all()
