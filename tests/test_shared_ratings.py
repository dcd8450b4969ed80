"""Jobs that fit several models leave the executors' memory to the fits."""

from __future__ import annotations

import pytest

from thermocast.plans import batch_jobs, factor_model, forecasts
from thermocast.plans.inputs import load_observations

JOBS = [
    "compare_forecasts",
    "fit_ensemble",
    "predict_ensemble",
    "rank_sweep_temp",
    "bin_width_sweep",
    "factor_training_trace",
    "forecast_ensemble",
]


@pytest.mark.parametrize("job", JOBS)
def test_no_ratings_are_cached_during_fits(spark, sf0001, monkeypatch, job):
    spark.catalog.clearCache()
    cache = spark._jsparkSession.sharedState().cacheManager()
    fit, cached = forecasts.fit_factor_model, []

    def watched(*args, **options):
        cached.append(not cache.isEmpty())
        return fit(*args, **options)

    monkeypatch.setattr(forecasts, "fit_factor_model", watched)
    assert getattr(batch_jobs, job)(spark, sf0001).count() > 0
    assert cached and not any(cached)


def test_many_ratings_are_fitted_one_model_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(factor_model, "MAX_SHARED_RATINGS", 100)
    assert factor_model.side_by_side(spark.range(100), 3) == 3
    assert factor_model.side_by_side(spark.range(101), 3) == 1


def test_copies_count_when_models_share_the_executors(spark, monkeypatch):
    monkeypatch.setattr(factor_model, "MAX_SHARED_RATINGS", 100)
    assert factor_model.side_by_side(spark.range(10).selectExpr("id", "10 AS copies"), 3) == 3
    assert factor_model.side_by_side(spark.range(10).selectExpr("id", "11 AS copies"), 3) == 1


@pytest.mark.parametrize("job", ["forecast", "predict_units", "best_forecast", "predict_ensemble",
                                 "forecast_ensemble", "rank_sweep", "bin_width_sweep"])
def test_each_key_is_hashed_once_and_fits_get_distinct_ratings(spark, sf0001, monkeypatch, job):
    obs = load_observations(spark, sf0001)
    n_obs, hashed, given = obs.count(), spark.sparkContext.accumulator(0), []

    def counted(batches):
        for batch in batches:
            hashed.add(batch.num_rows)
            yield batch

    fit = forecasts.fit_factor_model

    def watched(train, *args, **options):
        given.append(train)
        return fit(train, *args, **options)

    monkeypatch.setattr(forecasts, "fit_factor_model", watched)
    more = {"best_forecast": [spark.createDataFrame([], "entity_id BIGINT, context_id INT, prediction DOUBLE")]}
    settings = factor_model.FactorSettings(max_iter=1)
    getattr(forecasts, job)(obs.mapInArrow(counted, obs.schema), *more.get(job, []), settings=settings).collect()
    assert hashed.value == n_obs
    assert given and all("copies" in train.columns for train in given)


def test_blocks_grow_in_number_rather_than_in_size(spark, monkeypatch):
    solver, blocks = factor_model.ALS, []

    def watched(**options):
        blocks.append((options["numUserBlocks"], options["numItemBlocks"]))
        return solver(**options)

    monkeypatch.setattr(factor_model, "ALS", watched)
    monkeypatch.setattr(factor_model, "MAX_BLOCK_RATINGS", 10)
    train = spark.range(400).selectExpr("id % 40 AS entity_id", "id % 19 AS context_id", "id % 7 AS units")
    model = factor_model.fit_factor_model(train, factor_model.FactorSettings(max_iter=1))
    assert model.entities.count() == 40 and model.contexts.count() == 19
    assert blocks[0][0] == 40 and blocks[0][1] >= 19


def test_training_ratings_are_computed_once_and_reach_the_solver_in_runs(spark, monkeypatch):
    solver, given = factor_model.ALS, []

    class Watched(solver):
        def fit(self, ratings):
            given.append(ratings.rdd.map(tuple).glom().collect())
            return super().fit(ratings)

    monkeypatch.setattr(factor_model, "ALS", Watched)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(6000).selectExpr("id % 40 AS entity_id", "CAST(id % 3 AS INT) AS context_id",
                                        "CAST(id % 7 AS INT) AS units")
    factor_model.fit_factor_model(rows.mapInArrow(counted, rows.schema), factor_model.FactorSettings(max_iter=1))
    assert computed.value == 6000
    parts = given[0]
    assert sum(map(len, parts)) == 6000
    changes = sum(a != b for part in parts for a, b in zip(part, part[1:]))
    assert changes < 40 * 3 * 7


def test_a_row_with_copies_counts_as_so_many_ratings(spark):
    once = spark.range(400).selectExpr("id % 20 AS entity_id", "CAST(id % 3 AS INT) AS context_id",
                                       "CAST(id % 4 AS INT) AS units")
    counted = factor_model.equal_ratings(once)
    assert counted.count() < 400 and counted.agg({"copies": "sum"}).first()[0] == 400
    settings = factor_model.FactorSettings(max_iter=3)
    rows = [factor_model.training_objective(factor_model.fit_factor_model(train, settings), train, 0.1).first()
            for train in (once, counted)]
    assert rows[0]["objective"] == pytest.approx(rows[1]["objective"], rel=1e-6)
    assert rows[0]["train_rmse"] == pytest.approx(rows[1]["train_rmse"], rel=1e-6)
