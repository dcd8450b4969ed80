"""End-to-end demand forecasts: observations -> ratings -> split -> ALS -> metrics.

Each forecast encodes the observations in one context scheme, holds out
the test buckets of the seeded key hash, fits a factor model on the rest
and scores the test ratings whose entity and context were seen in
training. Multi-model jobs (ensemble, comparisons, sweeps, trace) save the
split ratings once and fit their models on them, side by side where the ratings
are few; their few result rows are small by construction.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.encoding import ENTITY_RADIX, SHIFTED_MEMBERS, SINGLE_SCHEMES, context_id, entity_id
from thermocast.functions.errors import metric_aggregates
from thermocast.operators.joins import broadcast_if_small
from thermocast.operators.observations import with_holdout
from thermocast.operators.sales import latest_sales
from thermocast.session import saved, shared_dir
from thermocast.plans.factor_model import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
    MAX_BROADCAST_CONTEXTS,
    dot,
    each_copy,
    equal_ratings,
    factor_table,
    fit_concurrently,
    fit_factor_model,
    predict,
    predict_all,
    save_model,
    score,
    side_by_side,
    training_objective,
)

METRIC_COLUMNS = ("n_test", "n_scored", "mae", "rmse", "rmsle")
METRICS_SCHEMA = "n_test BIGINT, n_scored BIGINT, mae DOUBLE, rmse DOUBLE, rmsle DOUBLE"

# Contexts that meet an entity together when its items are ranked.
CONTEXT_BLOCK = 1000

# Prediction columns of the shifted-bin members.
MEMBER_COLUMNS = {"shift5_0": "p_0", "shift5_p3": "p_p3", "shift5_m3": "p_m3"}


def split_ratings(obs: DataFrame, seed: int = 0) -> DataFrame:
    """Observations with ``entity_id``, every scheme's context and the holdout flag."""
    schemes = [*SINGLE_SCHEMES, *[m for m, _ in SHIFTED_MEMBERS]]
    return with_holdout(obs, seed).select(
        "date", "store_nbr", "item_nbr", "tavg", "units", "is_test",
        entity_id().alias("entity_id"),
        *[context_id(s).alias(f"ctx_{s}") for s in schemes],
    )


def counted_split(obs: DataFrame, contexts: dict[str, F.Column], seed: int = 0) -> DataFrame:
    """The distinct ratings of either side of the split, with their ``copies``, computed once and saved.

    ``entity_id``, a column per entry of ``contexts``, ``units``, ``is_test`` and
    ``copies``. An item sells the same few numbers of units again and again, so there
    are far fewer of these than observations, and each key is hashed only once.
    """
    rows = with_holdout(obs, seed).select(
        entity_id().alias("entity_id"), *[c.alias(name) for name, c in contexts.items()], "units", "is_test")
    return saved(rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("copies")), "ratings")


def _local(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def forecast(obs: DataFrame, scheme: str = "temp7",
             settings: FactorSettings = DEFAULT_SETTINGS, seed: int = 0,
             weighting: str = "row") -> DataFrame:
    """Holdout metrics of one factor model: ``n_test, n_scored, mae, rmse, rmsle``.

    ``weighting="row"`` averages each scored rating once; ``"pair_join"``
    weighs each rating of a cell with k test ratings k times.
    """
    if weighting not in ("row", "pair_join"):
        raise ValueError(f"unknown weighting {weighting!r}")
    r = counted_split(obs, {"context_id": context_id(scheme)}, seed)
    model = fit_factor_model(r.where(~F.col("is_test")), settings, distinct=True)
    scored = each_copy(predict(model, r.where(F.col("is_test"))))
    if weighting == "row":
        row = scored.agg(*metric_aggregates()).first()
    else:
        from thermocast.operators.scoring import pair_join_metrics
        row = pair_join_metrics(scored, ["entity_id", "context_id"]).first()
    return _local(obs.sparkSession, [tuple(row)], METRICS_SCHEMA)


def forecast_random_split(obs: DataFrame, scheme: str = "temp7",
                          settings: FactorSettings = DEFAULT_SETTINGS,
                          weights=(8.0, 2.0), split_seed: int = 0) -> DataFrame:
    """The flagship as first written: ``randomSplit`` by row and an unseeded fit.

    The split depends on partitioning and the training seed is drawn at
    random, so results vary between runs. Metrics use the pair-join
    weighting (each rating of a cell with k test ratings counts k times).
    """
    r = obs.select(entity_id().alias("entity_id"), context_id(scheme).alias("context_id"), "units")
    # checkpointed, since a row order that changed on recomputation would move rows across the split
    shared_dir(obs.sparkSession)
    train, test = r.checkpoint().randomSplit(list(weights), split_seed)
    model = fit_factor_model(train, settings.with_(seed=random.randrange(1 << 31)))
    scored = predict(model, test)
    from thermocast.operators.scoring import pair_join_metrics
    return pair_join_metrics(scored, ["entity_id", "context_id"])


def fit_factors(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                scheme: str = "temp7", seed: int = 0, save_path: str | None = None):
    """Fit the scheme's model on training ratings; returns ``(model, side/id/features)``.

    When ``save_path`` is given the fitted model is saved there for later
    scoring (``load_model``).
    """
    r = with_holdout(obs, seed).where(~F.col("is_test")).select(
        entity_id().alias("entity_id"), context_id(scheme).alias("context_id"), "units"
    )
    model = fit_factor_model(r, settings)
    if save_path is not None:
        save_model(model, save_path)
    return model, factor_table(model)


def predict_units(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                  scheme: str = "temp7", seed: int = 0) -> DataFrame:
    """Per test rating seen in training: ``entity_id, context_id, units, prediction``."""
    r = counted_split(obs, {"context_id": context_id(scheme)}, seed)
    model = fit_factor_model(r.where(~F.col("is_test")), settings, distinct=True)
    out = each_copy(predict(model, r.where(F.col("is_test")).drop("is_test")))
    return out.where(F.col("prediction").isNotNull()).select(
        "entity_id", "context_id", F.col("units").cast("int").alias("units"), "prediction"
    )


def _member_models(train: DataFrame, settings: FactorSettings, parallelism: int) -> dict:
    jobs = {
        name: (lambda name=name: fit_factor_model(
            train.select("entity_id", F.col(f"ctx_{name}").alias("context_id"), "units", "copies"), settings))
        for name, _ in SHIFTED_MEMBERS
    }
    return fit_concurrently(jobs, side_by_side(train, parallelism))


def _with_member_predictions(models: dict, rows: DataFrame, extra: dict | None = None) -> DataFrame:
    members = {col: (models[name], f"ctx_{name}") for name, col in MEMBER_COLUMNS.items()}
    rows = predict_all((extra or {}) | members, rows)
    return rows.withColumn(
        "prediction", (F.col("p_0") + F.col("p_p3") + F.col("p_m3")) / F.lit(3.0)
    )


def _member_split(obs: DataFrame, seed: int) -> DataFrame:
    return counted_split(obs, {"tavg": F.col("tavg")} | {f"ctx_{m}": context_id(m) for m, _ in SHIFTED_MEMBERS}, seed)


def _fit_members(split: DataFrame, settings: FactorSettings, parallelism: int) -> dict:
    return _member_models(split.where(~F.col("is_test")), settings, parallelism)


def _member_factor_table(models: dict, save_path: str | None) -> DataFrame:
    tables = []
    for name, model in models.items():
        if save_path is not None:
            save_model(model, f"{save_path.rstrip('/')}/{name}")
        tables.append(factor_table(model).select(F.lit(name).alias("member"), "*"))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def fit_ensemble(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS, seed: int = 0,
                 parallelism: int = 3, save_path: str | None = None):
    """Fit the three shifted-bin members on the same training ratings.

    Returns ``(models, member/side/id/features)``; models are saved under
    ``save_path/<member>`` when a path is given.
    """
    split = _member_split(obs, seed)
    models = _fit_members(split, settings, parallelism)
    return models, _member_factor_table(models, save_path)


def predict_ensemble(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                     seed: int = 0, parallelism: int = 3) -> DataFrame:
    """Per test rating all three members can score: member predictions and their mean.

    The members are fitted on the saved split; the predictions are
    returned lazily and read its test ratings.
    """
    split = _member_split(obs, seed)
    models = _fit_members(split, settings, parallelism)
    rows = each_copy(_with_member_predictions(models, split.where(F.col("is_test"))))
    scored = rows.where(F.col("prediction").isNotNull())
    return scored.select(
        "entity_id", F.col("tavg").cast("int").alias("tavg"), F.col("units").cast("int").alias("units"),
        "p_0", "p_p3", "p_m3", "prediction",
    )


def forecast_ensemble(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                      seed: int = 0, parallelism: int = 3) -> DataFrame:
    """Holdout metrics of the shifted-bin ensemble; a rating needs all three members.

    One saved split serves the three fits and the scoring.
    """
    split = _member_split(obs, seed)
    models = _fit_members(split, settings, parallelism)
    rows = each_copy(_with_member_predictions(models, split.where(F.col("is_test"))))
    row = rows.agg(*metric_aggregates()).first()
    return _local(obs.sparkSession, [tuple(row)], METRICS_SCHEMA)


def compare_forecasts(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                      seed: int = 0, parallelism: int = 7) -> DataFrame:
    """The four single-context models and the ensemble on one shared holdout.

    Per model: coverage and errors over its own scored rows, plus the RMSE
    on the rows that all five models scored.
    """
    spark = obs.sparkSession
    split = saved(split_ratings(obs, seed), "ratings")
    train = split.where(~F.col("is_test"))
    jobs = {
        s: (lambda s=s: fit_factor_model(
            train.select("entity_id", F.col(f"ctx_{s}").alias("context_id"), "units"), settings))
        for s in SINGLE_SCHEMES
    }
    jobs.update({
        name: (lambda name=name: fit_factor_model(
            train.select("entity_id", F.col(f"ctx_{name}").alias("context_id"), "units"),
            settings))
        for name, _ in SHIFTED_MEMBERS
    })
    models = fit_concurrently(jobs, side_by_side(train, parallelism))
    rows = split.where(F.col("is_test"))
    single = {f"pred_{s}": (models[s], f"ctx_{s}") for s in SINGLE_SCHEMES}
    rows = _with_member_predictions(models, rows, single).withColumnRenamed(
        "prediction", "pred_ensemble")
    names = [*SINGLE_SCHEMES, "ensemble"]
    common = F.lit(True)
    for n in names:
        common = common & F.col(f"pred_{n}").isNotNull()
    rows = rows.withColumn("_common", common)
    aggs = [F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("_common")).alias("n_common")]
    for n in names:
        p = F.col(f"pred_{n}")
        d = F.col("units") - p
        aggs += [
            F.count(p).alias(f"{n}__n_scored"),
            F.avg(F.abs(d)).alias(f"{n}__mae"),
            F.sqrt(F.avg(d * d)).alias(f"{n}__rmse"),
            F.sqrt(F.avg((F.log1p(p) - F.log1p(F.col("units"))) ** 2)).alias(f"{n}__rmsle"),
            F.sqrt(F.avg(F.when(F.col("_common"), d * d))).alias(f"{n}__rmse_common"),
        ]
    r = rows.agg(*aggs).first()
    out = []
    for n in names:
        out.append((n, r["n_test"], r[f"{n}__n_scored"], r["n_common"], r[f"{n}__mae"],
                    r[f"{n}__rmse"], r[f"{n}__rmsle"], r[f"{n}__rmse_common"]))
    return _local(spark, out, "model STRING, n_test BIGINT, n_scored BIGINT, n_common BIGINT, "
                              "mae DOUBLE, rmse DOUBLE, rmsle DOUBLE, rmse_common DOUBLE")


def _sweep(obs: DataFrame, variants: list, settings_for, context_for, seed: int,
           parallelism: int) -> list:
    """Fit one model per variant on shared training ratings; return (n_scored, rmse) per variant.

    Only the RMSE is computed, so signed factors (which may predict below
    -1) are fine here.
    """
    base = counted_split(obs, {f"ctx_{i}": context_for(v) for i, v in enumerate(variants)}, seed)
    train = base.where(~F.col("is_test"))
    test = base.where(F.col("is_test"))
    jobs = {
        i: (lambda i=i, v=v: fit_factor_model(
            train.select("entity_id", F.col(f"ctx_{i}").alias("context_id"), "units", "copies"),
            settings_for(v)))
        for i, v in enumerate(variants)
    }
    models = fit_concurrently(jobs, side_by_side(train, parallelism))
    results = []
    for i in range(len(variants)):
        t = test.select("entity_id", F.col(f"ctx_{i}").alias("context_id"), "units", "copies")
        d = F.col("units") - F.col("prediction")
        m = each_copy(predict(models[i], t)).agg(
            F.count("prediction").alias("n_scored"), F.sqrt(F.avg(d * d)).alias("rmse")
        ).first()
        results.append((m["n_scored"], m["rmse"]))
    return results


def _best_flags(rmses: list) -> list:
    valid = [(r, i) for i, r in enumerate(rmses) if r is not None]
    best = min(valid)[1] if valid else None
    return [i == best for i in range(len(rmses))]


def rank_sweep(obs: DataFrame, ranks=(4, 8, 12), settings: FactorSettings = DEFAULT_SETTINGS,
               scheme: str = "temp7", seed: int = 0, parallelism: int = 3) -> DataFrame:
    """Holdout RMSE per candidate rank with signed (unconstrained) factors; marks the best.

    Ties go to the earliest candidate.
    """
    spark = obs.sparkSession
    res = _sweep(obs, list(ranks),
                 lambda r: settings.with_(rank=r, nonnegative=False),
                 lambda r: context_id(scheme), seed, parallelism)
    flags = _best_flags([rmse for _, rmse in res])
    rows = [(i + 1, r, n, rmse, b) for i, (r, (n, rmse), b) in enumerate(zip(ranks, res, flags))]
    return _local(spark, rows, "position INT, rank INT, n_scored BIGINT, rmse DOUBLE, best BOOLEAN")


def bin_width_sweep(obs: DataFrame, widths=(3, 4, 5, 7, 10, 15),
                    settings: FactorSettings = DEFAULT_SETTINGS, seed: int = 0,
                    parallelism: int = 3) -> DataFrame:
    """Holdout RMSE of the non-negative model per temperature bin width; marks the best."""
    spark = obs.sparkSession
    res = _sweep(obs, list(widths), lambda w: settings,
                 lambda w: F.floor(F.col("tavg") / F.lit(w)).cast("int"), seed, parallelism)
    flags = _best_flags([rmse for _, rmse in res])
    rows = [(i + 1, w, n, rmse, b) for i, (w, (n, rmse), b) in enumerate(zip(widths, res, flags))]
    return _local(spark, rows, "position INT, width INT, n_scored BIGINT, rmse DOUBLE, best BOOLEAN")


def training_trace(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                   scheme: str = "temp7", seed: int = 0, parallelism: int = 4) -> DataFrame:
    """Training objective and RMSE after each iteration 1..max_iter.

    Fits that start from the same seed and blocks take the same steps, so a
    fit of ``i`` iterations shows where a longer one stood after ``i``.
    """
    train = saved(equal_ratings(with_holdout(obs, seed).where(~F.col("is_test")).select(
        entity_id().alias("entity_id"), context_id(scheme).alias("context_id"), "units")), "ratings")

    def after(i: int) -> tuple:
        model = fit_factor_model(train, settings.with_(max_iter=i))
        return (i, *training_objective(model, train, settings.reg_param).first())

    rows = fit_concurrently({i: (lambda i=i: after(i)) for i in range(1, settings.max_iter + 1)},
                            side_by_side(train, parallelism))
    return _local(obs.sparkSession, list(rows.values()),
                  "iteration INT, objective DOUBLE, train_rmse DOUBLE")


def _all_ratings(obs: DataFrame, scheme: str) -> DataFrame:
    return obs.select("store_nbr", "item_nbr", entity_id().alias("entity_id"),
                      context_id(scheme).alias("context_id"), "units")


def predict_unsold_days(obs: DataFrame, sales: DataFrame, store_station: DataFrame,
                        weather_raw: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                        scheme: str = "temp7") -> DataFrame:
    """Forecasts for store-items on station days with a temperature but no sales row.

    The model is fitted on all ratings. Candidates are each store-item of
    the feed whose store has a station, on every day that station has a
    usable temperature (the latest-loaded usable value), minus the days the
    feed already has a row for. Only candidates whose entity and context
    were seen get a row.
    """
    from thermocast.functions.calendar import week_index, weekend_flag
    from thermocast.functions.temperature import usable_temperature
    from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, STATION_DAYS_MAX_ROWS

    model = fit_factor_model(_all_ratings(obs, scheme), settings)
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    items = sales.select("store_nbr", "item_nbr").distinct().join(key, "store_nbr")
    w = weather_raw.select("station_nbr", "date", "loaded_at",
                           usable_temperature("tavg").alias("tavg")).where(F.col("tavg").isNotNull())
    days = w.groupBy("station_nbr", "date").agg(F.max_by("tavg", "loaded_at").alias("tavg"))
    days = broadcast_if_small(days, STATION_DAYS_MAX_ROWS)
    cand = items.join(days, "station_nbr")
    sold = sales.select("date", "store_nbr", "item_nbr").distinct()
    cand = cand.join(sold, ["date", "store_nbr", "item_nbr"], "left_anti")
    cand = cand.select("store_nbr", "item_nbr", "date", "tavg",
                       entity_id().alias("entity_id"),
                       context_id(scheme, week=week_index("date"),
                                  weekend=weekend_flag("date")).alias("context_id"))
    out = predict(model, cand)
    return out.where(F.col("prediction").isNotNull()).select(
        "store_nbr", "item_nbr", "date", F.col("tavg").cast("int").alias("tavg"), "prediction"
    )


def every_cell(model: FactorModel) -> DataFrame:
    """``entity_id, context_id, prediction`` for each entity and context that the model has factors for.

    Contexts are joined to entities in blocks, broadcast after a size check.
    """
    blocks = -(-model.contexts.count() // CONTEXT_BLOCK)
    ctx = model.contexts.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                                F.col("id").cast("int").alias("context_id"), F.col("features").alias("y"))
    ents = model.entities.select(
        F.col("id").alias("entity_id"), "features",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    return ents.join(broadcast_if_small(ctx, MAX_BROADCAST_CONTEXTS), "block").select(
        "entity_id", "context_id", dot("features", "y").alias("prediction"))


def best_items(scored: DataFrame, within: list[str], k: int) -> DataFrame:
    """The ``k`` items of the highest prediction within each group, ties by item number."""
    w = Window.partitionBy(*within).orderBy(F.col("prediction").desc(), F.col("item_nbr").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*within, F.col("rank").cast("int").alias("rank"), "item_nbr", "prediction")


def top_items_per_temperature(obs: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                              scheme: str = "temp7", k: int = 5) -> DataFrame:
    """For each store and context: the ``k`` items with the highest predicted units.

    Candidates are every entity and context of the ratings.
    """
    scored = every_cell(fit_factor_model(_all_ratings(obs, scheme), settings)).select(
        F.floor(F.col("entity_id") / F.lit(ENTITY_RADIX)).cast("bigint").alias("store_nbr"),
        F.pmod("entity_id", F.lit(ENTITY_RADIX)).cast("int").alias("item_nbr"), "context_id", "prediction")
    return best_items(scored, ["store_nbr", "context_id"], k)


def recommend_new_items(sales: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS, k: int = 5) -> DataFrame:
    """For each store the ``k`` items it never carried that should sell best there.

    The model rates items by stores, on the latest version of each sales row. An
    item that has any row in a store, even one without units, counts as carried.
    """
    rated = latest_sales(sales).where(F.col("units").isNotNull())
    model = fit_factor_model(rated.select(F.col("store_nbr").alias("entity_id"), F.col("item_nbr").alias("context_id"),
                                          "units"), settings)
    scored = every_cell(model).select(F.col("entity_id").alias("store_nbr"), F.col("context_id").alias("item_nbr"),
                                      "prediction")
    carried = sales.select("store_nbr", "item_nbr").distinct()
    return best_items(scored.join(carried, ["store_nbr", "item_nbr"], "left_anti"), ["store_nbr"], k)


def best_forecast(obs: DataFrame, current: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                  scheme: str = "temp7", seed: int = 0) -> DataFrame:
    """One complete table of predictions: a newly fitted model's or the current ones, whichever err less.

    ``current`` holds ``entity_id, context_id, prediction``, maybe repeated. Both
    are scored by RMSE on the test ratings that both can predict; the new
    model must be strictly better to win. Cells that the winner can't predict
    come from the other. ``source`` is ``new`` or ``current``.
    """
    r = counted_split(obs, {"context_id": context_id(scheme)}, seed)
    new = every_cell(fit_factor_model(r.where(~F.col("is_test")), settings, distinct=True)).withColumnRenamed("prediction", "new")
    current = current.where(F.col("prediction").isNotNull()).groupBy("entity_id", "context_id").agg(
        F.max("prediction").alias("current"))
    cell = ["entity_id", "context_id"]
    both = new.join(current, cell, "full")
    u, k = F.col("units").cast("double"), F.col("copies")
    tests = r.where("is_test").groupBy(*cell).agg(
        F.sum(k).alias("n"), F.sum(k * u).alias("s"), F.sum(k * u * u).alias("ss"))

    def squared(name: str) -> F.Column:
        p = F.col(name)
        return F.sum(F.col("ss") - F.lit(2.0) * p * F.col("s") + F.col("n") * p * p).alias(name)

    errors = tests.join(both.where(F.col("new").isNotNull() & F.col("current").isNotNull()), cell).agg(
        squared("new"), squared("current")).first()
    new_wins = errors["new"] is not None and errors["new"] < errors["current"]
    first, second = ("new", "current") if new_wins else ("current", "new")
    return both.select(*cell, F.coalesce(first, second).alias("prediction"),
                       F.when(F.col(first).isNotNull(), first).otherwise(second).alias("source"))


def forecast_time_holdout(obs: DataFrame, scheme: str = "temp7", test_from: str = "2013-04-01",
                          settings: FactorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Holdout metrics when the model is trained on days before ``test_from`` and tested after.

    Unlike the hashed split, which tests interpolation between known days,
    this measures forecasting later days from earlier ones. The date
    predicate reaches the Parquet scan of the sales.
    """
    cut = F.lit(test_from).cast("date")
    r = obs.select("date", entity_id().alias("entity_id"), context_id(scheme).alias("context_id"),
                   "units")
    model = fit_factor_model(r.where(F.col("date") < cut), settings)
    return score(model, r.where(F.col("date") >= cut))
