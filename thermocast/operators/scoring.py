"""Scoring predictions against the holdout: outside models and baselines.

Predictions come per cell, (model, entity, context): a model predicts the
same units for every day of an entity in a context. Test ratings are the
observations whose key hashes to a test bucket. Every test rating is
expanded once per model scheme (a single ``explode``), so all models are
scored in one scan and one shuffle join keyed by (model, entity, context).

Two weightings exist. The textbook one averages each scored rating once.
The pair-join weighting reproduces a scorer that requests one prediction
per test rating and then joins all requests of a cell to all its ratings:
a cell with k ratings contributes k copies of each rating's error. It is
computed per cell as ``sum(k * cell_error_sum) / sum(k^2)``, without
materialising the k*k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.encoding import CONTEXT_SCHEMES, SHIFTED_MEMBERS, context_id, entity_id, floor_bin
from thermocast.functions.errors import checked_prediction, error_terms, metric_aggregates
from thermocast.operators.observations import with_holdout


def test_observations(obs: DataFrame, seed: int = 0) -> DataFrame:
    """Observations in the test buckets, with their entity id."""
    return with_holdout(obs, seed).where(F.col("is_test")).withColumn("entity_id", entity_id())


def train_observations(obs: DataFrame, seed: int = 0) -> DataFrame:
    """Observations in the training buckets, with their entity id."""
    return with_holdout(obs, seed).where(~F.col("is_test")).withColumn("entity_id", entity_id())


def cell_predictions(forecasts: DataFrame, models=None, checked: bool = True) -> DataFrame:
    """One prediction per (model, entity, context): null predictions dropped, copies merged.

    ``checked`` fails the job on any prediction of -1 or below, also in cells
    without ratings, since such a forecast has no logarithmic error.

    Rows equal in (model, entity, context) are copies of each other, so the
    merge is a ``max`` with a map-side partial step.
    """
    f = forecasts.where(F.col("prediction").isNotNull())
    if models is not None:
        f = f.where(F.col("model").isin(*models))
    return f.groupBy("model", "entity_id", "context_id").agg(
        F.max(checked_prediction("prediction") if checked else F.col("prediction")).alias("prediction")
    )


def model_names(forecasts: DataFrame) -> list[str]:
    """Names of the models in the forecasts: a handful of strings, collected once."""
    return sorted(r[0] for r in forecasts.select("model").distinct().collect())


def _scheme_context(model: str):
    return context_id(model) if model in CONTEXT_SCHEMES else F.lit(None).cast("int")


def _per_model_tests(tests: DataFrame, models, extra=()) -> DataFrame:
    """Each test rating once per model, with that model's context id.

    A model whose scheme is unknown gets a null context and so never
    matches a prediction; its ratings still count as tests.
    """
    per_model = F.array(*[
        F.struct(F.lit(m).alias("model"), _scheme_context(m).alias("context_id")) for m in models
    ])
    return tests.select(
        "entity_id", "units", *extra, F.explode(per_model).alias("_m")
    ).select("_m.model", "entity_id", "_m.context_id", "units", *extra)


def scored_tests(tests: DataFrame, forecasts: DataFrame, models=None, extra=()) -> DataFrame:
    """Test ratings per model with the cell's prediction, null where the model has none.

    ``models`` defaults to every model named in the forecasts.
    """
    models = model_names(forecasts) if models is None else list(models)
    preds = cell_predictions(forecasts, models)
    rows = _per_model_tests(tests, models, extra)
    return rows.join(preds, ["model", "entity_id", "context_id"], "left")


def forecast_metrics(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per model in the forecasts: test ratings, scored ratings and textbook MAE, RMSE, RMSLE."""
    return scored_tests(tests, forecasts).groupBy("model").agg(*metric_aggregates())


def forecast_metrics_pair_join(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per model: MAE, RMSE and RMSLE where a cell with k test ratings weighs each k times."""
    s = scored_tests(tests, forecasts)
    abs_err, sq_err, log_err = error_terms()
    cells = s.groupBy("model", "entity_id", "context_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("prediction").alias("k"),
        F.sum(abs_err).alias("s_abs"),
        F.sum(sq_err).alias("s_sq"),
        F.sum(log_err * log_err).alias("s_log"),
    )
    kk = (F.col("k") * F.col("k")).cast("double")
    per_model = cells.groupBy("model").agg(
        F.sum("n_rows").cast("bigint").alias("n_test"),
        F.sum("k").cast("bigint").alias("n_scored"),
        (F.sum(F.col("k") * F.col("s_abs")) / F.sum(F.when(F.col("k") > 0, kk))).alias("mae"),
        F.sqrt(F.sum(F.col("k") * F.col("s_sq")) / F.sum(F.when(F.col("k") > 0, kk))).alias("rmse"),
        F.sqrt(F.sum(F.col("k") * F.col("s_log")) / F.sum(F.when(F.col("k") > 0, kk))).alias("rmsle"),
    )
    return per_model


def forecast_errors_by_item(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per model and item: test ratings, scored ratings, MAE and RMSE."""
    s = scored_tests(tests, forecasts, extra=("item_nbr",))
    aggs = metric_aggregates()
    return s.groupBy("model", "item_nbr").agg(*aggs[:4]).select(
        "model", F.col("item_nbr").cast("int").alias("item_nbr"), "n_test", "n_scored", "mae", "rmse"
    )


def weighted_predictions(tests: DataFrame, forecasts: DataFrame, scheme: str = "temp7") -> DataFrame:
    """Each test rating that has a cell prediction, with ``k``, the number of test ratings in its cell.

    Weighted by ``k``, the rows give the same errors as pairing every rating
    with every prediction request of its cell, without making those pairs.
    """
    preds = cell_predictions(forecasts, [scheme]).drop("model")
    t = tests.select("entity_id", context_id(scheme).alias("context_id"), "units")
    k = t.groupBy("entity_id", "context_id").agg(F.count(F.lit(1)).alias("k"))
    cell = preds.join(k, ["entity_id", "context_id"])
    rows = t.join(cell, ["entity_id", "context_id"])
    return rows.select(
        "entity_id", "context_id",
        F.col("units").cast("double").alias("units"),
        checked_prediction("prediction").alias("prediction"), "k",
    )


def match_predictions(tests: DataFrame, forecasts: DataFrame, scheme: str = "temp7") -> DataFrame:
    """Test ratings matched to cell predictions one row per (rating, request) pair.

    A cell with k test ratings and a forecast yields k*k rows, each rating
    k times, so the output is quadratic in the cell size by definition;
    ``weighted_predictions`` says the same in one row per rating.
    """
    rows = weighted_predictions(tests, forecasts, scheme)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("k")))).drop("_copy", "k")


def error_terms_frame(tests: DataFrame, forecasts: DataFrame, scheme: str = "temp7") -> DataFrame:
    """Per scored test rating: the absolute, squared and log residuals."""
    preds = cell_predictions(forecasts, [scheme]).drop("model")
    t = tests.select("entity_id", context_id(scheme).alias("context_id"), "units")
    rows = t.join(preds, ["entity_id", "context_id"])
    return rows.select(
        "entity_id", "context_id", F.col("units").cast("int").alias("units"),
        checked_prediction("prediction").alias("prediction"), *error_terms(),
    )


def align_member_predictions(tests: DataFrame, forecasts: DataFrame, checked: bool = False) -> DataFrame:
    """Per distinct (entity, tavg) of the test ratings: the three shifted-bin member predictions.

    Only pairs that all three members can predict get a row. One exploded
    join replaces three chained joins.
    """
    names = [m for m, _ in SHIFTED_MEMBERS]
    preds = cell_predictions(forecasts, names, checked)
    pairs = tests.select("entity_id", "tavg").distinct()
    per_member = _per_model_tests(pairs.withColumn("units", F.lit(None)), names, extra=("tavg",))
    joined = per_member.drop("units").join(preds, ["model", "entity_id", "context_id"])
    cols = {"shift5_0": "p_0", "shift5_p3": "p_p3", "shift5_m3": "p_m3"}
    agg = joined.groupBy("entity_id", "tavg").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(c)
          for m, c in cols.items()],
    )
    return agg.where(F.col("_n") == len(names)).select(
        "entity_id", F.col("tavg").cast("int").alias("tavg"), "p_0", "p_p3", "p_m3"
    )


def ensemble_forecast_metrics(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Metrics of the plain mean of the three member forecasts; ratings missing a member are unscored."""
    aligned = align_member_predictions(tests, forecasts, checked=True).select(
        "entity_id", "tavg",
        ((F.col("p_0") + F.col("p_p3") + F.col("p_m3")) / F.lit(3.0)).alias("prediction"),
    )
    scored = tests.select("entity_id", "tavg", "units").join(aligned, ["entity_id", "tavg"], "left")
    return scored.agg(*metric_aggregates())


# --- no-model baselines -----------------------------------------------------


def baseline_global_mean(train: DataFrame, tests: DataFrame) -> DataFrame:
    """Every test rating predicted by the mean units of all training ratings.

    The mean is one scalar, computed first and placed into the scoring plan
    as a literal.
    """
    mean = train.agg(F.avg("units")).first()[0]
    scored = tests.select("units", F.lit(mean).cast("double").alias("prediction"))
    return scored.agg(*metric_aggregates())


def baseline_entity_mean(train: DataFrame, tests: DataFrame) -> DataFrame:
    """Each test rating predicted by its store-item's mean training units."""
    means = train.groupBy("entity_id").agg(F.avg("units").alias("prediction"))
    scored = tests.select("entity_id", "units").join(means, "entity_id", "left")
    return scored.agg(*metric_aggregates())


def baseline_cell_mean(train: DataFrame, tests: DataFrame, scheme: str = "temp7") -> DataFrame:
    """Each test rating predicted by the mean training units of its (entity, context) cell."""
    means = train.select("entity_id", context_id(scheme).alias("context_id"), "units").groupBy(
        "entity_id", "context_id").agg(F.avg("units").alias("prediction"))
    t = tests.select("entity_id", context_id(scheme).alias("context_id"), "units")
    scored = t.join(means, ["entity_id", "context_id"], "left")
    return scored.agg(*metric_aggregates())


def pair_join_metrics(scored: DataFrame, cell_keys) -> DataFrame:
    """``n_test, n_scored, mae, rmse, rmsle`` with the pair-join weighting.

    ``scored`` holds one row per test rating with a possibly-null
    ``prediction`` that is constant within a cell of ``cell_keys``.
    """
    abs_err, sq_err, log_err = error_terms()
    cells = scored.groupBy(*cell_keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("prediction").alias("k"),
        F.sum(abs_err).alias("s_abs"),
        F.sum(sq_err).alias("s_sq"),
        F.sum(log_err * log_err).alias("s_log"),
    )
    kk = F.sum(F.when(F.col("k") > 0, (F.col("k") * F.col("k")).cast("double")))
    return cells.agg(
        F.sum("n_rows").cast("bigint").alias("n_test"),
        F.sum("k").cast("bigint").alias("n_scored"),
        (F.sum(F.col("k") * F.col("s_abs")) / kk).alias("mae"),
        F.sqrt(F.sum(F.col("k") * F.col("s_sq")) / kk).alias("rmse"),
        F.sqrt(F.sum(F.col("k") * F.col("s_log")) / kk).alias("rmsle"),
    )


def forecast_metrics_by_store(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per model and store: test ratings, scored ratings, MAE and RMSE.

    Shows stores whose station's weather serves a model poorly; one scan
    and one aggregate, like the per-item breakdown.
    """
    s = scored_tests(tests, forecasts, extra=("store_nbr",))
    aggs = metric_aggregates()
    return s.groupBy("model", "store_nbr").agg(*aggs[:4]).select(
        "model", F.col("store_nbr").cast("bigint").alias("store_nbr"), "n_test", "n_scored",
        "mae", "rmse")


def forecast_errors_by_temperature_bin(tests: DataFrame, forecasts: DataFrame,
                                       width: int = 7) -> DataFrame:
    """Per model and temperature bin of the test day: test ratings, scored ratings, MAE and RMSE.

    The bin is the same ``floor(tavg / width)`` for every model, whatever
    context scheme the model uses, so models are compared on the same days;
    it shows whether a model fails in cold or hot weather. One scan and
    one aggregate with map-side partial sums.
    """
    t = tests.withColumn("temp_bin", floor_bin("tavg", width))
    s = scored_tests(t, forecasts, extra=("temp_bin",))
    aggs = metric_aggregates()
    return s.groupBy("model", "temp_bin").agg(*aggs[:4]).select(
        "model", F.col("temp_bin").cast("int").alias("temp_bin"),
        (F.col("temp_bin") * F.lit(width)).cast("int").alias("bin_low"),
        "n_test", "n_scored", "mae", "rmse")


def mean_prediction(tests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per distinct (entity, tavg) of the test ratings: the plain mean of the three member predictions."""
    aligned = align_member_predictions(tests, forecasts)
    return aligned.select("entity_id", "tavg", ((F.col("p_0") + F.col("p_p3") + F.col("p_m3")) / 3).alias("prediction"))
