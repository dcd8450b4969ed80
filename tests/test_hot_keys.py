"""Jobs stay exact and combine map-side when one key holds a third of the rows.

Each test builds its own input in which a single key (a sales key, an
item, a scoring cell) carries about a third of all rows, checks the result
against a brute-force computation in pandas or numpy, and checks that the
physical plan aggregates partially before the shuffle, so the hot key
reaches its reducer as one partial row per map task rather than whole.
"""

from __future__ import annotations

import contextlib
import datetime
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermocast.operators import observations, profiles, sales, scoring

HOT = 30_000


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def assert_partial_before_shuffle(df, partial: str) -> None:
    text = plan_text(df)
    assert "Exchange" in text
    assert partial in text, text


def assert_grouped_after_one_shuffle(df, partial: str) -> None:
    above, exchange, below = df._jdf.queryExecution().executedPlan().toString().partition("Exchange ")
    assert exchange and partial in above
    assert "Aggregate" not in below and "Exchange " not in below


@pytest.fixture(scope="module")
def hot_sales(spark):
    """Made-up feed: one (day, store, item) key loaded HOT times, plus 2*HOT ordinary keys.

    The hot key's last version carries units HOT - 1; an ordinary key's
    second load has null units and must still win.
    """
    base = F.lit(datetime.datetime(2013, 1, 1)).cast("long")

    def ordinary(ids, units, day_later):
        return ids.select(
            F.date_add(F.lit(datetime.date(2012, 1, 1)), (F.col("id") % 400).cast("int")).alias("date"),
            (F.lit(2) + F.floor(F.col("id") / 40000)).cast("bigint").alias("store_nbr"),
            (F.floor(F.col("id") / 400) % 100).cast("int").alias("item_nbr"),
            units.cast("int").alias("units"),
            (base + F.lit(86400 * day_later)).cast("timestamp").alias("loaded_at"),
        )

    hot = spark.range(HOT).select(
        F.lit(datetime.date(2012, 3, 4)).alias("date"),
        F.lit(1).cast("bigint").alias("store_nbr"),
        F.lit(7).cast("int").alias("item_nbr"),
        F.col("id").cast("int").alias("units"),
        (base + F.col("id")).cast("timestamp").alias("loaded_at"),
    )
    plain = ordinary(spark.range(2 * HOT), F.col("id") % 13, 0)
    restated = ordinary(spark.range(5), F.lit(None), 1)
    return hot.unionByName(plain).unionByName(restated)


def test_latest_sales_hot_key(hot_sales):
    got = sales.latest_sales(hot_sales)
    assert_grouped_after_one_shuffle(got, "partial_max_by")
    want = (hot_sales.toPandas().sort_values("loaded_at", kind="stable")
            .drop_duplicates(["date", "store_nbr", "item_nbr"], keep="last"))
    rows = got.toPandas()
    assert len(rows) == len(want)
    hot_row = rows[(rows.store_nbr == 1) & (rows.item_nbr == 7)]
    assert hot_row.units.tolist() == [HOT - 1]
    assert rows.units.isna().sum() == 5
    merged = rows.merge(want, on=["date", "store_nbr", "item_nbr"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    assert (merged.units.fillna(-1) == merged.units_want.fillna(-1)).all()


def test_holdout_split_hot_key(hot_sales):
    obs = hot_sales.where(F.col("units").isNotNull())
    got = observations.holdout_split(obs)
    assert_partial_before_shuffle(got, "partial_count")
    rows = got.toPandas()
    hot_row = rows[(rows.store_nbr == 1) & (rows.item_nbr == 7)]
    assert hot_row.n_obs.tolist() == [HOT]
    assert rows.n_obs.sum() == obs.count()
    assert set(rows.bucket) <= set(range(10))
    per_obs = observations.with_holdout(obs).groupBy("store_nbr", "item_nbr", "date").agg(
        F.countDistinct("bucket").alias("n"))
    assert per_obs.where("n > 1").count() == 0


def test_demand_curve_hot_item(spark):
    # made-up observations: item 5 holds a third of the rows, all in two bins
    n = 3 * HOT
    obs = spark.range(n).select(
        F.when(F.col("id") < HOT, 5).otherwise(F.col("id") % 50 + 10).cast("int").alias("item_nbr"),
        F.when(F.col("id") < HOT, F.col("id") % 2 * 7 + 1)
         .otherwise(F.col("id") % 61 - 10).cast("int").alias("tavg"),
        (F.col("id") % 9).cast("int").alias("units"),
    )
    got = profiles.temperature_demand_curve(obs)
    assert_partial_before_shuffle(got, "partial_avg")
    pdf = obs.toPandas()
    pdf["bin"] = np.floor(pdf.tavg / 7).astype(int)
    want = pdf.groupby(["item_nbr", "bin"]).agg(n_obs=("units", "size"), mean_units=("units", "mean"))
    rows = got.toPandas().set_index(["item_nbr", "bin"]).sort_index()
    assert len(rows) == len(want)
    assert (rows.n_obs.values == want.sort_index().n_obs.values).all()
    assert np.allclose(rows.mean_units.values, want.sort_index().mean_units.values)
    assert rows.loc[(5, 0), "n_obs"] + rows.loc[(5, 1), "n_obs"] == HOT


def test_pair_join_metrics_hot_cell(spark):
    """A cell with k test ratings weighs each k times; the hot cell has k = 2000."""
    k_hot = 2000
    rng = np.random.default_rng(3)
    cells = [(1001, 50, k_hot)] + [(2000 + e, 10 + e % 30, 1 + e % 3) for e in range(600)]
    rows = []
    for ent, tavg, k in cells:
        for j in range(k):
            rows.append((ent, tavg, int(rng.integers(0, 20))))
    tests = pd.DataFrame(rows, columns=["entity_id", "tavg", "units"])
    tests["week"], tests["weekend"] = 3, 0
    cell_ids = {(ent, tavg // 7) for ent, tavg, _ in cells}
    # every third ordinary cell has no prediction, so coverage is partial
    preds = pd.DataFrame(
        [(m, ent, ctx, float(rng.uniform(0, 20))) for m in ("temp7",)
         for i, (ent, ctx) in enumerate(sorted(cell_ids)) if ent == 1001 or i % 3],
        columns=["model", "entity_id", "context_id", "prediction"])
    t_df = spark.createDataFrame(tests).select(
        F.col("entity_id").cast("bigint"), F.col("tavg").cast("int"), F.col("units").cast("int"),
        F.col("week").cast("int"), F.col("weekend").cast("int"))
    f_df = spark.createDataFrame(preds).select(
        "model", F.col("entity_id").cast("bigint"), F.col("context_id").cast("int"), "prediction")
    got_df = scoring.forecast_metrics_pair_join(t_df, f_df)
    assert_partial_before_shuffle(got_df, "partial_sum")
    got = got_df.first()

    # brute force: materialise every (rating, request) pair of every cell
    tests["context_id"] = tests.tavg // 7
    j = tests.merge(preds, on=["entity_id", "context_id"])
    k = j.groupby(["entity_id", "context_id"]).units.transform("size").to_numpy()
    pairs = j.loc[j.index.repeat(k)]
    err = pairs.units.to_numpy() - pairs.prediction.to_numpy()
    log_err = np.log1p(pairs.prediction.to_numpy()) - np.log1p(pairs.units.to_numpy())
    assert len(pairs) >= k_hot * k_hot
    assert got["n_test"] == len(tests)
    assert got["n_scored"] == len(j)
    assert got["mae"] == pytest.approx(np.abs(err).mean(), rel=1e-9)
    assert got["rmse"] == pytest.approx(np.sqrt((err * err).mean()), rel=1e-9)
    assert got["rmsle"] == pytest.approx(np.sqrt((log_err * log_err).mean()), rel=1e-9)
