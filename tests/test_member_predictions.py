"""Outside member forecasts: their mean, and forecasts with no logarithmic error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from result_checks import JOB_FAILURE
from thermocast.operators import scoring


def frames(spark, *extra):
    tests = spark.createDataFrame([(1001, 10, 4), (1001, 10, 6), (1002, 10, 1)], "entity_id long, tavg int, units int")
    tests = tests.withColumn("date", F.lit("2013-01-07").cast("date"))
    rows = [("shift5_0", 1001, 2, 3.0), ("shift5_p3", 1001, 2, 6.0), ("shift5_m3", 1001, 1, -0.5),
            ("shift5_m3", 1001, 1, -0.5), ("shift5_0", 1002, 2, 9.0), ("shift5_p3", 1002, 2, None), *extra]
    return tests, spark.createDataFrame(rows, "model string, entity_id long, context_id int, prediction double")


def test_mean_needs_all_three_members(spark):
    got = scoring.mean_prediction(*frames(spark)).collect()
    assert [tuple(r) for r in got] == [(1001, 10, pytest.approx(8.5 / 3))]


def test_bad_forecast_fails_metrics_but_not_alignment(spark):
    bad = frames(spark, ("shift5_0", 7777, 2, -5.0))  # a cell without ratings
    assert scoring.align_member_predictions(*bad).count() == 1
    with pytest.raises(JOB_FAILURE):
        scoring.ensemble_forecast_metrics(*bad).collect()


def test_weighted_rows_stand_for_all_pairs(spark):
    tests = spark.createDataFrame(
        [(1001, 10, 4), (1001, 10, 6), (1001, 13, 9), (1002, 10, 1), (1003, 10, 2)],
        "entity_id long, tavg int, units int")
    forecasts = spark.createDataFrame(
        [("temp7", 1001, 1, 5.0), ("temp7", 1002, 1, 3.0), ("temp7", 1002, 1, 3.0), ("temp7", 1003, 1, None)],
        "model string, entity_id long, context_id int, prediction double")
    rows = [tuple(r) for r in scoring.weighted_predictions(tests, forecasts).collect()]
    assert sorted(rows) == [(1001, 1, 4.0, 5.0, 3), (1001, 1, 6.0, 5.0, 3), (1001, 1, 9.0, 5.0, 3), (1002, 1, 1.0, 3.0, 1)]
    pairs = [tuple(r) for r in scoring.match_predictions(tests, forecasts).collect()]
    assert sorted(pairs) == sorted(r[:4] for r in rows for _ in range(r[4]))
    # 3 * (1 + 1 + 4) from the busy cell and 2 from the other, over 9 + 1 pairs
    assert sum(k * abs(u - p) for _, _, u, p, k in rows) / sum(r[4] for r in rows) == pytest.approx(2.0)
    joined = scoring.forecast_metrics_pair_join(tests, forecasts).where("model = 'temp7'").first()
    assert joined["mae"] == pytest.approx(2.0)
