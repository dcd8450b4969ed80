"""Golden metrics: textbook and pair-join weighting, cold starts, the -1 guard."""

from __future__ import annotations

import pytest
from result_checks import JOB_FAILURE

from thermocast.functions.errors import metric_aggregates
from thermocast.operators.scoring import pair_join_metrics


@pytest.fixture
def scored(spark):
    # the third entity's cell has no prediction (a cold start)
    rows = [(1001, 6, 0, 1.0), (1001, 6, 4, 1.0), (1002, 6, 3, 3.0), (1003, 6, 9, None)]
    return spark.createDataFrame(rows, "entity_id BIGINT, context_id INT, units INT, prediction DOUBLE")


def test_row_weighting(scored):
    r = scored.agg(*metric_aggregates()).first()
    assert (r["n_test"], r["n_scored"]) == (4, 3)
    assert r["mae"] == pytest.approx(1.333333, abs=1e-6)
    assert r["rmse"] == pytest.approx(1.825742, abs=1e-6)
    assert r["rmsle"] == pytest.approx(0.663335, abs=1e-6)


def test_pair_join_weighting(scored):
    r = pair_join_metrics(scored, ["entity_id", "context_id"]).first()
    assert (r["n_test"], r["n_scored"]) == (4, 3)
    assert r["mae"] == pytest.approx(1.6, abs=1e-6)
    assert r["rmse"] == pytest.approx(2.0, abs=1e-6)
    assert r["rmsle"] == pytest.approx(0.726648, abs=1e-6)


def test_prediction_at_minus_one_fails(spark):
    df = spark.createDataFrame([(1, -1.0)], "units INT, prediction DOUBLE")
    with pytest.raises(JOB_FAILURE):
        df.agg(*metric_aggregates()).collect()
