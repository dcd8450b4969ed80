"""Residuals and the error metrics built from them.

MAE, RMSE and RMSLE (RMSE of ``ln(1 + x)``) are computed in a single
aggregate pass. ``ln(1 + p)`` is undefined for predictions at or below -1;
such a prediction is an error in the model, so it fails the job rather than
turning into a null that ``avg`` would silently skip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_prediction(prediction: Column | str = "prediction") -> Column:
    """The prediction as DOUBLE, failing the job for values at or below -1."""
    p = _col(prediction).cast("double")
    return F.when(p.isNull() | (p > F.lit(-1.0)), p).otherwise(
        F.raise_error(F.concat(F.lit("prediction <= -1: "), p.cast("string")))
    )


def error_terms(units: Column | str = "units",
                prediction: Column | str = "prediction") -> list[Column]:
    """Absolute, squared and log residuals of one scored rating."""
    u = _col(units).cast("double")
    p = checked_prediction(prediction)
    d = u - p
    return [
        F.abs(d).alias("abs_err"),
        (d * d).alias("sq_err"),
        (F.log1p(p) - F.log1p(u)).alias("log_err"),
    ]


def metric_aggregates(units: Column | str = "units",
                      prediction: Column | str = "prediction",
                      with_counts: bool = True) -> list[Column]:
    """``n_test, n_scored, mae, rmse, rmsle`` over rows with a possibly-null prediction.

    Rows whose prediction is null count in ``n_test`` only.
    """
    u = _col(units).cast("double")
    p = checked_prediction(prediction)
    d = u - p
    le = F.log1p(p) - F.log1p(u)
    out = []
    if with_counts:
        out += [
            F.count(F.lit(1)).cast("bigint").alias("n_test"),
            F.count(p).cast("bigint").alias("n_scored"),
        ]
    out += [
        F.avg(F.abs(d)).alias("mae"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.sqrt(F.avg(le * le)).alias("rmsle"),
    ]
    return out
