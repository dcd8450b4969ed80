"""Compare Spark results with DuckDB's, and name the errors of a failed job."""

from __future__ import annotations

import datetime
import math
import os

TABLES = ("unit_sales", "weather_obs", "store_station_map", "cell_forecasts", "store_sites", "station_sites",
          "lineitem", "orders", "supplier", "nation")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b


def _failures():
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    return (PySparkException, Py4JJavaError)


JOB_FAILURE = _failures()
