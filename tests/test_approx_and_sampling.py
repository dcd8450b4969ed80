"""Jobs without an exact SQL statement, checked against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from result_checks import duck
from thermocast.plans import batch_jobs, batch_sql, file_jobs
from thermocast.sources import tables


def test_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["bin"]: r for r in batch_jobs.approx_units_quantiles_by_bin(spark, folder).collect()}
    con = duck(folder)
    obs = "WITH " + batch_sql._OBS[1:] + " SELECT CAST(floor(tavg / 7) AS INTEGER) AS bin, units FROM obs"
    rows = con.execute(obs).fetchall()
    per_bin: dict[int, list[int]] = {}
    for b, u in rows:
        per_bin.setdefault(b, []).append(u)
    assert set(got) == set(per_bin)
    for b, units in per_bin.items():
        units.sort()
        n = len(units)
        r = got[b]
        assert r["n_obs"] == n and r["p50"] <= r["p90"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = next(i for i, u in enumerate(units) if u == v) + 1
            hi = n - next(i for i, u in enumerate(reversed(units)) if u == v)
            target = q * n
            # some rank held by the value lies within 1% of n of the target rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_entities_within_five_percent(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r["scheme"], r["context_id"]): r for r in
           batch_jobs.approx_distinct_entities_by_context(spark, folder).collect()}
    con = duck(folder)
    sql = "WITH " + batch_sql._RATED[1:] + """
    SELECT 'temp7', c_temp7, count(*), count(DISTINCT entity_id) FROM rated GROUP BY 2
    UNION ALL SELECT 'week', c_week, count(*), count(DISTINCT entity_id) FROM rated GROUP BY 2
    UNION ALL SELECT 'temp3_week', c_temp3_week, count(*), count(DISTINCT entity_id) FROM rated GROUP BY 2
    """
    exact = con.execute(sql).fetchall()
    assert len(exact) == len(got)
    close = 0
    for scheme, ctx, n, d in exact:
        r = got[(scheme, ctx)]
        assert r["n_obs"] == n and r["approx_entities"] <= n
        close += abs(r["approx_entities"] - d) <= 0.05 * d
    assert close >= 0.95 * len(exact)


def test_store_sample_is_complete_consistent_and_repeatable(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    a = file_jobs.mini_inputs_sample(spark, folder, 0.1, 7, out=f"{scratch_dir}/a")
    b = file_jobs.mini_inputs_sample(spark, folder, 0.1, 7, out=f"{scratch_dir}/b")
    kept = {r[0] for r in a.select("store_nbr").distinct().collect()}
    assert kept == {r[0] for r in b.select("store_nbr").distinct().collect()}
    sales = tables.unit_sales(spark, folder)
    # every row of a kept store is in the sample, unchanged
    assert a.count() == sales.where(F.col("store_nbr").isin(*kept)).count()
    key = spark.read.parquet(f"{scratch_dir}/a/store_station")
    weather = spark.read.parquet(f"{scratch_dir}/a/weather")
    key_stores = {r[0] for r in key.select("store_nbr").collect()}
    all_stores = {r[0] for r in sales.select("store_nbr").distinct().collect()}
    mapped = {r[0] for r in tables.store_station_map(spark, folder).collect()}
    assert key_stores == kept & mapped
    stations = {r[0] for r in key.select("station_nbr").collect()}
    assert {r[0] for r in weather.select("station_nbr").distinct().collect()} <= stations
    n = len(all_stores)
    share = len(kept) / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.1 * 0.9 / n) + 1e-9
