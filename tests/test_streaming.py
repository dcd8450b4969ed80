"""Streaming jobs and the load-day upsert: restarts lose and repeat nothing.

The feed is made up for the test: a few stores and items over a few weeks,
with repeats, restatements, null units and late arrivals.
"""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from result_checks import assert_same_rows
from thermocast.operators import sales as sales_ops
from thermocast.operators.observations import observations
from thermocast.plans import upsert
from thermocast.streaming import feeds, jobs, sinks


def _feed_rows():
    rows = []
    base = datetime.datetime(2012, 1, 1, 2, 0, 0)
    for day in range(12):
        d = datetime.date(2012, 1, 1) + datetime.timedelta(days=day)
        for store in (1, 2, 3, 5):
            for item in (1, 2, 111):
                units = (store * item + day) % 7 if (store + day) % 9 else None
                lag = datetime.timedelta(days=1 if (day + item) % 5 else 20, minutes=store * 7 + item)
                rows.append((d, store, item, units, base + datetime.timedelta(days=day) + lag))
    # a restatement with newer units and an exact repeat
    rows.append((datetime.date(2012, 1, 3), 1, 1, 99, datetime.datetime(2012, 2, 15, 5)))
    rows.append(rows[0])
    return rows


@pytest.fixture
def feed_df(spark):
    return spark.createDataFrame(_feed_rows(), "date DATE, store_nbr BIGINT, item_nbr INT, "
                                               "units INT, loaded_at TIMESTAMP")


def _land(df, landing, lo, hi):
    part = df.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
    part.coalesce(1).write.mode("append").parquet(landing)


def _run_twice(spark, feed_df, scratch_dir, run):
    landing, target, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "target", "ckpt"))
    cut = datetime.datetime(2012, 1, 9)
    _land(feed_df, landing, datetime.datetime(2000, 1, 1), cut)
    run(feeds.sales_feed(spark, landing, 1), target, ckpt)
    _land(feed_df, landing, cut, datetime.datetime(2100, 1, 1))
    run(feeds.sales_feed(spark, landing, 1), target, ckpt)
    # a third run with nothing new changes nothing
    run(feeds.sales_feed(spark, landing, 1), target, ckpt)
    return target


def test_ingest_is_exactly_once(spark, feed_df, scratch_dir):
    t = _run_twice(spark, feed_df, scratch_dir, jobs.run_ingest_sales)
    assert_same_rows(jobs.read_table(spark, t).collect(), feed_df.collect())


def test_running_counts(spark, feed_df, scratch_dir):
    t = _run_twice(spark, feed_df, scratch_dir, jobs.run_zero_sales_count)
    want = feed_df.agg(F.count(F.lit(1)), F.count_if(F.col("units") == 0),
                       F.count_if(F.col("units").isNull()))
    assert_same_rows(jobs.read_zero_sales_count(spark, t).collect(), want.collect())


def test_daily_store_units(spark, feed_df, scratch_dir):
    t = _run_twice(spark, feed_df, scratch_dir, jobs.run_daily_store_units)
    want = feed_df.groupBy("store_nbr", "date").agg(
        F.count(F.lit(1)).cast("bigint"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint"))
    assert_same_rows(jobs.read_daily_store_units(spark, t).collect(), want.collect())


def test_upsert_stream_equals_latest(spark, feed_df, scratch_dir):
    t = _run_twice(spark, feed_df, scratch_dir, jobs.run_latest_sales_upsert)
    assert_same_rows(jobs.read_latest_sales(spark, t).collect(),
                     sales_ops.latest_sales(feed_df).collect())


def test_observation_stream(spark, feed_df, scratch_dir):
    key, weather = fx.key(spark), fx.weather(spark, [
        (1, datetime.date(2012, 1, d), str(d - 5)) for d in range(1, 13)] + [
        (2, datetime.date(2012, 1, 4), "M"), (2, datetime.date(2012, 1, 5), "30")])
    t = _run_twice(spark, feed_df, scratch_dir,
                   lambda s, tg, c: jobs.run_observations(s, key, weather, tg, c))
    assert_same_rows(jobs.read_table(spark, t).collect(),
                     observations(feed_df, key, weather).collect())


def test_load_day_upsert_resumes_and_replays(spark, feed_df, scratch_dir):
    target = os.path.join(scratch_dir, "keyed")
    assert upsert.upsert_by_load_day(feed_df, target, most_days=3) == 3
    partial = upsert.read_upserted_sales(spark, target).count()
    want = sales_ops.latest_sales(feed_df).collect()
    assert 0 < partial < len(want)
    upsert.upsert_by_load_day(feed_df, target)
    assert_same_rows(upsert.read_upserted_sales(spark, target).collect(), want)
    # a rerun finds nothing pending and changes nothing
    assert upsert.upsert_by_load_day(feed_df, target) == 0
    assert_same_rows(upsert.read_upserted_sales(spark, target).collect(), want)


def test_rows_added_to_a_committed_day_are_applied(spark, feed_df, scratch_dir):
    target = os.path.join(scratch_dir, "keyed")
    noon = datetime.datetime(2012, 1, 5, 12)
    upsert.upsert_by_load_day(feed_df.where(F.col("loaded_at") < F.lit(noon)), target)
    # made-up rows of the same load day that arrive after its first commit
    late = spark.createDataFrame(
        [(datetime.date(2012, 1, 2), 1, 1, 41, noon), (datetime.date(2012, 1, 4), 9, 9, 42, noon)],
        feed_df.schema)
    grown = feed_df.unionByName(late)
    upsert.upsert_by_load_day(grown, target)
    assert_same_rows(upsert.read_upserted_sales(spark, target).collect(),
                     sales_ops.latest_sales(grown).collect())


def test_day_cut_short_is_added_again(spark, feed_df, scratch_dir):
    target = os.path.join(scratch_dir, "keyed")
    upsert.upsert_by_load_day(feed_df, target)
    whole = spark.read.parquet(target)
    # a run that stopped while it moved the files of its last day into place
    last = whole.agg(F.max("load_day")).first()[0]
    short = os.path.join(scratch_dir, "short")
    whole.where(F.col("load_day") < F.lit(last)).unionByName(
        whole.where(F.col("load_day") == F.lit(last)).limit(0)).write.partitionBy("load_day").parquet(short)
    assert upsert.pending_days(feed_df, short) == [last]
    upsert.upsert_by_load_day(feed_df, short)
    assert_same_rows(upsert.read_upserted_sales(spark, short).collect(), sales_ops.latest_sales(feed_df).collect())


def test_replayed_states_change_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "states")
    schema = "k INT, v INT"
    assert sinks.read_latest(spark, target, ["k"], schema).count() == 0
    write = sinks.append_states(target)
    write(spark.createDataFrame([(1, 5), (2, 5)], schema), 0)
    write(spark.createDataFrame([(1, 4)], schema), 1)
    write(spark.createDataFrame([(1, 4)], schema), 1)
    assert_same_rows(sinks.read_latest(spark, target, ["k"], schema).collect(), [(1, 4), (2, 5)])


WEATHER_FEED = [(1, datetime.date(2012, 1, 1), "40"), (1, datetime.date(2012, 1, 2), "M"),
                (1, datetime.date(2012, 1, 2), "M"), (2, datetime.date(2012, 1, 1), "-3")]


def test_weather_streams(spark, scratch_dir):
    landing, target, ckpt, shares, ckpt2 = (os.path.join(scratch_dir, n) for n in "abcde")
    feed = fx.weather(spark, WEATHER_FEED)
    for part in (feed.where("date = '2012-01-01'"), feed.where("date > '2012-01-01'")):
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.run_ingest_weather(feeds.weather_feed(spark, landing, 1), target, ckpt)
        jobs.run_station_missing_share(feeds.weather_feed(spark, landing, 1), shares, ckpt2)
    assert_same_rows(jobs.read_table(spark, target).collect(), feed.collect())
    assert_same_rows(jobs.read_station_missing_share(spark, shares).collect(), [(1, 3, 2, 2 / 3), (2, 1, 0, 0.0)])


def test_hourly_arrivals(spark, scratch_dir):
    made_up = [(datetime.date(2012, 1, 1), s, 1, 2, datetime.datetime(2012, 1, d, h, m))
               for s, d, h, m in ((1, 2, 5, 0), (1, 2, 5, 59), (2, 2, 5, 1), (3, 2, 6, 0), (3, 3, 0, 0), (4, 3, 0, 1))]
    feed = spark.createDataFrame(made_up, "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP")
    t = _run_twice(spark, feed, scratch_dir, jobs.run_hourly_arrivals)
    hour = datetime.datetime
    # late: more than two days after the day began
    assert_same_rows(jobs.read_hourly_arrivals(spark, t).collect(), [
        (hour(2012, 1, 2, 5), 3, 0, 2), (hour(2012, 1, 2, 6), 1, 0, 1), (hour(2012, 1, 3, 0), 2, 1, 2)])


def test_forecast_errors_of_a_stream(spark, scratch_dir):
    made_up = [(datetime.date(2012, 1, 1), 1, i, u, datetime.datetime(2012, 1, d))
               for i, u, d in ((1, 5, 2), (1, 1, 12), (2, 7, 2), (3, None, 2))]
    feed = spark.createDataFrame(made_up, "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP")
    weather = fx.weather(spark, [(1, datetime.date(2012, 1, 1), "15")])
    predicted = spark.createDataFrame([("temp7", 1001, 2, 3.0), ("temp7", 1001, 2, 3.0), ("temp7", 1002, 2, None)],
                                      "model STRING, entity_id BIGINT, context_id INT, prediction DOUBLE")
    t = _run_twice(spark, feed, scratch_dir, lambda s, tg, c: jobs.run_forecast_errors(
        s, fx.key(spark), weather, predicted, tg, c))
    logs = [math.log(4 / 6), math.log(4 / 2)]
    assert_same_rows(jobs.read_forecast_errors(spark, t).collect(),
                     [(3, 2, 2.0, 2.0, math.sqrt(sum(x * x for x in logs) / 2))])


def test_overdue_reports(spark, scratch_dir, feed_df):
    target = _run_twice(spark, feed_df, scratch_dir, jobs.run_report_arrivals)
    got = jobs.read_overdue_reports(spark, target).collect()
    arrived = {}
    for d, store, _, _, t in _feed_rows():
        arrived[store, d] = min(t, arrived.get((store, d), t))
    late = [(s, d, t) for (s, d), t in arrived.items()
            if t > datetime.datetime.combine(d, datetime.time()) + datetime.timedelta(days=2)]
    assert_same_rows(got, late)


def test_reports_that_never_come(spark, scratch_dir):
    at = datetime.datetime
    rows = [(datetime.date(2012, 1, 1), 1, 1, None, at(2012, 1, 3)),             # exactly when it is due
            (datetime.date(2012, 1, 3), 1, 1, 5, at(2012, 1, 5, 0, 0, 0, 1)),    # just late
            (datetime.date(2012, 1, 3), 1, 2, 5, at(2012, 1, 20)), (datetime.date(2012, 1, 9), 2, 1, 0, at(2012, 1, 10))]
    feed = spark.createDataFrame(rows, "date DATE, store_nbr BIGINT, item_nbr INT, units INT, loaded_at TIMESTAMP")
    target = _run_twice(spark, feed, scratch_dir, jobs.run_report_arrivals)
    assert_same_rows(jobs.read_overdue_reports(spark, target).collect(), [
        (1, datetime.date(2012, 1, 2), None), (1, datetime.date(2012, 1, 3), rows[1][4])])


def test_upsert_deals_a_big_load_day_to_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_TASK", 100)
    feed = spark.range(1000).selectExpr(
        "DATE'2012-01-01' AS date", "id % 50 AS store_nbr", "CAST(id % 10 AS INT) AS item_nbr",
        "CAST(id AS INT) AS units", "TIMESTAMP'2012-01-02 00:00:00' + make_dt_interval(0, 0, 0, id) AS loaded_at")
    target = f"{scratch_dir}/sales"
    assert upsert.upsert_by_load_day(feed, target) == 1
    assert spark.read.parquet(target).select(F.input_file_name()).distinct().count() > 1
    rows = upsert.read_upserted_sales(spark, target)
    assert sorted(r["units"] for r in rows.collect()) == list(range(950, 1000))
