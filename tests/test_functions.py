"""Column functions against plain Python definitions."""

from __future__ import annotations

import datetime
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermocast.functions.calendar import week_index, weekend_flag
from thermocast.functions.encoding import floor_bin
from thermocast.functions.split import holdout_bucket


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-200, max_value=200), min_size=1, max_size=50),
       st.sampled_from([3, 4, 5, 7, 10, 15]), st.sampled_from([0, 3, -3]))
def test_floor_bin_is_python_floor_division(spark, temps, width, offset):
    df = spark.createDataFrame([(t,) for t in temps], "t INT")
    got = [r[0] for r in df.select(floor_bin("t", width, offset)).collect()]
    assert got == [(t + offset) // width for t in temps]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=datetime.date(1995, 1, 1), max_value=datetime.date(2030, 12, 31)),
                min_size=1, max_size=60))
def test_calendar_matches_python(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d DATE")
    got = [tuple(r) for r in df.select(week_index("d"), weekend_flag("d")).collect()]
    want = [(d.timetuple().tm_yday // 7, int(d.weekday() >= 5)) for d in dates]
    assert got == want


def test_week_zero_and_fifty_two(spark):
    df = spark.createDataFrame([(datetime.date(2012, 1, 1),), (datetime.date(2012, 12, 31),)], "d DATE")
    assert [r[0] for r in df.select(week_index("d")).collect()] == [0, 52]


def test_holdout_bucket_matches_md5(spark):
    rows = [(s, i, datetime.date(2012, 1, 1) + datetime.timedelta(days=k))
            for s, i, k in [(1, 1, 0), (25, 45, 100), (300, 111, 500), (7, 0, 31)]]
    df = spark.createDataFrame(rows, "store_nbr BIGINT, item_nbr INT, date DATE")
    got = [r[0] for r in df.select(holdout_bucket()).collect()]
    want = [int(hashlib.md5(f"0|{s}|{i}|{d.isoformat()}".encode()).hexdigest()[:8], 16) % 10
            for s, i, d in rows]
    assert got == want
