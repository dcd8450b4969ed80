"""CSV readers: declared schemas, exact text, and failure on malformed lines."""

from __future__ import annotations

import datetime
import os

import pytest
from result_checks import JOB_FAILURE

import fixtures as fx
from thermocast.operators.weather import prepared_weather
from thermocast.sources import csv_files


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(text)
    return path


def test_sales_csv_reads_by_position(spark, scratch_dir):
    p = _write(scratch_dir, "s", "whatever,header,is,here\n2012-01-01,1,45,3\n2012-01-02,1,45,\n")
    got = [tuple(r) for r in csv_files.read_sales_csv(spark, p).collect()]
    assert got == [(datetime.date(2012, 1, 1), 1, 45, 3), (datetime.date(2012, 1, 2), 1, 45, None)]


@pytest.mark.parametrize("line", ["2012-01-02,1,45,,9", "2012-01-02,1,45", "2012-01-02,x,45,1",
                                  "2012-13-02,1,45,1", ",1,45,1"])
def test_sales_csv_malformed_fails(spark, scratch_dir, line):
    p = _write(scratch_dir, "s", f"h\n2012-01-01,1,45,3\n{line}\n")
    with pytest.raises(JOB_FAILURE):
        csv_files.read_sales_csv(spark, p).count()


def test_weather_csv_keeps_text(spark, scratch_dir):
    fields = ["7", "2012-01-01"] + ["M"] * 18
    fields[2 + 10] = '" "'       # codesum: a single blank
    fields[2 + 11] = '"  T"'     # snowfall: trace with leading blanks
    fields[2 + 12] = ""          # preciptotal: empty field
    p = _write(scratch_dir, "w", "header\n" + ",".join(fields) + "\n")
    r = csv_files.read_weather_csv(spark, p).first()
    assert (r["codesum"], r["snowfall"], r["preciptotal"], r["tavg"]) == (" ", "  T", None, "M")


def test_store_station_repeated_store_fails(spark, scratch_dir):
    ok = _write(scratch_dir, "k1", "1,1\n2,1\n3,2\n")
    assert csv_files.read_store_station_csv(spark, ok).count() == 3
    dup = _write(scratch_dir, "k2", "1,1\n2,1\n1,2\n")
    with pytest.raises(JOB_FAILURE):
        csv_files.read_store_station_csv(spark, dup).collect()
    bad = _write(scratch_dir, "k3", "1,1\n2,1,5\n")
    with pytest.raises(JOB_FAILURE):
        csv_files.read_store_station_csv(spark, bad).collect()


def test_prepared_sales_round_trip(spark, scratch_dir):
    src = fx.sales(spark, fx.SALES_ROWS + [(datetime.date(1999, 12, 31), 9, 9, None)])
    path = os.path.join(scratch_dir, "ps")
    csv_files.write_prepared_sales(csv_files.prepared_sales(src), path)
    back = sorted(tuple(r) for r in csv_files.read_prepared_sales(spark, path).collect())
    want = sorted(tuple(r)[:4] for r in src.select("date", "store_nbr", "item_nbr", "units").collect())
    assert back == want
    bad = _write(scratch_dir, "ps_bad", "1,12,2,30,1,5\n")
    with pytest.raises(JOB_FAILURE):
        csv_files.read_prepared_sales(spark, bad).collect()


def test_prepared_weather_layout_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pw")
    csv_files.write_prepared_weather(prepared_weather(fx.weather(spark)), path, "W7")
    assert csv_files.read_prepared_weather(spark, path, "W7").count() == 6
    for layout in ("W5", "W6"):
        with pytest.raises(JOB_FAILURE):
            csv_files.read_prepared_weather(spark, path, layout).count()


def test_second_output_replaces_the_first(spark, scratch_dir):
    sales, weather = os.path.join(scratch_dir, "ps"), os.path.join(scratch_dir, "pw")
    for rows in (fx.SALES_ROWS, fx.SALES_ROWS[:2], []):
        csv_files.write_prepared_sales(csv_files.prepared_sales(fx.sales(spark, rows)), sales)
        assert csv_files.read_prepared_sales(spark, sales).count() == len(rows)
    csv_files.write_prepared_weather(prepared_weather(fx.weather(spark)), weather, "W5")
    csv_files.write_prepared_weather(prepared_weather(fx.weather(spark, fx.WEATHER_ROWS[:1])), weather, "W7")
    assert csv_files.read_prepared_weather(spark, weather, "W7").count() == 1
