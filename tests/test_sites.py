"""Nearest stations against distances to all of them. All positions and reports are made up."""

from __future__ import annotations

import datetime
import math
import random

from result_checks import assert_same_rows
from thermocast.plans.file_jobs import rebuild_station_key
from thermocast.sources.csv_files import read_store_station_csv

KEY = "store_nbr BIGINT, station_nbr INT"


def site_rows(spark, name, rows):
    return spark.createDataFrame(rows, f"{name} BIGINT, latitude DOUBLE, longitude DOUBLE")


def km(a, b):
    """Great-circle distance through the chord, another way than the library's."""
    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 2 * 6371 * math.asin(min(1.0, math.dist(point(*a), point(*b)) / 2))


def globe(rng, n):
    """Places all over the globe, and dense groups, also around a pole and the date line."""
    centres = [(89.9, 10), (0, 180), (-89.95, 0), (48, 11)]
    for i in range(n):
        if i % 2:
            yield rng.uniform(-90, 90), rng.uniform(-180, 180)
        else:
            lat, lon = rng.choice(centres)
            lon += rng.gauss(0, 0.2)
            yield max(-90.0, min(90.0, lat + rng.gauss(0, 0.2))), lon - 360 if lon > 180 else lon


def test_written_key_reads_back(spark, data_root, scratch_dir):
    path = f"{scratch_dir}/key"
    for _ in range(2):  # the second output replaces the first
        stores = rebuild_station_key(spark, f"{data_root}/odd", path)
    assert_same_rows(read_store_station_csv(spark, path).collect(),
                     stores.where("nearest_station IS NOT NULL").select("store_nbr", "nearest_station").collect())
