"""Merging the sales feed into a keyed table, load day by load day.

A load day is the UTC day on which rows arrived. Each is reduced to its latest
row per (date, store, item) and added to the table as a part of its own. The
table's current row of a key is the one with the greatest ``loaded_at``, which is
what merging the days in order (insert new keys, replace with newer
versions, ignore older ones) produces.

Every row of the table says how many feed rows it stands for. A day whose
rows add up to what the feed holds of it is done; any other, new, grown or cut short
by a stop, is added again by the next run. Having a row twice changes nothing,
so a stop at any point loses nothing and a replay of the same feed adds
nothing. The feed is expected to grow only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators.sales import SALES_KEY, latest_sales, utc_date
from thermocast.session import run_dir
from thermocast.sources import tables

#: Feed rows that one task reduces and writes, about.
ROWS_PER_TASK = 2_000_000

TARGET_SCHEMA = f"{tables.SALES_SCHEMA}, feed_rows BIGINT, run STRING, load_day DATE"


def pending_rows(feed: DataFrame, target: str) -> dict:
    """How many feed rows each load day has that ``target`` lacks or holds only in part; one short row per day."""
    seen = feed.where(F.col("loaded_at").isNotNull()).groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count("*").alias("feed_rows"))
    done = tables.read_written(feed.sparkSession, target, TARGET_SCHEMA).groupBy("load_day", "run").agg(
        F.sum("feed_rows").alias("feed_rows"))
    return {r["load_day"]: r["feed_rows"] for r in
            seen.join(done, ["load_day", "feed_rows"], "left_anti").orderBy("load_day").collect()}


def pending_days(feed: DataFrame, target: str) -> list:
    """The load days that ``target`` lacks or holds only in part, in order."""
    return list(pending_rows(feed, target))


def upsert_by_load_day(feed: DataFrame, target: str, most_days: int | None = None) -> int:
    """Add the feed's pending load days to ``target``, the first ``most_days`` of them; returns how many."""
    pending = pending_rows(feed, target)
    days = list(pending)[:most_days]
    if days:
        tasks = -(-sum(pending[day] for day in days) // ROWS_PER_TASK)
        rows = feed.withColumn("load_day", utc_date("loaded_at")).where(F.col("load_day").isin(days))
        # ranges give each day few files and split a day that is too big for one task
        latest = rows.repartitionByRange(tasks, "load_day", "store_nbr").groupBy("load_day", *SALES_KEY).agg(
            F.max_by("units", "loaded_at").alias("units"), F.max("loaded_at").alias("loaded_at"),
            F.count("*").alias("feed_rows"))
        latest.withColumn("run", F.lit(str(uuid.uuid4()))).write.mode("append").partitionBy("load_day").parquet(target)
    return len(days)


def read_upserted_sales(spark: SparkSession, target: str) -> DataFrame:
    """Current keyed table: the latest-loaded row per (date, store, item)."""
    return latest_sales(tables.read_written(spark, target, TARGET_SCHEMA))


def upsert_sales_daily(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the sales feed into a keyed table by load day; return the table after all days."""
    target = target or run_dir(spark, "sales_upsert")
    upsert_by_load_day(tables.unit_sales(spark, tables_dir), target)
    return read_upserted_sales(spark, target)
