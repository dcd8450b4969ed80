"""Cleaning and profiling of the daily sales feed.

The feed is keyed by (date, store, item) but arrives dirty: days arrive
late, some keys are restated later with other units (the later
``loaded_at`` wins), some store-days were sent twice, and a few units are
null. Zero units are real observations and are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.encoding import ENTITY_RADIX
from thermocast.operators.joins import KEY_TABLE_MAX_ROWS, broadcast_if_small
from thermocast.sources.tables import SALES_COLUMNS

SALES_KEY = ("date", "store_nbr", "item_nbr")


def utc_date(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def latest_sales(sales: DataFrame, *within: str, dealt_by: tuple[str, ...] = ("date", "store_nbr")) -> DataFrame:
    """One row per (date, store, item): the most recently loaded version.

    With columns ``within``, one row per key and value of those columns. The
    latest row wins even when its units are null. Rows are dealt out by day and
    store before they are grouped: nearly every key is distinct, so grouping them
    in the scan would only fill its memory, and the rows of a store's report, which
    lie together, take less room in the shuffle. A job that goes on by store and item
    has them ``dealt_by`` these instead, and needs no second shuffle. Running it on
    its own output changes nothing.
    """
    return sales.repartition(*dealt_by).groupBy(*within, *SALES_KEY).agg(
        F.max_by("units", "loaded_at").alias("units"), F.max("loaded_at").alias("loaded_at"))


def zero_sales_count(sales: DataFrame) -> DataFrame:
    """Rows with units exactly 0, repeats counted; null units are not zero."""
    return sales.agg(F.count_if(F.col("units") == 0).cast("bigint").alias("n_zero"))


def quarantine_sales(sales: DataFrame, store_station: DataFrame) -> DataFrame:
    """Every sales row with a ``reason`` it cannot become a rating, or null.

    The first that applies of ``null_units``, ``negative_units``,
    ``item_out_of_range`` (outside 0..999, which would break the entity id)
    and ``unmapped_store``. The key table is broadcast after a size check.
    """
    stores = broadcast_if_small(
        store_station.select("store_nbr").distinct().withColumn("_mapped", F.lit(True)),
        KEY_TABLE_MAX_ROWS,
    )
    joined = sales.join(stores, "store_nbr", "left")
    reason = (
        F.when(F.col("units").isNull(), F.lit("null_units"))
        .when(F.col("units") < 0, F.lit("negative_units"))
        .when((F.col("item_nbr") < 0) | (F.col("item_nbr") >= ENTITY_RADIX),
              F.lit("item_out_of_range"))
        .when(F.col("_mapped").isNull(), F.lit("unmapped_store"))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.select(*SALES_COLUMNS, reason.alias("reason"))


def late_arrival_profile(sales: DataFrame) -> DataFrame:
    """Rows and stores per arrival lag: days from the business day to the UTC load day."""
    lag = F.datediff(utc_date("loaded_at"), F.col("date")).cast("int")
    return sales.select(lag.alias("lag_days"), "store_nbr").groupBy("lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("store_nbr").cast("bigint").alias("n_stores"),
    )


def sales_key_profile(sales: DataFrame) -> DataFrame:
    """Repeats and restatements in the feed before deduplication.

    Two grouped passes: whole rows (for exact repeats), then keys. Both are
    hash aggregates with map-side combining. Null units count as a value.
    """
    rows = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    n_units = F.count("units")
    n_versions = F.count(F.lit(1))
    per_key = rows.groupBy(*SALES_KEY).agg(
        F.sum("copies").alias("n_rows"),
        n_versions.alias("n_distinct_rows"),
        (F.min("loaded_at") != F.max("loaded_at")).alias("restated"),
        # two units values, or a null beside a value (null counts as a value)
        ((F.min("units") != F.max("units"))
         | ((n_units > 0) & (n_units < n_versions))).alias("changed"),
    )
    return per_key.agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        (F.sum("n_rows") - F.sum("n_distinct_rows")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("restated")).cast("bigint").alias("n_restated_keys"),
        F.count_if(F.coalesce(F.col("changed"), F.lit(False))).cast("bigint").alias("n_changed_keys"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_keys",
        F.coalesce("n_exact_repeats", F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        "n_restated_keys", "n_changed_keys",
    )
