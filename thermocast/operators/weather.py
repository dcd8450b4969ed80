"""Cleaning of the raw weather feed.

The feed carries text exactly as stations sent it, corrections sent later
with a newer ``loaded_at``, exact repeats and late rows. Only the average
temperature is used by the demand models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.calendar import date_parts, week_index, weekend_flag
from thermocast.functions.temperature import (
    checked_integer_text,
    is_integer_text,
    is_missing_text,
    usable_temperature,
)
from thermocast.sources.tables import WEATHER_COLUMNS


def drop_missing_temperature(weather_raw: DataFrame) -> DataFrame:
    """Rows whose ``tavg`` is neither null nor exactly ``M``, all columns unchanged.

    Repeats are kept. A kept ``tavg`` that is not an integer literal fails the job.
    """
    cols = [c for c in weather_raw.columns]
    return weather_raw.where(~is_missing_text("tavg")).select(
        *[checked_integer_text("tavg").alias("tavg") if c == "tavg" else F.col(c) for c in cols]
    )


def usable_weather(weather_raw: DataFrame) -> DataFrame:
    """Station-days with a usable temperature and their calendar position.

    Returns ``station_nbr, date, tavg INT, week, weekend``. The calendar is
    computed once per station-day here rather than once per sale later.
    Repeated and corrected rows are all kept.
    """
    parsed = weather_raw.select(
        "station_nbr", "date", usable_temperature("tavg").alias("tavg")
    ).where(F.col("tavg").isNotNull())
    return parsed.select(
        "station_nbr", "date", "tavg",
        week_index("date").alias("week"),
        weekend_flag("date").alias("weekend"),
    )


def quarantine_weather(weather_raw: DataFrame) -> DataFrame:
    """Every weather row with a ``reason``: ``missing_tavg``, ``bad_tavg`` or null.

    Null-reason rows are usable; case and blanks are not forgiven, so
    ``' 51'`` and ``'m'`` are ``bad_tavg``.
    """
    reason = (
        F.when(is_missing_text("tavg"), F.lit("missing_tavg"))
        .when(~is_integer_text("tavg"), F.lit("bad_tavg"))
        .otherwise(F.lit(None).cast("string"))
    )
    return weather_raw.select(*weather_raw.columns, reason.alias("reason"))


def latest_weather(weather_raw: DataFrame) -> DataFrame:
    """One row per (station, day): the most recently loaded version.

    ``max_by`` over a struct of the row is a hash aggregate with a partial
    (map-side) step, so repeats of a busy key collapse before the shuffle.
    Rows equal in key and ``loaded_at`` are copies, so ties are harmless.
    """
    cols = [c for c in WEATHER_COLUMNS if c in weather_raw.columns]
    rest = [c for c in cols if c not in ("station_nbr", "date")]
    latest = weather_raw.groupBy("station_nbr", "date").agg(
        F.max_by(F.struct(*rest), F.col("loaded_at")).alias("_row")
    )
    return latest.select(*[
        F.col(c) if c in ("station_nbr", "date") else F.col(f"_row.{c}").alias(c)
        for c in cols
    ])


def fill_missing_temperature(weather_raw: DataFrame) -> DataFrame:
    """``station_nbr, date, tavg, source`` for every day between a station's first and last report.

    By the first rule that applies, ``tavg`` is the day's own (``reported``),
    the middle of its extremes (``extremes``), or lies on the straight line
    between the nearest days on both sides that one of these gave a value
    (``neighbours``); otherwise it is null (``none``). Days without a report are
    included. The latest version of each station-day counts.
    """
    own, high, low = (usable_temperature(c, c).cast("double") for c in ("tavg", "tmax", "tmin"))
    days = latest_weather(weather_raw).select(
        "station_nbr", "date", F.coalesce(own, (high + low) / 2).alias("known"), own.isNotNull().alias("reported"))
    span = days.groupBy("station_nbr").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = span.select("station_nbr", F.explode(F.sequence("first", "last")).alias("date"))
    days = calendar.join(days, ["station_nbr", "date"], "left")
    station = Window.partitionBy("station_nbr")
    point = F.when(F.col("known").isNotNull(), F.struct("date", "known"))
    # both look back, one over falling dates: looking ahead would read each station's days once for each day
    days = days.withColumn("before", F.last(point, ignorenulls=True).over(station.orderBy("date"))).withColumn(
        "after", F.last(point, ignorenulls=True).over(station.orderBy(F.desc("date"))))
    share = F.datediff("date", "before.date") / F.datediff("after.date", "before.date")
    line = F.col("before.known") + (F.col("after.known") - F.col("before.known")) * share
    between = F.col("before").isNotNull() & F.col("after").isNotNull()
    return days.select(
        "station_nbr", "date", F.when(F.col("known").isNotNull(), F.col("known")).when(between, line).alias("tavg"),
        F.when(F.col("reported"), "reported").when(F.col("known").isNotNull(), "extremes")
        .when(between, "neighbours").otherwise("none").alias("source"))


def prepared_weather(weather_raw: DataFrame) -> DataFrame:
    """Prepared weather rows in the seven-column layout (W7).

    ``station_nbr, yy, month, day, week, weekend, tavg`` for every row with
    a usable temperature, repeats included.
    """
    w = usable_weather(weather_raw)
    yy, month, day = date_parts("date")
    return w.select("station_nbr", yy, month, day, "week", "weekend", "tavg")


def temperature_range(weather_raw: DataFrame) -> DataFrame:
    """``min_tavg, max_tavg, n_usable`` over rows with a usable temperature."""
    w = weather_raw.select(usable_temperature("tavg").alias("tavg")).where(
        F.col("tavg").isNotNull()
    )
    return w.agg(
        F.min("tavg").cast("int").alias("min_tavg"),
        F.max("tavg").cast("int").alias("max_tavg"),
        F.count(F.lit(1)).cast("bigint").alias("n_usable"),
    )


def missing_temperature(weather_raw: DataFrame, cutoff: str = "2013-04-01") -> DataFrame:
    """Share of rows before ``cutoff`` (exclusive) whose ``tavg`` is null or ``M``."""
    w = weather_raw.where(F.col("date") < F.lit(cutoff).cast("date"))
    agg = w.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(is_missing_text("tavg")).cast("bigint").alias("n_missing"),
    )
    return agg.select(
        "n", "n_missing",
        F.when(F.col("n") > 0, F.col("n_missing") / F.col("n")).cast("double").alias("share"),
    )
