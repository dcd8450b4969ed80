"""CSV sources and sinks: raw feeds, the station key and the prepared files.

All readers declare their schema and read fields by position, never by
inference. Malformed input fails the job: ``mode=FAILFAST`` rejects a
field that does not parse as its type, and ``columnPruning=false`` makes
the parser see every field of every line, so a line with too many or too
few fields is rejected even when the caller only needs some columns.
Empty fields read as null; required columns are then checked for null.

The prepared files are headerless integer CSVs in fixed column orders:

* prepared sales: ``store_nbr, yy, month, day, item_nbr, units``
* prepared weather layouts: ``W5`` = ``station_nbr, yy, month, day, tavg``,
  ``W6`` adds ``week`` before ``tavg``, ``W7`` adds ``week, weekend``.

``yy`` is the year minus 2000. A reader must be told the layout; text in
another layout fails on its field count instead of being reinterpreted.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.calendar import date_parts
from thermocast.sources.tables import WEATHER_MEASUREMENTS

RAW_SALES_CSV_SCHEMA = "date DATE, store_nbr BIGINT, item_nbr INT, units INT"
RAW_WEATHER_CSV_SCHEMA = (
    "station_nbr INT, date DATE, " + ", ".join(f"{c} STRING" for c in WEATHER_MEASUREMENTS)
)
STORE_STATION_CSV_SCHEMA = "store_nbr BIGINT, station_nbr INT"
PREPARED_SALES_SCHEMA = (
    "store_nbr BIGINT, yy INT, month INT, day INT, item_nbr INT, units INT"
)
PREPARED_SALES_COLUMNS = ("store_nbr", "yy", "month", "day", "item_nbr", "units")

# Prepared weather layouts: name -> columns in file order.
WEATHER_LAYOUTS = {
    "W5": ("station_nbr", "yy", "month", "day", "tavg"),
    "W6": ("station_nbr", "yy", "month", "day", "week", "tavg"),
    "W7": ("station_nbr", "yy", "month", "day", "week", "weekend", "tavg"),
}


def _strict_csv(spark: SparkSession, schema: str, header: bool):
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _all_fields_checked(df: DataFrame, required: list[str]) -> DataFrame:
    """Keep every field in the parser's required schema, whatever the caller selects.

    The filter fails the job on an empty required field and is otherwise
    true for every row; it refers to every column with a comparison the
    optimizer cannot fold away, so even ``count()`` parses each field.
    """
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t in ("int", "bigint"):
            lowest = -(2 ** 31) if t == "int" else -(2 ** 63)
            checks.append(c.isNull() | (c >= F.lit(lowest).cast(t)))
        elif t == "date":
            checks.append(c.isNull() | (c >= F.lit("0001-01-01").cast("date")))
        else:
            checks.append(c.isNull() | (F.length(c) >= F.lit(0)))
    ok = checks[0]
    for chk in checks[1:]:
        ok = ok & chk
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    return df.where(F.when(missing, F.raise_error(F.lit("a required field is empty"))).otherwise(ok))


def _required(c: str) -> Column:
    col = F.col(c)
    return F.when(col.isNotNull(), col).otherwise(
        F.raise_error(F.lit(f"required field {c} is empty"))
    ).alias(c)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales CSV (header line, then ``date,store_nbr,item_nbr,units``).

    The first line of each file is skipped whatever it holds. Empty units
    read as null; an empty date, store or item fails the job.
    """
    df = _strict_csv(spark, RAW_SALES_CSV_SCHEMA, header=True).csv(path)
    df = _all_fields_checked(df, ["date", "store_nbr", "item_nbr"])
    return df.select(_required("date"), _required("store_nbr"), _required("item_nbr"),
                     F.col("units"))


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw weather CSV (header line, 20 fields), measurements kept as exact text.

    Leading and trailing blanks stay, ``M`` and ``-`` stay text, empty
    fields become null. A bad station number or date fails the job.
    """
    df = _strict_csv(spark, RAW_WEATHER_CSV_SCHEMA, header=True).csv(path)
    df = _all_fields_checked(df, ["station_nbr", "date"])
    return df.select(_required("station_nbr"), _required("date"), *WEATHER_MEASUREMENTS)


def read_store_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``store_nbr,station_nbr`` lines; one station per store.

    Fails on a line without exactly two integer fields, an empty field, or a
    store listed twice. The uniqueness check partitions by store only, so it
    costs one shuffle of the (small) key table.
    """
    from pyspark.sql import Window

    df = _strict_csv(spark, STORE_STATION_CSV_SCHEMA, header=False).csv(newest_version(spark, path))
    df = _all_fields_checked(df, ["store_nbr", "station_nbr"])
    df = df.select(_required("store_nbr"), _required("station_nbr"))
    n_lines = F.count(F.lit(1)).over(Window.partitionBy("store_nbr"))
    return df.select(
        F.when(n_lines == F.lit(1), F.col("store_nbr"))
        .otherwise(F.raise_error(F.concat(F.lit("store listed twice in the station key: "),
                                          F.col("store_nbr").cast("string"))))
        .alias("store_nbr"),
        "station_nbr",
    )


def _rebuilt_date() -> Column:
    d = F.make_date(F.col("yy") + F.lit(2000), F.col("month"), F.col("day"))
    return F.when(d.isNotNull(), d).otherwise(
        F.raise_error(F.concat_ws("-", F.lit("not a calendar day: yy"), F.col("yy").cast("string"),
                                  F.col("month").cast("string"), F.col("day").cast("string")))
    )


def prepared_sales(sales: DataFrame) -> DataFrame:
    """Sales as prepared-file rows: date split into parts, columns reordered.

    Every row is kept as it is: zero units, null units and repeats.
    """
    yy, month, day = date_parts("date")
    return sales.select(
        F.col("store_nbr").cast("bigint").alias("store_nbr"), yy, month, day,
        F.col("item_nbr").cast("int").alias("item_nbr"),
        F.col("units").cast("int").alias("units"),
    )


def write_version(df: DataFrame, path: str) -> None:
    """Write headerless CSV lines as the newest version of the output at ``path``.

    Readers take the newest version only, so it replaces what was written
    before. Older versions stay on disk until their owner removes them.
    """
    df.write.option("header", False).csv(f"{path.rstrip('/')}/version={time.time_ns()}")


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest version at ``path``, or ``path`` itself if it holds plain files."""
    names = spark.read.format("binaryFile").load(path).inputFiles()  # no file is opened
    versions = [int(v) for name in names for v in re.findall(r"/version=(\d+)/[^/]*$", name)]
    return f"{path.rstrip('/')}/version={max(versions)}" if versions else path


def write_prepared_sales(prepared: DataFrame, path: str) -> None:
    """Write prepared sales as headerless six-integer CSV lines, replacing earlier output."""
    write_version(prepared.select(*PREPARED_SALES_COLUMNS), path)


def read_prepared_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless six-integer prepared sales back into dated sales rows.

    A line with other than six fields, or parts that are not a calendar day,
    fail the job. Empty units read back as null.
    """
    df = _strict_csv(spark, PREPARED_SALES_SCHEMA, header=False).csv(newest_version(spark, path))
    df = _all_fields_checked(df, ["store_nbr", "yy", "month", "day", "item_nbr"])
    return df.select(
        _rebuilt_date().alias("date"),
        _required("store_nbr"),
        _required("item_nbr"),
        F.col("units"),
    )


def write_prepared_weather(prepared: DataFrame, path: str, layout: str = "W7") -> None:
    """Write prepared weather as headerless integer CSV lines in ``layout``, replacing earlier output."""
    write_version(prepared.select(*WEATHER_LAYOUTS[layout]), path)


def read_prepared_weather(spark: SparkSession, path: str, layout: str = "W7") -> DataFrame:
    """Read prepared weather declared as ``layout`` (W5, W6 or W7).

    Returns ``station_nbr, date`` and the layout's other columns
    (``week``, ``weekend``, ``tavg`` as present). Text written in another
    layout has another field count and fails the job.
    """
    try:
        cols = WEATHER_LAYOUTS[layout]
    except KeyError as exc:
        raise ValueError(f"unknown prepared weather layout {layout!r}") from exc
    schema = ", ".join(f"{c} {'BIGINT' if c == 'store_nbr' else 'INT'}" for c in cols)
    df = _strict_csv(spark, schema, header=False).csv(newest_version(spark, path))
    df = _all_fields_checked(df, list(cols))
    rest = [_required(c) for c in cols if c not in ("station_nbr", "yy", "month", "day")]
    return df.select(_required("station_nbr"), _rebuilt_date().alias("date"), *rest)
