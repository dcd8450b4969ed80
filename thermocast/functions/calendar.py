"""Calendar position of a day, as the demand models use it.

The week is not the ISO week: it is the 1-based day of the year
floor-divided by 7, so January 1-6 are week 0 and days 364-366 week 52.
The weekend flag is 1 on Saturday and Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_index(date: Column | str) -> Column:
    """Day of year (from 1) floor-divided by 7: 0..52."""
    return F.floor(F.dayofyear(_col(date)) / F.lit(7)).cast("int")


def weekend_flag(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (Spark's weekday is 0 on Monday)."""
    return (F.weekday(_col(date)) >= F.lit(5)).cast("int")


def date_parts(date: Column | str) -> list[Column]:
    """Year minus 2000 (negative before 2000), month and day of month."""
    d = _col(date)
    return [
        (F.year(d) - F.lit(2000)).cast("int").alias("yy"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]
