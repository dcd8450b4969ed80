"""Rating-matrix ids: store-item entities and weather/calendar contexts.

An entity packs a store and an item into one id, ``store * 1000 + item``;
the packing is only unambiguous for items 0..999, so other items fail the
job. A context is a temperature bin, a week, or a crossing of them. All
bins use floor division (``-1`` degree in 7-degree bins is bin ``-1``),
never truncation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTITY_RADIX = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_id(store: Column | str = "store_nbr", item: Column | str = "item_nbr",
              radix: int = ENTITY_RADIX) -> Column:
    """``store * radix + item`` as BIGINT; fails the job for items outside 0..radix-1."""
    s, i = _col(store), _col(item)
    return F.when(
        (i >= F.lit(0)) & (i < F.lit(radix)),
        s.cast("bigint") * F.lit(radix) + i.cast("bigint"),
    ).otherwise(
        F.raise_error(
            F.concat(F.lit(f"item_nbr outside 0..{radix - 1}: "), i.cast("string"))
        )
    )


def floor_bin(x: Column | str, width: int, offset: int = 0) -> Column:
    """``floor((x + offset) / width)`` as INT."""
    v = _col(x)
    if offset:
        v = v + F.lit(offset)
    return F.floor(v / F.lit(width)).cast("int")


# Context schemes: name -> function of (tavg, week, weekend) columns.
# temp7 = t/7; week = w; temp3_week = t/3 + 100w;
# temp4_week_weekend = t/4 + 1000w + 100e; shift5_0 = t/5;
# shift5_p3 = (t+3)/5; shift5_m3 = (t-3)/5 (all floored).
CONTEXT_SCHEMES: dict[str, Callable[[Column, Column, Column], Column]] = {
    "temp7": lambda t, w, e: floor_bin(t, 7),
    "week": lambda t, w, e: w.cast("int"),
    "temp3_week": lambda t, w, e: (floor_bin(t, 3) + F.lit(100) * w).cast("int"),
    "temp4_week_weekend": lambda t, w, e: (
        floor_bin(t, 4) + F.lit(1000) * w + F.lit(100) * e
    ).cast("int"),
    "shift5_0": lambda t, w, e: floor_bin(t, 5),
    "shift5_p3": lambda t, w, e: floor_bin(t, 5, 3),
    "shift5_m3": lambda t, w, e: floor_bin(t, 5, -3),
}

# The four single-context model schemes, in the order they are reported.
SINGLE_SCHEMES = ("temp7", "week", "temp3_week", "temp4_week_weekend")

# The shifted 5-degree ensemble members and their temperature offsets.
SHIFTED_MEMBERS = (("shift5_0", 0), ("shift5_p3", 3), ("shift5_m3", -3))


def context_id(scheme: str, tavg: Column | str = "tavg", week: Column | str = "week",
               weekend: Column | str = "weekend") -> Column:
    """Context id of a rating under a named scheme."""
    try:
        fn = CONTEXT_SCHEMES[scheme]
    except KeyError as exc:
        raise ValueError(f"unknown context scheme {scheme!r}") from exc
    return fn(_col(tavg), _col(week), _col(weekend))
