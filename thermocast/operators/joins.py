"""Join helpers that keep broadcasts behind a size check.

A broadcast copies a table to every executor, so it is only safe for a
table whose size is known to be small. ``broadcast_if_small`` counts the
rows first (one cheap job over a small dimension table) and hints a
broadcast only under the bound; above it the plain join is left to
adaptive query execution, which picks a sort-merge join and splits skewed
partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a side is broadcast. A store-to-station key row
# is 12 bytes and a station-day row about 30, so both stay in the tens of MB.
KEY_TABLE_MAX_ROWS = 2_000_000
STATION_DAYS_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.count() <= max_rows else df
