"""Repeatable train/test assignment by a seeded hash of the row key.

``randomSplit`` depends on partitioning and so changes between clusters;
a hash of (seed, store, item, day) does not. The bucket is the first 8 hex
digits of ``md5('<seed>|<store>|<item>|<yyyy-MM-dd>')`` read as a base-16
number, mod 10. With the default weights buckets 0-7 train and 8-9 test.
All repeats of a key land in the same bucket.

A random holdout like this measures how well the model interpolates between
known days; it is not a forecast of future dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BUCKETS = 10
TEST_BUCKETS = (8, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holdout_bucket(store: Column | str = "store_nbr", item: Column | str = "item_nbr",
                   date: Column | str = "date", seed: int = 0) -> Column:
    """Bucket 0..9 of a (store, item, day) key."""
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        _col(store).cast("string"),
        _col(item).cast("string"),
        _col(date).cast("date").cast("string"),
    )
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(N_BUCKETS)).cast("int")


def is_test_bucket(bucket: Column | str = "bucket") -> Column:
    """True for the test buckets (8 and 9)."""
    return _col(bucket).isin(*TEST_BUCKETS)
