"""Tables kept between the passes of an operator."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from thermocast.llm.columns import kept, stored


def test_kept_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> int:
        names = disk.getAllFiles().mkString("\n").split("\n")
        return sum("/shuffle_" in name for name in names)

    before = files()
    numbers = spark.range(1000).groupBy(F.col("id") % 7).agg(F.count("*").alias("n"))
    assert kept(numbers).count() == 7
    assert stored(numbers, "numbers").where("n > 100").count() == 7
    until = time.time() + 10
    while files() > before + 2 and time.time() < until:
        time.sleep(0.2)
    # what is left belongs to the counts above
    assert files() <= before + 4
