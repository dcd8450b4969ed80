"""Session settings and the shared working folder.

Jobs that write files (prepared files, quarantines, samples, streaming
targets and checkpoints) write under the cluster's shared folder, which
the cluster names in ``spark.checkpoint.dir``. The folder is read from the
session; only a local session with no such setting gets a fresh temporary
folder of its own, which is then recorded in the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings a session for these jobs should carry. Adaptive execution
# re-plans joins from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "thermocast", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, since a machine-local folder
    is not visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            # named in the session only: register it so checkpoints land there
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="thermocast-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/thermocast/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """``name`` is set to ``value`` within this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """DataFrames made and computed within this block give up their shuffle files when they are complete.

    Otherwise these stay on disk until the garbage collector finds them unused, so
    a job of many steps would hold the shuffles of all its steps at once.
    """
    return _setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the shared folder, for several later steps to read.

    Executors keep their memory for those steps, whatever the number of rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def small_batches(spark: SparkSession, size: str = "4m") -> AbstractContextManager[None]:
    """DataFrames computed within this block hand rows to Python in batches of about ``size``.

    A batch is held by the executor and by its Python process at the same time, so
    long texts and lists would otherwise take several times their size in memory.
    """
    return _setting(spark, BATCH_BYTES_CONF, size)
