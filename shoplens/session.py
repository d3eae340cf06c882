"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC for any text rendering of times,
# adaptive execution so joins against small aggregates become broadcasts at
# run time and skewed partitions are split, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# How much of a file or shuffle a task takes at most. Sorted rows take over ten times
# their compressed size, and with Spark's own sizes more memory than a task has.
SMALL_PARTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, jobs run and streams start with ``SMALL_PARTS``."""
    before = {key: spark.conf.get(key) for key in SMALL_PARTS}
    try:
        for key, value in SMALL_PARTS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many parts Spark shuffles. Named in a ``repartition``, the number stays:
    small parts aren't put together, and a task sorts no more than its share."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster a job that must cut lineage fails loudly when none is named,
    instead of falling back to a machine-local folder. A single-machine
    ``local`` session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """A new folder inside the shared checkpoint folder. The file system removes
    it when the application ends."""
    path = f"{checkpoint_dir(spark)}/shoplens-{uuid.uuid4()}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the files, also after an executor is lost, and read
    only the columns they need. The shuffle files behind it go once it is
    written, so that a job of many steps holds those of one step only."""
    return _written(df, shared_folder(df.sparkSession))


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """``stored`` for steps that nothing reads after the block, whose end removes the files."""
    spark = df.sparkSession
    made = shared_folder(spark)
    try:
        yield _written(df, made)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/table"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
