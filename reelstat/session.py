"""Session helpers: UTC sessions and the shared folder for written tables."""

from __future__ import annotations

import gc
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The fact table is written partitioned by rating year (about 30 values):
    # one open writer per year and task avoids sorting each task's rows by
    # year first; beyond 32 open files Spark falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def build_session(master: str | None = None, app_name: str = "reelstat",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so timestamps print and group in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only when neither is set, as in a local test session, a fresh
    folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="reelstat-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/reelstat/{name}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a job's tables or a stream's progress, the same on every run.

    ``spark.reelstat.output.dir`` sets the folder above it; without that
    setting it lies below the shared folder.
    """
    base = spark.conf.get("spark.reelstat.output.dir", None) or f"{shared_dir(spark)}/reelstat/tables"
    return f"{base.rstrip('/')}/{name}"


_recorded: list[list] = []


@contextmanager
def recording(made: list):
    """Inside the block, every table that ``materialize`` writes is also noted in ``made``, for ``remove_made``."""
    _recorded.append(made)
    try:
        yield made
    finally:
        _recorded.pop()


def materialize(df, name: str = "materialized", made: list | None = None):
    """Write ``df`` as a Parquet table below the shared folder and return a frame reading it.

    Used where one expensive input (a full aggregation of the ratings, or
    Python parsing of landed files) feeds several branches of a plan: the
    work runs once, and the lineage is cut at a copy that survives the loss
    of any executor.  (``Dataset.checkpoint`` would compute the plan twice
    unless it were also cached.)
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    for notes in (*_recorded, *([] if made is None else [made])):
        notes.append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Inside the block, a query's shuffle files are removed as soon as the query ends.

    Spark keeps them by default until the driver forgets the query, which in a
    job of many steps can take as long as the job.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark remove shuffle files and cached rows that no object refers to any more, such as those of a fitted model.

    It finds them when the driver collects garbage, which a driver with free memory puts off.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_made(spark: SparkSession, paths: list) -> None:
    """Delete folders that this process wrote itself (as recorded by ``materialize``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while paths:
        p = jvm.org.apache.hadoop.fs.Path(paths.pop())
        p.getFileSystem(conf).delete(p, True)
