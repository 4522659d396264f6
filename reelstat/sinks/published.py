"""Publishing a set of Parquet tables so that readers switch to all of them at once.

Each publish writes every table into a new version folder.  Only after all
writes succeeded is the one-line ``_CURRENT`` file replaced by a rename,
which names the new version; readers resolve table paths through it.  A
failed publish leaves ``_CURRENT`` and the tables it names untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.sinks.files import _hadoop, _replace, write_table

POINTER = "_CURRENT"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def current_version(spark: SparkSession, target: str) -> str | None:
    return read_text(spark, f"{target.rstrip('/')}/{POINTER}")


def version_path(target: str, version: str) -> str:
    return f"{target.rstrip('/')}/v={version}"


def switch_to(spark: SparkSession, target: str, version: str) -> None:
    """Make a version whose tables are all written the current one."""
    staged_pointer = f"{target.rstrip('/')}/_pointer-{version}"
    write_text(spark, staged_pointer, version)
    _replace(spark, staged_pointer, f"{target.rstrip('/')}/{POINTER}")


def publish(frames: dict[str, DataFrame], target: str, partition_by: dict[str, list[str]] | None = None) -> str:
    """Write all frames into a new version folder, then switch ``_CURRENT`` to it."""
    if not frames:
        raise ValueError("nothing to publish")
    spark = next(iter(frames.values())).sparkSession
    version = uuid.uuid4().hex
    for name, df in frames.items():
        write_table(df, f"{version_path(target, version)}/{name}", (partition_by or {}).get(name))
    switch_to(spark, target, version)
    return version


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read table ``name`` of the currently published version."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/v={version}/{name}")
