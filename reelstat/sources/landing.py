"""Landed files: keep raw bytes as files of a folder, and read such a folder back.

A file lies at ``<folder>/fetched_at=<microseconds since 1970>/<name>``, so the
folder alone tells what was fetched and when.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.sources.executors import ship_package


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def land_files(files: DataFrame, folder: str) -> int:
    """Write each row of ``file_name, fetched_at, content`` as a file below ``folder``; returns their number.

    Tasks write under a hidden name and rename the whole file, so a repeated
    task or a second landing of the same files leaves the folder as it was.
    """
    ship_package()
    context = files.sparkSession.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(place)

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open_folder(folder)
        for batch in batches:
            for name, fetched, content in zip(batch["file_name"], batch["fetched"], batch["content"]):
                place = posixpath.join(base, f"fetched_at={fetched}")
                store.create_dir(place, recursive=True)
                draft = posixpath.join(place, f"_{name}.{id(batch)}")
                with store.open_output_stream(draft, compression=None) as out:
                    out.write(content)
                store.move(draft, posixpath.join(place, name))
            yield pd.DataFrame({"landed": [len(batch)]})

    rows = files.select("file_name", F.unix_micros("fetched_at").alias("fetched"), "content")
    return rows.mapInPandas(land, "landed long").agg(F.sum("landed")).first()[0] or 0


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as ``file_name, fetched_at, content``; bytes are read only where they are used."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    place = F.regexp_extract("path", r"/fetched_at=(-?\d+)/[^/]+\z", 1)
    return found.select(F.substring_index("path", "/", -1).alias("file_name"),
                        F.timestamp_micros(place.try_cast("long")).alias("fetched_at"), "content")
