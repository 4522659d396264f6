"""Listing of landed snapshot files with size and SHA-256, and reading landed folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.functions import checksum


def read_snapshots(spark: SparkSession, glob: str) -> DataFrame:
    """Landed raw files as rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").load(glob)


def landed_snapshot_index(gross_pages: DataFrame, lookup_responses: DataFrame, award_files: DataFrame,
                          archive_files: DataFrame) -> DataFrame:
    """One row per landed file: source table, file name, fetch time, byte length and SHA-256.

    Digests run on the JVM over each row's bytes; the union needs no shuffle.
    """
    parts = [
        gross_pages.select(F.lit("gross_pages").alias("source"), F.col("page_id").cast("string").alias("file_name"),
                           "fetched_at", F.encode("html", "UTF-8").alias("_bytes")),
        lookup_responses.select(F.lit("lookup_responses").alias("source"), "file_name", "fetched_at",
                                F.encode("body", "UTF-8").alias("_bytes")),
        award_files.select(F.lit("award_files").alias("source"), "file_name", "fetched_at",
                           F.col("content").alias("_bytes")),
        archive_files.select(F.lit("archive_files").alias("source"), "file_name", "fetched_at",
                             F.col("content").alias("_bytes")),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.select("source", "file_name", "fetched_at",
                          F.octet_length("_bytes").cast("long").alias("length"),
                          checksum("_bytes", "sha256").alias("sha256"))


def latest_snapshot(snapshots: DataFrame, time_column: str = "modificationTime"):
    """The newest modification time of a set of landed files, as a scalar subquery column."""
    return snapshots.select(F.max(time_column)).scalar()
