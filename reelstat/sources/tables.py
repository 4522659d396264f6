"""Parquet inputs: the raw catalog tables and the landed snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs as their jobs receive them, one Parquet dataset each.
RAW_TABLES = (
    "film_ratings", "film_titles", "film_links", "title_basics", "title_scores",
    "gross_pages", "lookup_responses", "award_files", "archive_files",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet scan of one table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazy handles on the raw tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("film_ratings")

    @property
    def titles(self) -> DataFrame:
        return self.table("film_titles")

    @property
    def links(self) -> DataFrame:
        return self.table("film_links")

    @property
    def basics(self) -> DataFrame:
        return self.table("title_basics")

    @property
    def scores(self) -> DataFrame:
        return self.table("title_scores")

    @property
    def gross_pages(self) -> DataFrame:
        return self.table("gross_pages")

    @property
    def lookup_responses(self) -> DataFrame:
        return self.table("lookup_responses")

    @property
    def award_files(self) -> DataFrame:
        return self.table("award_files")

    @property
    def archive_files(self) -> DataFrame:
        return self.table("archive_files")
