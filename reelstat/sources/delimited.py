"""Delimited text files with fixed schemas: quoted CSV and quote-free TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

NULL_TEXT = "\\N"  # the text that stands for NULL in the catalog files

# Schemas of the raw catalog files, as they are published.
RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("timestamp", T.LongType()),
])
MOVIES_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
LINKS_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()), T.StructField("imdbId", T.StringType()),
    T.StructField("tmdbId", T.StringType()),
])
TITLE_SCORES_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DoubleType()),
    T.StructField("numVotes", T.LongType()),
])
TITLE_BASICS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in (
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
    "runtimeMinutes", "genres")])


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, quotes doubled inside quoted fields and '\\N' as NULL.

    A field that does not parse as its type becomes NULL while the rest of
    the record is kept; a short record gets NULL for its missing fields.
    """
    return (spark.read.schema(schema).option("header", "true").option("sep", ",").option("quote", '"')
            .option("escape", '"').option("nullValue", NULL_TEXT).option("mode", "PERMISSIVE").csv(path))


def read_raw_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated text (gzip is read transparently) with quoting switched off.

    A title that starts with a double quote must not swallow later columns,
    so the quote character is set to NUL, which the files never contain.
    Gzip files cannot be split; convert them to Parquet once and read that.
    """
    return (spark.read.schema(schema).option("header", "true").option("sep", "\t").option("quote", "\u0000")
            .option("nullValue", NULL_TEXT).option("mode", "PERMISSIVE").csv(path))
