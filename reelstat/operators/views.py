"""Serving views over movie_metrics and genre_metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import weighted_mean

MOVIE_VIEW_COLUMNS = [
    "movie_id", "title", "genres", "release_year", "runtime_minutes", "tconst",
    "movielens_rating_count", "movielens_average_rating", "imdb_vote_count", "imdb_average_rating",
]


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def catalog_overview(metrics: DataFrame) -> DataFrame:
    """One row of catalog totals; sums over nothing are 0."""
    return metrics.agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count_if(F.col("movielens_rating_count") > 0).alias("rated_movie_count"),
        _sum0("movielens_rating_count").alias("movielens_rating_count"),
        F.count("imdb_average_rating").alias("imdb_movie_count"),
        _sum0("imdb_vote_count").alias("imdb_vote_count"),
    )


def movies_view(metrics: DataFrame) -> DataFrame:
    """The ten-column movie listing."""
    return metrics.select(*MOVIE_VIEW_COLUMNS)


def release_year_summary(metrics: DataFrame) -> DataFrame:
    """Per known release year: counts, count-weighted rating mean, vote-weighted score mean."""
    return metrics.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count_if(F.col("movielens_rating_count") > 0).alias("rated_movie_count"),
        _sum0("movielens_rating_count").alias("movielens_rating_count"),
        weighted_mean("movielens_average_rating", "movielens_rating_count").alias("movielens_average_rating"),
        F.count("imdb_average_rating").alias("imdb_movie_count"),
        _sum0("imdb_vote_count").alias("imdb_vote_count"),
        weighted_mean("imdb_average_rating", "imdb_vote_count").alias("imdb_weighted_average_rating"),
    )


def genres_view(genre_metrics: DataFrame) -> DataFrame:
    """The genre-by-year table with the serving column name for the mean."""
    return genre_metrics.select("genre", "release_year", "rating_count",
                                F.col("average_rating").alias("movielens_average_rating"))
