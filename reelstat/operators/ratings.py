"""Rating events: validation, quarantine, the fact table and per-movie statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelstat.functions import epoch_to_timestamp, utc_year

RATING_MIN = 0.5
RATING_MAX = 5.0


def _renamed(raw: DataFrame) -> list[Column]:
    return [
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating"),
        F.col("timestamp").alias("rating_timestamp"),
    ]


def rating_rule(user: Column, movie: Column, rating: Column, ts: Column) -> Column:
    """Both ids present, rating in [0.5, 5.0] and a positive timestamp (NULL when a value is NULL)."""
    return user.isNotNull() & movie.isNotNull() & rating.between(RATING_MIN, RATING_MAX) & (ts > 0)


def rating_is_valid(user: Column, movie: Column, rating: Column, ts: Column) -> Column:
    """The rating rule with NULL read as a failure, for counting and negation."""
    return F.coalesce(rating_rule(user, movie, rating, ts), F.lit(False))


def _raw_rule(raw: DataFrame) -> Column:
    return rating_rule(F.col("userId"), F.col("movieId"), F.col("rating"), F.col("timestamp"))


def _raw_valid(raw: DataFrame) -> Column:
    return rating_is_valid(F.col("userId"), F.col("movieId"), F.col("rating"), F.col("timestamp"))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows passing the validity rule, renamed; repeats and unknown movies stay.

    The filter runs directly on the scan, so Parquet receives the NOT NULL and
    range predicates as pushed filters.
    """
    return raw.where(_raw_rule(raw)).select(*_renamed(raw))


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Rows that fail the validity rule, each with the first rule it breaks."""
    rating = F.col("rating")
    reason = (
        F.when(F.col("userId").isNull(), "missing_user")
        .when(F.col("movieId").isNull(), "missing_movie")
        .when(rating.isNull() | (rating < RATING_MIN) | (rating > RATING_MAX) | F.isnan(rating), "bad_rating")
        .otherwise("bad_timestamp")
    )
    return raw.where(~_raw_valid(raw)).select(*_renamed(raw), reason.alias("reason"))


def fact_ratings(valid: DataFrame) -> DataFrame:
    """Valid ratings with a UTC rating time and rating year (the fact table)."""
    return valid.select(
        "user_id", "movie_id", "rating", "rating_timestamp",
        epoch_to_timestamp("rating_timestamp").alias("rated_at"),
        utc_year("rating_timestamp").alias("rating_year"),
    )


def movie_partials(fact: DataFrame) -> DataFrame:
    """Per movie: count, sum and sample standard deviation of ratings.

    One aggregation serves both the per-movie statistics and the genre
    summary.  Spark runs it as a partial (map-side) aggregation followed by a
    final one, so a movie holding a large share of all ratings costs one
    partial row per input partition, not a hot task.
    """
    return fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.stddev_samp("rating").alias("rating_stddev"),
    )


def rating_stats_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "movie_id",
        F.col("rating_count").alias("movielens_rating_count"),
        (F.col("rating_sum") / F.col("rating_count")).alias("movielens_average_rating"),
        F.col("rating_stddev").alias("movielens_rating_stddev"),
    )


def movie_rating_stats(fact: DataFrame) -> DataFrame:
    """Per movie id in the fact: rating count, mean and sample standard deviation."""
    return fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("movielens_rating_count"),
        F.avg("rating").alias("movielens_average_rating"),
        F.stddev_samp("rating").alias("movielens_rating_stddev"),
    )
