"""Rankings and top-k lists of the dashboard.  Every ordering ends in a key, so ties are stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelstat.operators.measures import MIN_SUPPORT, well_supported_movies
from reelstat.operators.ordering import top_k, with_global_position


def top_movies(movies: DataFrame, k: int = 10, min_ratings: int = MIN_SUPPORT,
               min_votes: int = MIN_SUPPORT) -> DataFrame:
    """The k best-rated well-supported movies."""
    order = [F.col("movielens_average_rating").desc(), F.col("movie_id").asc()]
    ranked = top_k(well_supported_movies(movies, min_ratings, min_votes), order, k)
    return ranked.select(F.col("position").cast("int"), "movie_id", "title", "release_year",
                         "movielens_rating_count", "movielens_average_rating", "imdb_vote_count",
                         "imdb_average_rating")


def latest_years(release_years: DataFrame, k: int = 10) -> DataFrame:
    """The k newest release years."""
    return release_years.orderBy(F.col("release_year").desc()).limit(k)


def busiest_genre_years(genres: DataFrame, k: int = 10) -> DataFrame:
    """The k genre-years with the most ratings."""
    order = [F.col("rating_count").desc(), F.col("genre").asc(), F.col("release_year").asc_nulls_last()]
    ranked = top_k(genres, order, k)
    return ranked.select(F.col("position").cast("int"), "genre", "release_year", "rating_count",
                         "movielens_average_rating")


def top_grossing(box_office: DataFrame, k: int = 10) -> DataFrame:
    """Rows ranked k or better on each page."""
    return box_office.where(F.col("rank") <= k)


def recent_award_films(film_years: DataFrame, k: int = 20) -> DataFrame:
    """The k most recent matched film-years, most wins first within a year."""
    order = [F.col("ceremony_year").desc(), F.col("win_count").desc(), F.col("film_title").asc()]
    ranked = top_k(film_years.where(F.col("movie_id").isNotNull()), order, k)
    return ranked.select(F.col("position").cast("int"), "ceremony_year", "film_title", "nomination_count",
                         "win_count", "movie_id", "movielens_rating_count", "movielens_average_rating")


def most_awarded(film_years: DataFrame) -> DataFrame:
    """Every film-year ranked by wins (then year, then title), positioned without a single-task window."""
    order = [F.col("win_count").desc(), F.col("ceremony_year").asc(), F.col("film_title").asc()]
    ranked = with_global_position(film_years, order)
    return ranked.select(F.col("position").cast("long"), "ceremony_year", "film_title", "win_count",
                         "nomination_count", "movie_id", "imdb_average_rating")


def top_countries(countries: DataFrame, n: int = 15) -> DataFrame:
    """Countries with the most distinct movies; all countries tied at the boundary are kept.

    The per-country table is small (one row per country), so the rank
    window over it is cheap.
    """
    per_country = countries.groupBy("country").agg(F.count_distinct("movie_id").alias("movie_count"))
    ranked = per_country.withColumn("country_rank", F.rank().over(Window.orderBy(F.col("movie_count").desc())))
    return ranked.where(F.col("country_rank") <= n).select(
        "country", "movie_count", F.col("country_rank").cast("int"))


def keep_top_groups(df: DataFrame, key: str, measure, n: int) -> DataFrame:
    """Rows whose ``key`` has fewer than ``n`` keys with a larger ``measure``, so all keys tied at the edge stay.

    ``measure`` is an aggregate Column.  NULL keys form one group, and a NULL
    measure is smaller than any other.  The ``n``-th largest measure comes from
    a top-n of each partition, and the rows are kept with a semi-join.
    """
    per_key = df.groupBy(F.col(key).alias("_key")).agg(measure.alias("_m"))
    largest = per_key.orderBy(F.desc_nulls_last("_m")).limit(n)
    # With fewer than n measures there is no edge, and everything stays.
    edge = largest.agg(F.when(F.count("_m") == n, F.min("_m"))).scalar()
    top = per_key.where(F.coalesce(F.col("_m") >= edge, edge.isNull()))
    return df.join(top, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
