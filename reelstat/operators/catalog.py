"""Movie catalog: de-duplication, external ids, the dimension and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import imdb_key, null_safe_key, resolve_year, split_list, whole_int
from reelstat.operators.ratings import movie_partials, rating_stats_from_partials

NO_GENRES = "(no genres listed)"


def dedupe_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the survivor has the smallest ``order`` tuple.

    Strings compare by code point and NULL sorts before any value, so the
    survivor does not depend on file order.  ``min(struct)`` runs as a
    partial aggregation, which keeps a heavily repeated key cheap.
    """
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order])


def dedupe_movies(titles: DataFrame) -> DataFrame:
    """One catalog row per movie id (smallest title, then genres, survives)."""
    return dedupe_by_key(titles, "movieId", ["title", "genres"]).select(
        F.col("movieId").alias("movie_id"), "title", "genres")


def dedupe_links(links: DataFrame) -> DataFrame:
    """One external-id row per movie id (smallest imdbId, then tmdbId, survives)."""
    return dedupe_by_key(links, "movieId", ["imdbId", "tmdbId"]).select(
        F.col("movieId").alias("movie_id"), F.col("imdbId").alias("imdb_id"), F.col("tmdbId").alias("tmdb_id"))


def title_basics_typed(basics: DataFrame) -> DataFrame:
    """Title catalog reduced to id, start year and runtime as integers; all title types kept."""
    return basics.select(
        "tconst",
        whole_int("startYear").alias("imdb_release_year"),
        whole_int("runtimeMinutes").alias("runtime_minutes"),
    )


def linked_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Each catalog movie with its external ids and derived title-catalog key."""
    return (
        movies.join(links, "movie_id", "left")
        .select("movie_id", "title", "genres", "imdb_id", "tmdb_id", imdb_key("imdb_id").alias("tconst"))
    )


def dim_movies(linked: DataFrame, basics_typed: DataFrame, scores: DataFrame) -> DataFrame:
    """Movie dimension: two left joins on the title-catalog key.

    Movies without a key are kept.  Their NULL key is replaced by a salted
    placeholder for the joins so that they spread over all shuffle
    partitions instead of landing in one task; the placeholder never matches.
    """
    left = linked.withColumn("_k", null_safe_key("tconst", "movie_id"))
    b = basics_typed.select(F.col("tconst").alias("_k"), "imdb_release_year", "runtime_minutes")
    s = scores.select(F.col("tconst").alias("_k"), F.col("averageRating").alias("imdb_average_rating"),
                      F.col("numVotes").alias("imdb_vote_count"))
    joined = left.join(b, "_k", "left").join(s, "_k", "left")
    return joined.select(
        "movie_id", "title", "genres", "imdb_id", "tmdb_id", "tconst",
        resolve_year("imdb_release_year", "title").alias("release_year"),
        "runtime_minutes", "imdb_average_rating", "imdb_vote_count",
    )


def movie_metrics(dim: DataFrame, stats: DataFrame) -> DataFrame:
    """Every dimension movie with its rating statistics (NULL when unrated)."""
    return dim.join(stats, "movie_id", "left").select(
        "movie_id", "title", "genres", "imdb_id", "tmdb_id", "tconst", "release_year",
        "runtime_minutes", "imdb_average_rating", "imdb_vote_count",
        "movielens_rating_count", "movielens_average_rating", "movielens_rating_stddev",
    )


def movie_genres(dim: DataFrame) -> DataFrame:
    """One row per movie and listed genre; the no-genre marker and NULL lists give none."""
    return (
        dim.select("movie_id", F.explode(split_list("genres", "|")).alias("genre"), "release_year")
        .where(F.col("genre") != NO_GENRES)
        .select("movie_id", "genre", "release_year")
    )


def genre_metrics_from_partials(partials: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre-by-year counts and means from per-movie (count, sum) partials.

    Joining the fact to the dimension and exploding genres would copy every
    rating once per genre.  Aggregating per movie first shrinks the fact to
    one row per movie before the join; the counts and sums recombine exactly.
    """
    return (
        partials.select("movie_id", "rating_count", "rating_sum")
        .join(genres, "movie_id", "inner")
        .groupBy("genre", "release_year")
        .agg(F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("_sum"))
        .select("genre", "release_year", "rating_count",
                (F.col("_sum") / F.col("rating_count")).alias("average_rating"))
    )


def genre_metrics(fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Number and mean of ratings per genre and release year (NULL year is a group)."""
    return genre_metrics_from_partials(movie_partials(fact), genres)
