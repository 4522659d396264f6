"""How movies are received over time, and how much of it comes from one-off raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def reception_by_year(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean of each movie in each rating year, and both over all years up to it.

    The fact is reduced to one row per movie and year first, so the running
    totals order a few dozen rows per movie, however often it was rated.
    """
    yearly = fact.groupBy("movie_id", "rating_year").agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("total"))
    so_far = Window.partitionBy("movie_id").orderBy("rating_year").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("rating_count").over(so_far)
    return yearly.join(movies, "movie_id").select(
        "movie_id", "rating_year", "title", "rating_count", (F.col("total") / F.col("rating_count")).alias("mean_rating"),
        running.alias("running_count"), (F.sum("total").over(so_far) / running).alias("running_mean"))


def one_off_effect(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rated movie's ratings and mean, with and without users who rated no other movie.

    A user whose smallest and largest movie id are equal rated one movie only,
    so that user's count and sum belong to it.  The fact is therefore summed
    up once by user and once by movie, and never joined with itself.
    """
    users = fact.groupBy("user_id").agg(
        F.min("movie_id").alias("movie_id"), F.max("movie_id").alias("last"), F.count("*").alias("n"), F.sum("rating").alias("total"))
    single = users.where("movie_id = last").groupBy("movie_id").agg(
        F.sum("n").alias("one_off_count"), F.sum("total").alias("one_off_total"))
    whole = fact.groupBy("movie_id").agg(F.count("*").alias("rating_count"), F.sum("rating").alias("total"))
    count = F.coalesce("one_off_count", F.lit(0))
    others = F.col("rating_count") - count
    return whole.join(movies, "movie_id").join(single, "movie_id", "left").select(
        "movie_id", "title", "rating_count", count.alias("one_off_count"),
        (F.col("total") / F.col("rating_count")).alias("mean_rating"),
        F.when(others > 0, (F.col("total") - F.coalesce("one_off_total", F.lit(0.0))) / others).alias("mean_without_one_off"))
