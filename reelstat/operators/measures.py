"""Dashboard measures and the tables behind its charts.

Each measure is a named aggregate over a serving view.  Single-row results
that combine several views are built by stacking one-row aggregates and
folding them with ``max``: each row fills only its own columns, so the
fold needs no cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from reelstat.functions import safe_ratio, weighted_mean

MIN_SUPPORT = 1000  # ratings or votes a value needs before the dashboard shows it
COHORT_YEARS = (1979, 2023)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _year_filter(df: DataFrame, lo: int | None, hi: int | None, column: str = "release_year") -> DataFrame:
    if lo is None and hi is None:
        return df
    y = F.col(column)
    cond = y.isNotNull()
    if lo is not None:
        cond &= y >= F.lit(lo)
    if hi is not None:
        cond &= y <= F.lit(hi)
    return df.where(cond)


def one_row(*parts: DataFrame) -> DataFrame:
    """Fold one-row aggregates with disjoint columns into one row.

    Each input row fills only its own columns, so taking the first non-NULL
    value per column recombines them; the union has one row per part.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.coalesce(1).agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def well_supported_movies(movies: DataFrame, min_ratings: int = MIN_SUPPORT,
                          min_votes: int = MIN_SUPPORT) -> DataFrame:
    """Movies with at least ``min_ratings`` ratings and ``min_votes`` votes (NULL fails)."""
    return movies.where((F.col("movielens_rating_count") >= min_ratings) & (F.col("imdb_vote_count") >= min_votes))


def movies_in_year_range(movies: DataFrame, lo: int, hi: int) -> DataFrame:
    """Movies released in [lo, hi]; unknown years are left out."""
    return _year_filter(movies, lo, hi)


def movie_means(movies: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Movie count, rating and vote totals, and plain means of per-movie means."""
    return _year_filter(movies, lo, hi).agg(
        F.count(F.lit(1)).alias("movie_count"),
        _sum0("movielens_rating_count").alias("movie_ratings"),
        _sum0("imdb_vote_count").alias("movie_votes"),
        F.avg("movielens_average_rating").alias("mean_movielens_rating"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
    )


def year_trend(release_years: DataFrame, lo: int | None = None, hi: int | None = None,
               min_support: int = MIN_SUPPORT) -> DataFrame:
    """Ratings per year, the mean on a ten-point scale and the vote-weighted score, hidden under support."""
    return _year_filter(release_years, lo, hi).select(
        "release_year",
        F.col("movielens_rating_count").alias("year_rating_count"),
        F.when(F.col("movielens_rating_count") >= min_support,
               F.lit(2.0) * F.col("movielens_average_rating")).alias("year_mean_on_ten"),
        F.when(F.col("imdb_vote_count") >= min_support,
               F.col("imdb_weighted_average_rating")).alias("year_imdb_mean"),
    )


def genre_ranking(genres: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Per genre over the selected years: total ratings and count-weighted mean."""
    return _year_filter(genres, lo, hi).groupBy("genre").agg(
        F.sum("rating_count").alias("genre_rating_count"),
        weighted_mean("movielens_average_rating", "rating_count").alias("genre_mean"),
    )


def scale_comparison(movies: DataFrame, lo: int | None = None, hi: int | None = None,
                     min_ratings: int = MIN_SUPPORT, min_votes: int = MIN_SUPPORT) -> DataFrame:
    """Well-supported movies grouped by exact title: plain means on both scales and totals."""
    chosen = _year_filter(well_supported_movies(movies, min_ratings, min_votes), lo, hi)
    return chosen.groupBy("title").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("movielens_average_rating").alias("mean_movielens_rating"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
        F.sum("movielens_rating_count").alias("movielens_rating_count"),
        F.sum("imdb_vote_count").alias("imdb_vote_count"),
    )


def gross_vs_rating(box_office: DataFrame) -> DataFrame:
    """Per web title: total gross and plain means of both scales."""
    return box_office.groupBy("web_title").agg(
        F.sum("worldwide_gross_usd").alias("total_gross"),
        F.avg("movielens_average_rating").alias("mean_movielens_rating"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
    )


def country_table(countries: DataFrame) -> DataFrame:
    """Per country: distinct movies and count-weighted mean rating."""
    return countries.groupBy("country").agg(
        F.count_distinct("movie_id").alias("country_movies"),
        weighted_mean("movielens_average_rating", "movielens_rating_count").alias("country_mean"),
    )


def nominations_vs_rating(film_years: DataFrame) -> DataFrame:
    """Per award film title across years: nominations, wins, plain mean score."""
    return film_years.groupBy("film_title").agg(
        F.sum("nomination_count").alias("nominations"),
        F.sum("win_count").alias("wins"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
    )


def box_office_measures(box_office: DataFrame) -> DataFrame:
    """Total gross, plain means, matched rows, newest snapshot and all rows."""
    return box_office.agg(
        _sum0("worldwide_gross_usd").alias("total_gross"),
        F.avg("movielens_average_rating").alias("mean_movielens_rating"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
        F.count("movie_id").alias("matched_rows"),
        F.max("snapshot_at_utc").alias("latest_snapshot"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def award_measures(film_years: DataFrame) -> DataFrame:
    """Wins, nominations, plain mean score and newest snapshot over award film-years."""
    return film_years.agg(
        _sum0("win_count").alias("total_wins"),
        _sum0("nomination_count").alias("total_nominations"),
        F.avg("imdb_average_rating").alias("mean_imdb_rating"),
        F.max("snapshot_at_utc").alias("latest_snapshot"),
    )


def _found(c: str = "wikidata_id") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def lookup_coverage(wikidata_movies: DataFrame) -> DataFrame:
    """Movies the lookup found, newest lookup snapshot, and the found share."""
    return wikidata_movies.agg(
        F.count_if(_found()).alias("movies_found"),
        F.max("snapshot_at_utc").alias("latest_snapshot"),
        safe_ratio(F.count_if(_found()), F.count(F.lit(1))).alias("coverage"),
    )


def coproductions(countries: DataFrame) -> DataFrame:
    """Distinct movies produced in more than one country."""
    return countries.agg(
        F.count_distinct(F.when(F.col("movie_country_count") > 1, F.col("movie_id"))).alias("coproductions"))


def award_cohorts(film_years: DataFrame, never: DataFrame, min_votes: int = MIN_SUPPORT,
                  years: tuple[int, int] = COHORT_YEARS) -> DataFrame:
    """Mean score of winning, only-nominated and never-nominated movies in one row."""
    supported = F.col("imdb_vote_count") >= min_votes
    nominated = film_years.agg(
        F.avg(F.when(supported & (F.col("win_count") > 0), F.col("imdb_average_rating"))).alias("winner_mean"),
        F.avg(F.when(supported & (F.col("win_count") == 0), F.col("imdb_average_rating"))).alias("nominee_mean"))
    outside = never.agg(F.avg(F.when(supported & F.col("release_year").between(*years),
                                     F.col("imdb_average_rating"))).alias("never_nominated_mean"))
    return one_row(nominated, outside).select("winner_mean", "nominee_mean", "never_nominated_mean")


def kpi_cards(overview: DataFrame, movies: DataFrame, box_office: DataFrame, wikidata_movies: DataFrame,
              countries: DataFrame, film_years: DataFrame) -> DataFrame:
    """The fifteen single-value cards of the dashboard, as one row."""
    parts = [
        overview.select(F.col("movie_count").alias("total_movies"),
                        F.col("rated_movie_count").alias("total_rated_movies"),
                        F.col("movielens_rating_count").alias("total_ratings"),
                        F.col("imdb_vote_count").alias("total_votes")),
        well_supported_movies(movies).agg(F.count(F.lit(1)).alias("qualifying_movies")),
        box_office.agg(F.count(F.lit(1)).alias("box_office_rows"),
                       F.count("movie_id").alias("box_office_matched"),
                       F.max("snapshot_at_utc").alias("box_office_snapshot")),
        lookup_coverage(wikidata_movies).select(F.col("movies_found").alias("wikidata_found"),
                                                F.col("latest_snapshot").alias("wikidata_snapshot"),
                                                F.col("coverage").alias("wikidata_coverage")),
        coproductions(countries),
        film_years.agg(_sum0("win_count").alias("award_wins"),
                       _sum0("nomination_count").alias("award_nominations"),
                       F.max("snapshot_at_utc").alias("award_snapshot")),
    ]
    return one_row(*parts).select(
        "total_movies", "total_rated_movies", "total_ratings", "total_votes", "qualifying_movies",
        "box_office_rows", "box_office_matched", "box_office_snapshot", "wikidata_found",
        "wikidata_snapshot", "wikidata_coverage", "coproductions", "award_wins", "award_nominations",
        "award_snapshot")


def measures_by_group(movies: DataFrame, box_office: DataFrame, award_films: DataFrame, looked_up: DataFrame,
                      by: str = "release_year", where: Column | None = None) -> DataFrame:
    """Movie, box-office, award and lookup measures side by side for each value of ``by``.

    Every input is grouped by its own column of that name, NULL being one
    group; ``where`` restricts the groups.  A value that an input lacks has
    counts and sums of 0 there, and no means or coverage.
    """
    found = F.count_if(F.col("wikidata_id") != "")
    parts = [
        (movies, {"movie_count": F.count("*"), "movie_ratings": F.sum("movielens_rating_count"),
                  "movie_votes": F.sum("imdb_vote_count"), "mean_movielens_rating": F.avg("movielens_average_rating"),
                  "mean_imdb_rating": F.avg("imdb_average_rating")}),
        (box_office, {"total_gross": F.sum("worldwide_gross_usd"), "box_office_rows": F.count("*")}),
        (award_films, {"total_wins": F.sum("win_count"), "total_nominations": F.sum("nomination_count")}),
        (looked_up, {"movies_found": found, "coverage": found / F.count("*")}),
    ]
    rows = None
    for frame, measures in parts:
        kept = frame if where is None else frame.where(where)
        part = kept.groupBy(by).agg(*[value.alias(name) for name, value in measures.items()])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    means = {"mean_movielens_rating", "mean_imdb_rating", "coverage"}
    names = [name for _, measures in parts for name in measures]
    # Each measure has at most one value per group; the maximum picks it.
    return rows.groupBy(by).agg(*[
        F.max(n).alias(n) if n in means else F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])
