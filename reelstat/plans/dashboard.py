"""Dashboard queries: measures, cards, chart tables and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reelstat.operators import measures, ranking, views
from reelstat.plans.core import CoreFrames
from reelstat.plans.enrichment import LOOKUP_CTES, EnrichmentFrames

YEAR_SLICE = (1990, 2009)  # the dashboard's example year range


def well_supported_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies with at least 1,000 ratings and 1,000 votes."""
    return measures.well_supported_movies(CoreFrames(spark, root).movies_view)


def movies_in_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Movies released 1990 to 2009."""
    return measures.movies_in_year_range(CoreFrames(spark, root).movies_view, *YEAR_SLICE)


def movie_means(spark: SparkSession, root: str) -> DataFrame:
    """Movie totals and plain means of per-movie means, all years."""
    return measures.movie_means(CoreFrames(spark, root).movies_view)


def year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per year with support-gated means, all years."""
    return measures.year_trend(CoreFrames(spark, root).release_years)


def genre_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: total ratings and weighted mean, all years."""
    return measures.genre_ranking(CoreFrames(spark, root).genres_view)


def scale_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Well-supported movies by title: means on both scales."""
    return measures.scale_comparison(CoreFrames(spark, root).movies_view)


def gross_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per web title: total gross and plain means."""
    return measures.gross_vs_rating(EnrichmentFrames(spark, root).box_office)


def country_table(spark: SparkSession, root: str) -> DataFrame:
    """Per country: distinct movies and weighted mean rating."""
    return measures.country_table(EnrichmentFrames(spark, root).wikidata_countries)


def award_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of winners, nominees and never-nominated movies."""
    f = EnrichmentFrames(spark, root)
    return measures.award_cohorts(f.oscars_movies, f.never_nominated)


def nominations_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per award film title: nominations, wins and mean score."""
    return measures.nominations_vs_rating(EnrichmentFrames(spark, root).oscars_movies)


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Movies found by the lookup and the found share."""
    return measures.lookup_coverage(EnrichmentFrames(spark, root).wikidata_movies)


def box_office_measures(spark: SparkSession, root: str) -> DataFrame:
    """One row of top-grossing measures."""
    return measures.box_office_measures(EnrichmentFrames(spark, root).box_office)


def award_measures(spark: SparkSession, root: str) -> DataFrame:
    """One row of award measures."""
    return measures.award_measures(EnrichmentFrames(spark, root).oscars_movies)


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen dashboard cards as one row."""
    f = EnrichmentFrames(spark, root)
    return measures.kpi_cards(views.catalog_overview(f.metrics), f.movies_view, f.box_office,
                              f.wikidata_movies, f.wikidata_countries, f.oscars_movies)


def top_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated well-supported movies."""
    return ranking.top_movies(CoreFrames(spark, root).movies_view)


def latest_years(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest release years."""
    return ranking.latest_years(CoreFrames(spark, root).release_years)


def busiest_genre_years(spark: SparkSession, root: str) -> DataFrame:
    """The ten genre-years with the most ratings."""
    return ranking.busiest_genre_years(CoreFrames(spark, root).genres_view)


def top_grossing(spark: SparkSession, root: str) -> DataFrame:
    """Top ten of each accepted top-grossing page."""
    return ranking.top_grossing(EnrichmentFrames(spark, root).box_office)


def recent_award_films(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent matched film-years."""
    return ranking.recent_award_films(EnrichmentFrames(spark, root).oscars_movies)


def most_awarded(spark: SparkSession, root: str) -> DataFrame:
    """All film-years ranked by wins."""
    return ranking.most_awarded(EnrichmentFrames(spark, root).oscars_movies)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with the most movies, ties at rank 15 kept."""
    return ranking.top_countries(EnrichmentFrames(spark, root).wikidata_countries)



def measures_by_group(spark: SparkSession, root: str, by: str = "release_year",
                      where: Column | None = None) -> DataFrame:
    """Movie, box-office, award and lookup measures for each release year, or each value of another shared column."""
    f = EnrichmentFrames(spark, root)
    return measures.measures_by_group(f.movies_view, f.box_office, f.oscars_movies, f.wikidata_movies, by, where)


# Equivalent SQL (DuckDB) for the measures that depend only on the core and
# lookup tables.
WELL_SUPPORTED_MOVIES_SQL = LOOKUP_CTES + """
SELECT * FROM movies_view WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000"""
MOVIES_IN_YEAR_RANGE_SQL = LOOKUP_CTES + """
SELECT * FROM movies_view WHERE release_year BETWEEN 1990 AND 2009"""
MOVIE_MEANS_SQL = LOOKUP_CTES + """
SELECT count(*) AS movie_count, CAST(coalesce(sum(movielens_rating_count), 0) AS BIGINT) AS movie_ratings,
       CAST(coalesce(sum(imdb_vote_count), 0) AS BIGINT) AS movie_votes,
       avg(movielens_average_rating) AS mean_movielens_rating, avg(imdb_average_rating) AS mean_imdb_rating
FROM movies_view"""
YEAR_TREND_SQL = LOOKUP_CTES + """
SELECT release_year, ratings AS year_rating_count,
       CASE WHEN ratings >= 1000 THEN 2 * stars / ratings END AS year_mean_on_ten,
       CASE WHEN votes >= 1000 THEN points / votes END AS year_imdb_mean
FROM (SELECT release_year, CAST(coalesce(sum(movielens_rating_count), 0) AS BIGINT) AS ratings,
             sum(movielens_rating_count * movielens_average_rating) AS stars,
             sum(imdb_vote_count) AS votes, sum(imdb_vote_count * imdb_average_rating) AS points
      FROM movies_view GROUP BY release_year)
WHERE release_year IS NOT NULL"""
GENRE_RANKING_SQL = LOOKUP_CTES + """
SELECT genre, CAST(sum(rating_count) AS BIGINT) AS genre_rating_count,
       sum(movielens_average_rating * rating_count) / nullif(sum(rating_count), 0) AS genre_mean
FROM genres_view GROUP BY genre"""
SCALE_COMPARISON_SQL = LOOKUP_CTES + """
SELECT title, count(*) AS movie_count, avg(movielens_average_rating) AS mean_movielens_rating,
       avg(imdb_average_rating) AS mean_imdb_rating,
       CAST(sum(movielens_rating_count) AS BIGINT) AS movielens_rating_count,
       CAST(sum(imdb_vote_count) AS BIGINT) AS imdb_vote_count
FROM movies_view WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000 GROUP BY title"""
COUNTRY_TABLE_SQL = LOOKUP_CTES + """
SELECT country, count(DISTINCT movie_id) AS country_movies,
       sum(movielens_average_rating * movielens_rating_count) / nullif(sum(movielens_rating_count), 0)
           AS country_mean
FROM wikidata_countries GROUP BY country"""
LOOKUP_COVERAGE_SQL = LOOKUP_CTES + """
SELECT count(*) FILTER (WHERE wikidata_id IS NOT NULL AND wikidata_id <> '') AS movies_found,
       max(snapshot_at_utc) AS latest_snapshot,
       CAST(count(*) FILTER (WHERE wikidata_id IS NOT NULL AND wikidata_id <> '') AS DOUBLE)
           / nullif(count(*), 0) AS coverage
FROM wikidata_movies"""
TOP_MOVIES_SQL = LOOKUP_CTES + """
SELECT CAST(row_number() OVER (ORDER BY movielens_average_rating DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, release_year, movielens_rating_count, movielens_average_rating, imdb_vote_count,
       imdb_average_rating
FROM movies_view WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000
ORDER BY position LIMIT 10"""
BUSIEST_GENRE_YEARS_SQL = LOOKUP_CTES + """
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, genre, release_year NULLS LAST) AS INTEGER) AS position,
       genre, release_year, rating_count, movielens_average_rating
FROM genres_view ORDER BY position LIMIT 10"""
TOP_COUNTRIES_SQL = LOOKUP_CTES + """
SELECT country, movie_count, country_rank FROM (
    SELECT country, movie_count, CAST(rank() OVER (ORDER BY movie_count DESC) AS INTEGER) AS country_rank
    FROM (SELECT country, count(DISTINCT movie_id) AS movie_count FROM wikidata_countries GROUP BY country))
WHERE country_rank <= 15"""

# Equivalent SQL (DuckDB) for the measures over the matched views; they read
# these views (``box_office``, ``oscars_movies``, ``catalog_overview``) as tables.
GROSS_VS_RATING_SQL = LOOKUP_CTES + """
SELECT web_title, CAST(sum(worldwide_gross_usd) AS BIGINT) AS total_gross,
       avg(movielens_average_rating) AS mean_movielens_rating, avg(imdb_average_rating) AS mean_imdb_rating
FROM box_office GROUP BY web_title"""
BOX_OFFICE_MEASURES_SQL = LOOKUP_CTES + """
SELECT CAST(coalesce(sum(worldwide_gross_usd), 0) AS BIGINT) AS total_gross,
       avg(movielens_average_rating) AS mean_movielens_rating, avg(imdb_average_rating) AS mean_imdb_rating,
       count(movie_id) AS matched_rows, max(snapshot_at_utc) AS latest_snapshot, count(*) AS all_rows
FROM box_office"""
AWARD_MEASURES_SQL = LOOKUP_CTES + """
SELECT CAST(coalesce(sum(win_count), 0) AS BIGINT) AS total_wins,
       CAST(coalesce(sum(nomination_count), 0) AS BIGINT) AS total_nominations,
       avg(imdb_average_rating) AS mean_imdb_rating, max(snapshot_at_utc) AS latest_snapshot
FROM oscars_movies"""
NOMINATIONS_VS_RATING_SQL = LOOKUP_CTES + """
SELECT film_title, CAST(sum(nomination_count) AS BIGINT) AS nominations, CAST(sum(win_count) AS BIGINT) AS wins,
       avg(imdb_average_rating) AS mean_imdb_rating
FROM oscars_movies GROUP BY film_title"""
AWARD_COHORTS_SQL = LOOKUP_CTES + """
SELECT (SELECT avg(imdb_average_rating) FROM oscars_movies WHERE imdb_vote_count >= 1000 AND win_count > 0)
           AS winner_mean,
       (SELECT avg(imdb_average_rating) FROM oscars_movies WHERE imdb_vote_count >= 1000 AND win_count = 0)
           AS nominee_mean,
       (SELECT avg(imdb_average_rating) FROM never_nominated
         WHERE imdb_vote_count >= 1000 AND release_year BETWEEN 1979 AND 2023) AS never_nominated_mean"""
TOP_GROSSING_SQL = LOOKUP_CTES + "SELECT * FROM box_office WHERE rank <= 10"
RECENT_AWARD_FILMS_SQL = LOOKUP_CTES + """
SELECT CAST(row_number() OVER (ORDER BY ceremony_year DESC, win_count DESC, film_title) AS INTEGER) AS position,
       ceremony_year, film_title, nomination_count, win_count, movie_id, movielens_rating_count,
       movielens_average_rating
FROM oscars_movies WHERE movie_id IS NOT NULL ORDER BY position LIMIT 20"""
MOST_AWARDED_SQL = LOOKUP_CTES + """
SELECT row_number() OVER (ORDER BY win_count DESC, ceremony_year, film_title) AS position,
       ceremony_year, film_title, win_count, nomination_count, movie_id, imdb_average_rating
FROM oscars_movies"""
KPI_CARDS_SQL = LOOKUP_CTES + """
SELECT (SELECT movie_count FROM catalog_overview) AS total_movies,
       (SELECT rated_movie_count FROM catalog_overview) AS total_rated_movies,
       (SELECT movielens_rating_count FROM catalog_overview) AS total_ratings,
       (SELECT imdb_vote_count FROM catalog_overview) AS total_votes,
       (SELECT count(*) FROM movies_view WHERE movielens_rating_count >= 1000 AND imdb_vote_count >= 1000)
           AS qualifying_movies,
       (SELECT count(*) FROM box_office) AS box_office_rows,
       (SELECT count(movie_id) FROM box_office) AS box_office_matched,
       (SELECT max(snapshot_at_utc) FROM box_office) AS box_office_snapshot,
       (SELECT count(*) FILTER (WHERE wikidata_id IS NOT NULL AND wikidata_id <> '') FROM wikidata_movies)
           AS wikidata_found,
       (SELECT max(snapshot_at_utc) FROM wikidata_movies) AS wikidata_snapshot,
       (SELECT CAST(count(*) FILTER (WHERE wikidata_id IS NOT NULL AND wikidata_id <> '') AS DOUBLE)
               / nullif(count(*), 0) FROM wikidata_movies) AS wikidata_coverage,
       (SELECT count(DISTINCT movie_id) FROM wikidata_countries WHERE movie_country_count > 1) AS coproductions,
       (SELECT CAST(coalesce(sum(win_count), 0) AS BIGINT) FROM oscars_movies) AS award_wins,
       (SELECT CAST(coalesce(sum(nomination_count), 0) AS BIGINT) FROM oscars_movies) AS award_nominations,
       (SELECT max(snapshot_at_utc) FROM oscars_movies) AS award_snapshot"""
