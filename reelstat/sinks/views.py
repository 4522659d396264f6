"""Serving views: registration in the session catalog and the dashboard's import tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import to_utc_naive

CORE_VIEWS = ("overview", "movies", "release_year", "genres")
ENRICHMENT_VIEWS = ("box_office", "wikidata_movies", "wikidata_countries", "oscars_movies", "award_details")
ENRICHMENT_TABLES = ("top_grossing", "api_wikidata_films", "oscars_awards")

# Columns the dashboard imports from each serving view.
DASHBOARD_COLUMNS = {
    "overview": ["movie_count", "rated_movie_count", "movielens_rating_count", "imdb_movie_count", "imdb_vote_count"],
    "movies": ["movie_id", "title", "genres", "release_year", "runtime_minutes", "tconst", "movielens_rating_count",
               "movielens_average_rating", "imdb_vote_count", "imdb_average_rating"],
    "release_year": ["release_year", "rated_movie_count", "movielens_rating_count", "movielens_average_rating",
                     "imdb_movie_count", "imdb_vote_count", "imdb_weighted_average_rating"],
    "genres": ["genre", "release_year", "rating_count", "movielens_average_rating"],
    "box_office": ["page_id", "rank", "web_title", "release_year", "worldwide_gross_usd", "snapshot_at_utc", "movie_id",
                   "movielens_title", "movielens_rating_count", "movielens_average_rating",
                   "imdb_vote_count", "imdb_average_rating"],
    "wikidata_movies": ["movie_id", "title", "release_year", "movielens_rating_count", "movielens_average_rating",
                        "imdb_vote_count", "imdb_average_rating", "wikidata_id", "snapshot_at_utc"],
    "wikidata_countries": ["movie_id", "country", "movie_country_count", "movielens_rating_count",
                           "movielens_average_rating", "imdb_vote_count", "imdb_average_rating"],
    "oscars_movies": ["ceremony_year", "film_title", "nomination_count", "win_count", "snapshot_at_utc",
                      "movie_id", "movielens_title", "release_year", "movielens_rating_count",
                      "movielens_average_rating", "imdb_vote_count", "imdb_average_rating"],
}


def register_views(views: dict[str, DataFrame], tables: dict[str, DataFrame] | None = None) -> list[str]:
    """Register the core views, and the enrichment views only when all enrichment tables exist.

    Returns the names registered as temporary views of the session.
    """
    registered = []
    for name in CORE_VIEWS:
        if name in views:
            views[name].createOrReplaceTempView(name)
            registered.append(name)
    if tables is not None and all(t in tables for t in ENRICHMENT_TABLES):
        for name in ENRICHMENT_VIEWS:
            if name in views:
                views[name].createOrReplaceTempView(name)
                registered.append(name)
    return registered


def dashboard_table(view: DataFrame, name: str) -> DataFrame:
    """The columns the dashboard imports from a view; snapshot times become zone-less UTC."""
    columns = DASHBOARD_COLUMNS[name]
    return view.select(*[to_utc_naive(c).alias(c) if c == "snapshot_at_utc" else F.col(c) for c in columns])
