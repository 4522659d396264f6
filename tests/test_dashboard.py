import pytest

from reelstat.operators import measures
from reelstat.plans import dashboard
from tests.compare import assert_same_rows, data_root, duck

CASES = [
    (dashboard.well_supported_movies, dashboard.WELL_SUPPORTED_MOVIES_SQL),
    (dashboard.movies_in_year_range, dashboard.MOVIES_IN_YEAR_RANGE_SQL),
    (dashboard.movie_means, dashboard.MOVIE_MEANS_SQL),
    (dashboard.year_trend, dashboard.YEAR_TREND_SQL),
    (dashboard.genre_ranking, dashboard.GENRE_RANKING_SQL),
    (dashboard.scale_comparison, dashboard.SCALE_COMPARISON_SQL),
    (dashboard.top_movies, dashboard.TOP_MOVIES_SQL),
    (dashboard.busiest_genre_years, dashboard.BUSIEST_GENRE_YEARS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck(root), sql)


BOUNDED = [
    (lambda f: measures.genre_ranking(f.genres_view, 1990, 2009),
     """SELECT genre, CAST(sum(rating_count) AS BIGINT) AS genre_rating_count,
               sum(movielens_average_rating * rating_count) / nullif(sum(rating_count), 0) AS genre_mean
        FROM genres_view WHERE release_year BETWEEN 1990 AND 2009 GROUP BY genre"""),
    (lambda f: measures.year_trend(f.release_years, 1990, 2009),
     """SELECT release_year, ratings AS year_rating_count,
               CASE WHEN ratings >= 1000 THEN 2 * stars / ratings END AS year_mean_on_ten,
               CASE WHEN votes >= 1000 THEN points / votes END AS year_imdb_mean
        FROM (SELECT release_year, CAST(coalesce(sum(movielens_rating_count), 0) AS BIGINT) AS ratings,
                     sum(movielens_rating_count * movielens_average_rating) AS stars,
                     sum(imdb_vote_count) AS votes, sum(imdb_vote_count * imdb_average_rating) AS points
              FROM movies_view GROUP BY release_year)
        WHERE release_year BETWEEN 1990 AND 2009"""),
    (lambda f: measures.movie_means(f.movies_view, 1990, 2009),
     """SELECT count(*) AS movie_count, CAST(coalesce(sum(movielens_rating_count), 0) AS BIGINT) AS movie_ratings,
               CAST(coalesce(sum(imdb_vote_count), 0) AS BIGINT) AS movie_votes,
               avg(movielens_average_rating) AS mean_movielens_rating, avg(imdb_average_rating) AS mean_imdb_rating
        FROM movies_view WHERE release_year BETWEEN 1990 AND 2009"""),
    (lambda f: measures.scale_comparison(f.movies_view, 1990, 2009,
                                                                                          min_ratings=100),
     """SELECT title, count(*) AS movie_count, avg(movielens_average_rating) AS mean_movielens_rating,
               avg(imdb_average_rating) AS mean_imdb_rating,
               CAST(sum(movielens_rating_count) AS BIGINT) AS movielens_rating_count,
               CAST(sum(imdb_vote_count) AS BIGINT) AS imdb_vote_count
        FROM movies_view WHERE movielens_rating_count >= 100 AND imdb_vote_count >= 1000
          AND release_year BETWEEN 1990 AND 2009 GROUP BY title"""),
]
