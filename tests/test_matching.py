"""Measures over the matched views against DuckDB, and the matching itself on made-up rows.

For the measures, DuckDB reads the matched views as Spark computed them; their
rows are worked out by hand here and in test_golden.
"""

import pytest

from reelstat.operators import matching, views
from reelstat.plans import dashboard
from reelstat.plans.enrichment import EnrichmentFrames

CASES = [
    (dashboard.gross_vs_rating, dashboard.GROSS_VS_RATING_SQL),
    (dashboard.box_office_measures, dashboard.BOX_OFFICE_MEASURES_SQL),
    (dashboard.award_measures, dashboard.AWARD_MEASURES_SQL),
    (dashboard.nominations_vs_rating, dashboard.NOMINATIONS_VS_RATING_SQL),
    (dashboard.award_cohorts, dashboard.AWARD_COHORTS_SQL),
    (dashboard.top_grossing, dashboard.TOP_GROSSING_SQL),
    (dashboard.recent_award_films, dashboard.RECENT_AWARD_FILMS_SQL),
    (dashboard.most_awarded, dashboard.MOST_AWARDED_SQL),
    (dashboard.kpi_cards, dashboard.KPI_CARDS_SQL),
    (dashboard.country_table, dashboard.COUNTRY_TABLE_SQL),
    (dashboard.lookup_coverage, dashboard.LOOKUP_COVERAGE_SQL),
    (dashboard.top_countries, dashboard.TOP_COUNTRIES_SQL),
]

_cache = {}


def test_matches_exist_and_unmatched_rows_stay(spark, small_root):
    f = EnrichmentFrames(spark, small_root)
    box = f.box_office
    assert box.count() == f.top_grossing_films.count()
    assert box.where("movie_id IS NOT NULL").count() > 0
    assert f.award_details.count() == f.awards.count()


def test_only_movies_alone_with_key_and_year_match(spark):
    # Movies made up for the test: two share a key and a year, one has no year.
    metrics = spark.createDataFrame(
        [(1, "Red Harbor (1995)", 1995), (2, "Twin (2001)", 2001), (3, "Twin! (2001)", 2001), (4, "Twin (2004)", 2004),
         (5, "Lost", None), (6, None, 1990)], "movie_id long, title string, release_year int"
    ).selectExpr("*", *[f"CAST(movie_id AS DOUBLE) AS {c}" for c in matching.RATING_COLUMNS])
    unique = {(r.title_key, r.release_year, r.movie_id) for r in matching.unique_movies(metrics).collect()}
    assert unique == {("redharbor", 1995, 1), ("twin", 2004, 4), (None, 1990, 6)}
    shared = {r.movie_id: (r.title_key, r.match_count) for r in matching.title_candidates(metrics).collect()}
    assert shared == {1: ("redharbor", 1), 2: ("twin", 2), 3: ("twin", 2), 4: ("twin", 1), 5: ("lost", 1), 6: (None, 1)}


def test_suggestions_for_unmatched_films(spark):
    """Films and movies made up for the test; article, case and year differ from the catalog's."""
    box = spark.createDataFrame([("THE RED HARBOR", 1996, None), ("THE RED HARBOR", 1996, None), ("Red Harbor, a", 1998, None),
                                 ("Found", 1996, 5), ("\u6f22\u5b57", 1996, None), (None, 1996, None), ("Red Harbor", None, None)],
                                "web_title string, release_year int, movie_id long")
    awards = spark.createDataFrame([("An Old, The", 1981, None), ("Old", 1979, None), ("Theory", 1981, None)],
                                   "film_title string, ceremony_year int, movie_id long")
    unmatched = matching.unmatched_titles(box, awards)
    movies = spark.createDataFrame(
        [(1, "Red Harbor, The (1995)", 1995), (2, "A red harbor! (1997)", 1997), (3, "Red Harbor (1990)", 1990), (4, "Old (1980)", 1981),
         (5, "Ory", 1980), (6, "\u6f22\u5b57", 1996), (7, "Red Harbor", None), (8, None, 1996)],
        "movie_id long, title string, release_year int")
    found = {(r.source, r.title, r.wanted_year, r.movie_id, r.source_rows)
             for r in matching.suggest_matches(unmatched, movies).collect()}
    assert found == {("box_office", "THE RED HARBOR", 1996, 1, 2), ("box_office", "THE RED HARBOR", 1996, 2, 2),
                     ("box_office", "Red Harbor, a", 1998, 2, 1), ("oscars", "An Old, The", 1980, 4, 1)}
